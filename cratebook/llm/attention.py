"""A single-block causal self-attention language model that runs on batches of context windows.

Token ids are assigned by descending frequency. The output layer is a hierarchical softmax that
predicts a token class and then a token within it. Common classes grow geometrically in size (Grave
et al., 2017); rare classes have a fixed size and share one top-level output. This gives an exact
distribution over the full vocabulary, and no softmax is much wider than the square root of the
vocabulary size, no matter how rare the tokens in a text are.

Every softmax approximates e ** x with (1 + x / 64) ** 64, because six squarings are several times
faster where numpy has no vectorized exponential. For a logit x, the "base" is 1 + x / 64 and the
unnormalized "score" is its 64th power. Probabilities and gradients are exact for these scores.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property
from itertools import pairwise, starmap

import numpy as np

from cratebook.llm.learning import Gradients, RowGradient, Weights
from cratebook.llm.ragged import (
    even_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sums,
    as_row_view,
)

CONTEXT, WIDTH = 24, 16
_FIRST_CLASS, _CLASS_GROWTH = 10, 1.18
_CAUSAL_MASK = np.tri(CONTEXT, dtype=np.float32)
_SQUARINGS = 6
_POWER = 2**_SQUARINGS
# Attention bases are clipped to this range so that their scores fit in float32.
_BASE_RANGE = 0.3, 3.0
# Added to a base to avoid division by zero and log(0).
_EPSILON = 1e-30
# Sized so that a chunk's attention scores fit in one CPU core's cache.
_WINDOWS_PER_CHUNK = 128
_SCORES_PER_CHUNK = _WINDOWS_PER_CHUNK * CONTEXT**2


@cache
def class_bounds(vocabulary: int) -> tuple[np.ndarray, int]:
    """Return the class offsets, ending at the vocabulary size, and the number of common classes."""
    max_size = max(math.isqrt(vocabulary), _FIRST_CLASS)
    starts, start, size = [], 0, _FIRST_CLASS
    while size <= max_size and start + size < vocabulary:
        starts.append(start)
        start = start + int(size)
        size = size * _CLASS_GROWTH
    return np.array([*starts, *range(start, vocabulary, max_size), vocabulary]), len(
        starts
    )


@cache
def _classes(vocabulary: int) -> np.ndarray:
    return parent_indices(class_bounds(vocabulary)[0]).astype(np.uint16)


def init_weights(frequencies: np.ndarray, rng: np.random.Generator) -> Weights:
    """Initialize weights to predict the unigram distribution. `frequencies` must be positive."""

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    def init_output_layer(probs: np.ndarray) -> np.ndarray:
        biases = _POWER * (probs ** (1 / _POWER) - 1)
        return np.column_stack([np.zeros((len(probs), WIDTH)), biases]).astype(
            np.float32
        )

    bounds, num_common = class_bounds(len(frequencies))
    class_totals = sums(frequencies, bounds)
    rare_total = class_totals[num_common:].sum()
    return {
        "embedding": sample_normal(0.5, len(frequencies), WIDTH),
        "position": sample_normal(0.1, CONTEXT, WIDTH),
        # With a single head, only the product of the query and key projections is needed.
        "query_key": sample_normal(0.2 * WIDTH**-0.5, WIDTH, WIDTH),
        "value": sample_normal(0.5 * WIDTH**-0.5, WIDTH, WIDTH),
        "expand": sample_normal(WIDTH**-0.5, WIDTH, WIDTH),
        "contract": sample_normal(0.5 * WIDTH**-0.5, WIDTH, WIDTH),
        "class": init_output_layer(
            np.append(class_totals[:num_common], rare_total) / class_totals.sum()
        ),
        "rare_class": init_output_layer(class_totals[num_common:] / rare_total),
        "token": init_output_layer(
            frequencies / np.repeat(class_totals, np.diff(bounds))
        ),
    }


@contextmanager
def _disable_numpy_buffering() -> Iterator[None]:
    """Prevent numpy from copying long rows through its buffers when broadcasting."""
    with np.errstate():
        np.setbufsize(256)
        yield


def _raised(bases: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Raise the bases 1 + x / 64 to the 64th power by repeated squaring, approximating e ** x."""
    scores = np.square(bases, out)
    for _ in range(_SQUARINGS - 1):
        np.square(scores, scores)
    return scores


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return list(starmap(slice, pairwise(offsets.tolist())))


class _Choice:
    """A grouped softmax, where `targets` holds the index of each state's correct output.

    Group i scores the next `sizes[i]` states against the next `widths[i]` output vectors. The last
    element of every state is 1, so the last element of each vector is its bias. The per-group
    matrices have one column per state and are stored in one flat buffer to be processed together.
    """

    def __init__(
        self,
        states: np.ndarray,
        vectors: np.ndarray,
        targets: np.ndarray,
        sizes: Sequence[int],
        widths: Sequence[int],
    ):
        self._states, self._vectors = states, vectors
        state_offsets = lengths_to_offsets(sizes)
        matrix_offsets = lengths_to_offsets(np.multiply(sizes, widths))
        self._groups = list(
            zip(
                *map(
                    _offsets_to_slices,
                    (state_offsets, lengths_to_offsets(widths), matrix_offsets),
                ),
                strict=True,
            )
        )
        self._size = matrix_offsets[-1]
        self._cells = targets * np.repeat(sizes, sizes) + concat_ranges(
            matrix_offsets[:-1], sizes
        )

    @classmethod
    def among_all(
        cls, states: np.ndarray, vectors: np.ndarray, targets: np.ndarray
    ) -> "_Choice":
        """Create a single-group softmax that scores every state against every vector."""
        return cls(states, vectors, targets, [len(states)], [len(vectors)])

    def _matrices(
        self, values: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each group's state slice, vector slice and matrix view of `values`."""
        for cols, rows, flat_slice in self._groups:
            yield cols, rows, values[flat_slice].reshape(
                rows.stop - rows.start, cols.stop - cols.start
            )

    def _bases(self) -> np.ndarray:
        projection = self._vectors / _POWER
        projection[:, -1] += 1
        bases = np.empty(self._size, projection.dtype)
        for cols, rows, matrix in self._matrices(bases):
            np.matmul(projection[rows], self._states[cols].T, matrix)
        return bases

    def _scaled_bases(self) -> np.ndarray:
        """Return bases rescaled to prevent overflow. This rare fallback costs extra passes."""
        for _, _, matrix in self._matrices(bases := self._bases()):
            matrix /= np.abs(matrix).max(axis=0)
        return bases

    def _totals(self, bases: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Fill `scores` in place and return the softmax denominator for each state."""
        for chunk in even_slices(len(bases), _SCORES_PER_CHUNK):
            _raised(bases[chunk], scores[chunk])
        totals = np.empty(len(self._states), scores.dtype)
        for cols, _, matrix in self._matrices(scores):
            np.add.reduce(matrix, 0, None, totals[cols])
        return totals

    def _logs(self, bases: np.ndarray) -> np.ndarray:
        target_bases = np.abs(bases.take(self._cells)) + _EPSILON
        return _POWER * np.log(target_bases) - np.log(self._totals(bases, bases))

    @np.errstate(all="ignore")
    def log_chances(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        log_probs = self._logs(self._bases())
        return (
            log_probs
            if math.isfinite(log_probs.sum())
            else self._logs(self._scaled_bases())
        )

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to states and vectors.

        The state gradients have one column per state and exclude the constant bias input.
        """
        bases = self._bases()
        d_logits = np.empty_like(bases)
        d_vectors = np.empty_like(self._vectors)
        d_states = np.empty((WIDTH, len(self._states)), bases.dtype)
        with np.errstate(all="ignore"):
            totals = self._totals(bases, d_logits)
            if not math.isfinite(totals.dot(1 / totals)):
                totals = self._totals(self._scaled_bases(), d_logits)
        matrices = list(self._matrices(d_logits))
        for cols, _, matrix in matrices:
            matrix /= totals[cols]
        d_logits[self._cells] -= 1
        bases += _EPSILON
        d_logits /= bases
        for cols, rows, matrix in matrices:
            np.matmul(self._vectors[rows, :-1].T, matrix, d_states[:, cols])
            np.matmul(matrix, self._states[cols], d_vectors[rows])
        return d_states, d_vectors


class _Attention:
    """Causal self-attention over a chunk of windows. The result is written to `output`."""

    def __init__(self, embeddings: np.ndarray, queries: np.ndarray, output: np.ndarray):
        self._embedded = embeddings
        self._queries = queries
        self._gathered = output
        self._bases = bases = queries @ embeddings.mT
        bases += 1
        self._odds = scores = _raised(bases.clip(*_BASE_RANGE, out=bases))
        scores *= _CAUSAL_MASK
        totals = scores.reshape(-1, CONTEXT) @ np.ones(CONTEXT, scores.dtype)
        self._totals = totals.reshape(-1, CONTEXT, 1)
        np.matmul(scores, embeddings, output)
        output *= 1 / self._totals

    def gradients(
        self, d_output: np.ndarray, d_queries: np.ndarray, d_embeddings: np.ndarray
    ):
        """Write query gradients to `d_queries`, and key plus value gradients to `d_embeddings`."""
        probs = self._odds / self._totals
        d_logits = d_output @ self._embedded.mT
        d_logits -= np.einsum("wpd,wpd->wp", d_output, self._gathered)[..., None]
        d_logits *= probs
        d_logits /= self._bases
        np.matmul(d_logits, self._embedded, d_queries)
        np.add(
            probs.mT @ d_output, d_logits.mT @ (self._queries * _POWER), d_embeddings
        )


def _iter_window_chunks(*arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield aligned chunks of windows as views of arrays that have one row per position."""
    windows = [array.reshape(-1, CONTEXT, WIDTH) for array in arrays]
    for start in range(0, len(windows[0]), _WINDOWS_PER_CHUNK):
        yield [array[start : start + _WINDOWS_PER_CHUNK] for array in windows]


class ForwardPass:
    """A forward pass over windows of `inputs` that predicts `targets` where `loss_mask` is set.

    Attention is causal, so right padding does not affect the result. Evaluation is lazy, so the
    weights must not change before a result is requested.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs

        # Sort the scored positions by target class so that each class is a contiguous slice.
        bounds, self._common = class_bounds(len(weights["token"]))
        positions = np.flatnonzero(loss_mask)
        classes = _classes(len(weights["token"])).take(targets.take(positions))
        self._order = np.argsort(classes, kind="stable")
        self._scored = positions.take(self._order)
        self._classes = classes.take(self._order).astype(int)
        self._in_class = targets.take(self._scored) - bounds.take(self._classes)
        offsets = np.searchsorted(self._classes, np.arange(len(bounds)))
        active_classes = np.flatnonzero(np.diff(offsets))
        self._sizes = np.diff(offsets)[active_classes]
        self._widths = np.diff(bounds)[active_classes]
        self._tokens = concat_ranges(bounds[active_classes], self._widths)
        self._rare = slice(offsets[self._common], None)

    def _states(self, attention_cache: list[_Attention] | None = None) -> np.ndarray:
        """Compute the final hidden states at the scored positions.

        If `attention_cache` is given, append each chunk's attention to it for the backward pass.
        """
        weights = self._weights
        embeddings = weights["embedding"].take(self._inputs, axis=0)
        embeddings += weights["position"]
        self._embedded = flat = embeddings.reshape(-1, WIDTH)
        self._gathered = np.empty_like(flat)
        for windows in _iter_window_chunks(
            flat, flat @ (weights["query_key"] / _POWER), self._gathered
        ):
            attention = _Attention(*windows)
            if attention_cache is not None:
                attention_cache.append(attention)

        residual = self._gathered @ weights["value"]
        residual += flat
        self._mixed = residual = residual.take(self._scored, axis=0)
        self._hidden = residual @ weights["expand"]
        block_output = (
            self._hidden.clip(0, np.inf, out=self._hidden) @ weights["contract"]
        )
        block_output += residual
        states = np.empty((len(residual), WIDTH + 1), residual.dtype)
        as_row_view(states[:, :-1])[:], states[:, -1] = as_row_view(block_output), 1
        return states

    def _choices(self, states: np.ndarray) -> tuple[_Choice, _Choice, _Choice]:
        """Build the top-level class, rare-class and within-class token softmaxes."""
        weights = self._weights
        rare = self._rare
        num_common = self._common
        token_vectors = weights["token"].take(self._tokens, axis=0)
        return (
            _Choice.among_all(
                states, weights["class"], np.minimum(self._classes, num_common)
            ),
            _Choice.among_all(
                states[rare], weights["rare_class"], self._classes[rare] - num_common
            ),
            _Choice(states, token_vectors, self._in_class, self._sizes, self._widths),
        )

    @cached_property
    def log_chances(self) -> np.ndarray:
        """The natural log probability of each scored target, in input order."""
        class_softmax, rare_softmax, token_softmax = self._choices(self._states())
        conditional_log_probs = token_softmax.log_chances()
        conditional_log_probs[self._rare] += rare_softmax.log_chances()
        log_probs = np.empty(len(conditional_log_probs))
        log_probs[self._order] = class_softmax.log_chances() + conditional_log_probs
        return log_probs

    @_disable_numpy_buffering()
    def _output_gradients(self, states: np.ndarray, d_states: np.ndarray) -> Gradients:
        """Return the output layer's weight gradients and fill `d_states` in place."""
        class_softmax, rare_softmax, token_softmax = self._choices(states)
        d_states_transposed, d_token = token_softmax.gradients()
        d_all_states, d_class = class_softmax.gradients()
        d_rare_states, d_rare_class = rare_softmax.gradients()
        d_states_transposed += d_all_states
        d_states_transposed[:, self._rare] += d_rare_states
        d_states[:] = d_states_transposed.T
        d_token = RowGradient(self._tokens, d_token)
        return {"class": d_class, "rare_class": d_rare_class, "token": d_token}

    def gradients(self) -> Gradients:
        """Return the gradients of the cross-entropy loss summed over the scored positions."""
        weights, states = self._weights, self._states(attention_cache := [])
        # The extra last row supplies a zero gradient for every unscored position.
        d_padded = np.empty((len(states) + 1, WIDTH), states.dtype)
        d_states, d_padded[-1] = d_padded[:-1], 0
        grads = self._output_gradients(states, d_states)

        grads["contract"] = self._hidden.T @ d_states
        d_hidden = d_states @ weights["contract"].T
        d_hidden *= self._hidden > 0
        grads["expand"] = self._mixed.T @ d_hidden
        d_states += d_hidden @ weights["expand"].T
        gather_indices = np.full(len(self._embedded), len(states))
        gather_indices[self._scored] = np.arange(len(states))
        d_residual = d_padded.take(gather_indices, axis=0)

        grads["value"] = self._gathered.T @ d_residual
        d_embeddings = d_residual @ weights["value"].T
        d_queries = np.empty_like(d_residual)
        chunks = _iter_window_chunks(d_embeddings, d_queries, d_embeddings)
        for attention, windows in zip(attention_cache, chunks, strict=True):
            attention.gradients(*windows)
        grads["query_key"] = self._embedded.T @ d_queries
        d_residual += d_queries @ weights["query_key"].T
        d_embeddings += d_residual
        grads["position"] = d_embeddings.reshape(-1, CONTEXT, WIDTH).sum(axis=0)
        grads["embedding"] = RowGradient.summed(self._inputs.ravel(), d_embeddings)
        return grads
