"""Text likelihood scoring with a self-attention language model trained on the cluster.

The model (`attention`) takes the subword tokens of the lower-cased text, followed by an
end-of-sequence (EOS) token. It is initialised from subword frequencies derived from the corpus word
counts. In each training pass, every task trains a local copy on its partition and Spark averages
the weight deltas. Scoring uses overlapping sliding windows; the overlap serves only as context, so
each subword is scored once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from cratebook.llm import attention
from cratebook.llm.attention import CONTEXT
from cratebook.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_texts,
    map_partitions,
    iter_text_slices,
)
from cratebook.llm.documents import text_or_empty
from cratebook.llm.learning import Adam, Weights
from cratebook.llm.ragged import (
    Words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from cratebook.llm.subwords import vocabulary_file, word_encoder
from cratebook.llm.unigrams import PARTIAL_SCORES_SCHEMA, Unigrams
from cratebook.sources.scratch import tidy

_OVERLAP = 4
_STRIDE = CONTEXT - _OVERLAP
# Row `n` is a mask selecting the first `n` positions of a window.
_PREFIX_MASKS = np.tri(CONTEXT + 1, CONTEXT, -1, bool)
_WINDOWS_PER_PASS, _MOST_PER_STEP = 2048, 512
# Length in words of the passages sampled for training.
_PASSAGE_LENGTH = 64
# Weight deltas are shuffled in chunks of this size. All-zero chunks are skipped.
_CHUNK_SIZE = 2048


class Windows:
    """Overlapping context windows over token sequences. EOS is not scored for `truncated` ones."""

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        end: int,
        truncated: np.ndarray | bool = False,
    ):
        # Each sequence's EOS token is also the first input of the next sequence.
        token_stream = np.pad(np.insert(tokens, offsets, end), (0, CONTEXT), "edge")
        self._from_each_place = sliding_window_view(token_stream, CONTEXT + 1)
        lengths = np.diff(offsets) + 1
        window_counts = np.maximum(-(-(lengths - truncated - _OVERLAP) // _STRIDE), 1)
        bounds = lengths_to_offsets(lengths)
        self.sequences = parent_indices(lengths_to_offsets(window_counts))
        window_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * _STRIDE
        )
        self._starts = bounds[self.sequences] + window_offsets
        self._firsts = _OVERLAP * (window_offsets > 0)
        self._ends = (bounds[1:] - truncated)[self.sequences] - self._starts

    def __len__(self) -> int:
        return len(self._starts)

    def batch(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, targets and loss mask for the selected windows."""
        tokens = self._from_each_place[self._starts[indices]]
        loss_mask = _PREFIX_MASKS.take(self._ends[indices], axis=0, mode="clip")
        loss_mask &= ~_PREFIX_MASKS.take(self._firsts[indices], axis=0)
        return tokens[:, :-1], tokens[:, 1:], loss_mask


@dataclass(frozen=True)
class LanguageModel:
    """A BPE vocabulary path, the frequency rank of each token id and EOS, and the model weights."""

    vocabulary: str
    ranks: np.ndarray
    weights: Weights

    def windows(self, words: Words, truncated: np.ndarray | bool = False) -> Windows:
        """Encode the texts as context windows for the model."""
        ids, offsets = word_encoder(self.vocabulary).encode(words)
        return Windows(self.ranks.take(ids), offsets, self.ranks[-1], truncated)

    def log10_chances(self, words: Words) -> np.ndarray:
        """Return the log10 probability of each text."""
        windows = self.windows(words)
        log_probs = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            indices = slice(start, start + _WINDOWS_PER_PASS)
            inputs, targets, loss_mask = windows.batch(indices)
            forward = attention.ForwardPass(self.weights, inputs, targets, loss_mask)
            log_probs[indices] = np.add.reduceat(
                forward.log_chances, lengths_to_offsets(loss_mask.sum(axis=1))[:-1]
            )
        return np.bincount(windows.sequences, log_probs, len(words.lengths)) / math.log(
            10
        )


def fit_language_model(
    docs: DataFrame,
    unigrams: Unigrams,
    vocabulary: str | None = None,
    *,
    one_passage_in: int = 1,
    passes: int = 2,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on the documents that `unigrams` was computed from.

    Each document is assigned to one of the `passes`, which together make one full epoch. Set
    `one_passage_in` to n to sample only every nth passage. `vocabulary` defaults to
    `byte_bpe_50k.tiktoken` in TOKENIZER_DIR. The weights depend on how the input is partitioned.
    """
    if one_passage_in < 1:
        raise ValueError(f"one_passage_in must be at least 1, got {one_passage_in}")
    vocabulary = vocabulary or vocabulary_file("byte_bpe_50k.tiktoken")
    frequencies = (
        np.append(_subword_counts(unigrams, vocabulary), unigrams.common.ends) + 0.5
    )
    ids_by_frequency = np.argsort(-frequencies, kind="stable")
    weights = attention.init_weights(
        frequencies[ids_by_frequency], np.random.default_rng(seed)
    )
    model = LanguageModel(
        vocabulary, np.argsort(ids_by_frequency).astype(np.int32), weights
    )

    # A small corpus needs many small batches, while a large one trains faster with large batches.
    batch_size = int(
        np.clip(math.sqrt(unigrams.tokens / one_passage_in) / 20, 4, _MOST_PER_STEP)
    )
    for pass_index in range(passes):
        pass_docs = docs.filter(pmod(xxhash64("doc_id"), passes) == pass_index)
        texts = pass_docs.select(text_or_empty().alias("text"))
        model = _train_one_pass(
            texts, model, one_passage_in, batch_size, (seed, pass_index)
        )
    return model


def _subword_counts(unigrams: Unigrams, vocabulary: str) -> np.ndarray:
    """Derive token id counts from the word counts. Collects at most one row per id."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            ids, offsets = word_encoder(vocabulary).encode_each(batch["text"])
            counts = np.bincount(
                ids, np.repeat(batch["count"].to_numpy(), np.diff(offsets))
            )
            seen_ids = np.flatnonzero(counts)
            yield {"id": seen_ids, "uses": counts[seen_ids].astype(np.int64)}

    word_counts = unigrams.counts.select(col("token").alias("text"), "count")
    partial_counts = map_partitions(word_counts, count_subwords, "id long, uses long")
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["id"].to_numpy(),
        totals["uses"].to_numpy(),
        word_encoder(vocabulary).size,
    )


def _sample_passages(
    texts: pa.Array, interval: int, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Return every `interval`-th passage and a mask of those that end before their text does."""
    words, offsets = split_words(texts)
    counts = np.maximum(-(-np.diff(offsets) // _PASSAGE_LENGTH), 1)
    sampled = slice(rng.integers(min(interval, counts.sum())), None, interval)
    text_indices = parent_indices(lengths_to_offsets(counts))[sampled]
    starts = (
        offsets[text_indices]
        + concat_ranges(np.zeros_like(counts), counts)[sampled] * _PASSAGE_LENGTH
    )
    remaining_words = offsets[text_indices + 1] - starts
    lengths = np.minimum(remaining_words, _PASSAGE_LENGTH)
    if interval > 1:
        words = words[concat_ranges(starts, lengths)]
    return (
        Words.numbered(words, lengths_to_offsets(lengths)),
        remaining_words > _PASSAGE_LENGTH,
    )


def _train_one_pass(
    texts: DataFrame,
    model: LanguageModel,
    one_passage_in: int,
    batch_size: int,
    seed: tuple,
) -> LanguageModel:
    """Train one model per partition and average them, weighted by training window count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_model = broadcast_model.value
        n_windows = 0
        weights = {name: array.copy() for name, array in initial_model.weights.items()}
        optimiser = Adam(weights)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in iter_text_slices(batches):
            windows = initial_model.windows(
                *_sample_passages(batch["text"], one_passage_in, rng)
            )
            indices = rng.permutation(len(windows))
            for minibatch in np.array_split(
                indices, math.ceil(len(indices) / batch_size)
            ):
                optimiser.step(
                    attention.ForwardPass(
                        weights, *windows.batch(minibatch)
                    ).gradients(),
                    0.015,
                )
            n_windows += len(indices)
        for name, array in weights.items():
            delta = (array - initial_model.weights[name]).ravel()
            starts = [
                i
                for i in range(0, len(delta), _CHUNK_SIZE)
                if delta[i : i + _CHUNK_SIZE].any()
            ]
            yield {
                "name": [name] * len(starts),
                "first": starts,
                "change": [delta[i : i + _CHUNK_SIZE] for i in starts],
                "windows": [n_windows] * len(starts),
            }

    deltas = map_partitions(
        texts,
        train_partition,
        "name string, first long, change array<float>, windows double",
    )
    weighted_mean = Summarizer.mean(array_to_vector(col("change")), col("windows"))
    weights = {name: array.copy() for name, array in model.weights.items()}
    for name, start, delta in (
        deltas.groupBy("name", "first").agg(weighted_mean).collect()
    ):
        weights[name].reshape(-1)[start : start + _CHUNK_SIZE] += delta.toArray()
    broadcast_model.unpersist()
    return replace(model, weights=weights)


@tidy
def score_texts(docs: DataFrame, model: LanguageModel, unigrams: Unigrams) -> DataFrame:
    """Return each row's `doc_id` and `score`, the log10 probability of its text under `model`.

    `base_score` is the unigram log10 probability over `n_tokens` tokens, of which `n_known` were
    seen in training.

    A null or blank text is scored as a single EOS token. Scores depend only on the text, which can
    be any length, and are unaffected by ids or duplicate rows. With an empty training set, all
    subwords are equally likely and every `base_score` is 0.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (model, unigrams.common)
    )

    def score_batch(texts: pa.Array) -> Columns:
        words, (language_model, common_unigrams) = (
            Words.of(texts),
            broadcast_models.value,
        )
        return {
            "score": language_model.log10_chances(words),
            **common_unigrams.partial_scores(words),
        }

    schema = f"score double, {PARTIAL_SCORES_SCHEMA}"
    return unigrams.complete(
        map_texts(docs, score_batch, schema, ["doc_id"], BATCH_BYTES)
    )
