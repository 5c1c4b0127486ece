"""Character-level interpolated Kneser-Ney language models backed by sorted hash arrays.

An n-gram is a row of `ORDER` code points, the last of which is predicted. Words are padded with
spaces, so n-grams never cross word boundaries and a text's negative log-likelihood is the sum over
its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratebook.llm.ragged import (
    Words,
    code_points,
    extend_hash,
    find,
    lengths_to_offsets,
    concat_ranges,
    to_python_strings,
)

ORDER = 4


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = extend_hash(hashes, column)
    return hashes


@dataclass(frozen=True)
class Spelling:
    """Dictionary-encoded character n-grams for a batch of texts.

    The n-grams of distinct word `i` are `grams[codes[offsets[i]:offsets[i + 1]]]`.
    """

    words: Words
    grams: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spelling":
        """Lowercase the texts and extract n-grams from runs of letters and combining marks."""
        words = Words.of(texts).bare()
        cleaned_words = pc.replace_substring_regex(
            words.distinct, r"^\PL+|[^\pL\pM]\PL*", " "
        )
        letter_runs = pc.ascii_split_whitespace(cleaned_words)
        run_lengths = pc.utf8_length(letter_runs.flatten()).to_numpy()
        padding = " " * (ORDER - 1)
        padded_chars = code_points(
            padding.join(["", *to_python_strings(letter_runs.flatten()), " "])
        )
        # Each run yields one n-gram per letter, plus one for the end boundary.
        ngram_counts = run_lengths + (run_lengths > 0)
        windows = np.lib.stride_tricks.sliding_window_view(padded_chars, ORDER)
        starts = concat_ranges(
            lengths_to_offsets(run_lengths + len(padding))[:-1], ngram_counts
        )
        encoded = pa.array(_hash_ngrams(windows)[starts]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_starts = np.empty(len(encoded.dictionary), np.int64)
        unique_starts[codes] = starts
        return cls(
            words,
            windows[unique_starts],
            codes,
            lengths_to_offsets(ngram_counts)[letter_runs.offsets.to_numpy()],
        )


@dataclass(frozen=True)
class _HashLookupTable:
    """A lookup table keyed by sorted hashes. The last value is the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        return self.values[find(self.hashes, _hash_ngrams(ngrams))]


def discount(n_singletons, n_doubletons):
    """Estimate the discount from the number of n-grams seen once and twice. Accepts Columns too."""
    return (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)


def level(
    ngrams: np.ndarray,
    counts: np.ndarray,
    context_totals: np.ndarray,
    discounts: np.ndarray | float,
) -> tuple[_HashLookupTable, _HashLookupTable]:
    """Build the discounted probability and back-off tables for distinct n-grams of one order.

    `context_totals` holds the total count of each n-gram's context. It may include pruned n-grams,
    whose probability mass is assigned to the back-off weights.
    """
    context_hashes, first_indices, context_ids = np.unique(
        _hash_ngrams(ngrams[:, :-1]), return_index=True, return_inverse=True
    )
    ngram_hashes, sort_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
    discounted_probs = ((counts - discounts) / context_totals)[sort_indices]
    pruned_mass = context_totals[first_indices] - np.bincount(context_ids, counts)
    discount_mass = np.bincount(context_ids, np.full(len(counts), discounts))
    backoff_weights = (pruned_mass + discount_mass) / context_totals[first_indices]
    return _HashLookupTable(
        ngram_hashes, np.append(discounted_probs, 0)
    ), _HashLookupTable(context_hashes, np.append(backoff_weights, 1))


@dataclass(frozen=True)
class KneserNey:
    """Discounted probabilities and context back-off weights for each n-gram order from 1 up."""

    levels: list[tuple[_HashLookupTable, _HashLookupTable]]
    alphabet: int

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int
    ) -> "KneserNey":
        """Fit a model from distinct n-grams with positive counts.

        `alphabet_size` includes one extra symbol for unseen letters. Lower orders use continuation
        counts, the number of distinct preceding characters (Chen and Goodman, 1998).
        """
        levels = []
        for _ in range(ORDER):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            _, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)[context_ids]
            levels.append(
                level(
                    ngrams, counts, context_totals, discount(n_singletons, n_doubletons)
                )
            )
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(levels[::-1], alphabet_size)

    def chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / self.alphabet)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            suffixes = ngrams[:, -order:]
            probs = (
                discounted_probs[suffixes] + backoff_weights[suffixes[:, :-1]] * probs
            )
        return probs
