"""Score toxicity with a bidirectional recurrent network over word and character features.

Each input concatenates a word embedding (for in-vocabulary words) with a character trigram
embedding. The network (`gru`) runs on overlapping windows that cover the whole text, and a document
gets its maximum window score. Labels are document-level, so training also uses that top window.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cratebook.llm import gru
from cratebook.llm.batches import Columns, map_texts, map_partitions
from cratebook.llm.documents import text_or_empty
from cratebook.llm.learning import (
    Adam,
    Gradients,
    RowGradient,
    Weights,
    sample_labels,
    sigmoid,
)
from cratebook.llm.ragged import (
    Words,
    code_points,
    extend_hash,
    find,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_python_strings,
    sums,
)

# Minimum score at which a document is classified as toxic.
THRESHOLD = 0.3

_WINDOW, _STRIDE = 48, 40
_WORD_WIDTH, _CHARACTER_WIDTH, _HIDDEN = 8, 8, 12
_TRIGRAM_BUCKETS = 1 << 16
_COMMON_WORDS, _TELLING_WORDS = 2000, 20_000
# Minimum likelihood-ratio statistic for a word to count as discriminative.
_DISCRIMINATIVE_THRESHOLD = 12.0
_DOCS_PER_STEP, _WINDOWS_PER_PASS = 24, 384


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted vocabulary hashes and network weights. Without weights, all scores are 0."""

    vocabulary: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window score, from 0 to 1. A text without words scores 0."""
        if not self.weights:
            return np.zeros(len(texts))
        batch = _EncodedBatch(self, Words.of(texts).bare())
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, batch.text_of_window, batch.logits().astype(float))
        return sigmoid(max_logits)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_label: int = 4000,
    bytes_per_label: int = 8 << 20,
    steps: int = 240,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a bounded sample of the documents labeled 0 or 1 in `labels` (`doc_id`, `label`).

    For each label, the sample has at most `docs_per_label` distinct, untruncated texts totaling at
    most `bytes_per_label` bytes. Null and unmatched labels are ignored, and conflicting labels
    resolve to 1. If no toxic text contains words, the model scores everything 0.
    """
    labeled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        sample_labels(docs, labels, docs_per_label), "doc_id"
    )
    deduplicated_df = (
        labeled_df.filter(octet_length("text") <= bytes_per_label // 4)
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
    )
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    sample_df = deduplicated_df.withColumn("bytes", running_bytes).filter(
        col("bytes") <= bytes_per_label
    )
    # Train on an executor: it takes many times the sample's size in memory, which the driver would
    # never release.
    fit = partial(_fit_sample, steps=steps, seed=seed)
    model_rows = map_partitions(sample_df.repartition(1), fit, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else ToxicityModel(np.zeros(0, np.uint64), {})
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], steps: int, seed: int
) -> Iterator[Columns]:
    if batch_list := list(batches):
        sort_keys = [("label", "ascending"), ("bytes", "ascending")]
        sample = pa.concat_batches(batch_list).sort_by(sort_keys)
        model = train(sample["text"], sample["label"].to_numpy(), steps, seed)
        yield {"model": [pickle.dumps(model)]}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns and a `score` from 0 to 1, in one pass without a shuffle.

    Null texts and those without words score 0. Each row is scored independently on its full text,
    regardless of its id, its other columns or any duplicate rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": broadcast_model.value.scores(texts)}

    return map_texts(docs, score_batch, "score double", carry)


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Fit a model to texts labeled 0 or 1, running `steps` optimizer steps."""
    words = Words.of(texts).bare()
    non_toxic, toxic = (
        np.flatnonzero((labels == label) & (words.lengths > 0)) for label in (0, 1)
    )
    if not len(toxic):
        return ToxicityModel(np.zeros(0, np.uint64), {})
    rng = np.random.default_rng(seed)
    unique_rows = _deduplicate_texts(words)
    vocabulary, toxicity_priors = _build_vocabulary(
        words.take(unique_rows), labels[unique_rows]
    )
    weights = gru.initial_weights(_WORD_WIDTH + _CHARACTER_WIDTH, _HIDDEN, rng)
    weights["words"] = np.zeros((len(vocabulary) + 1, _WORD_WIDTH), np.float32)
    weights["words"][:-1, 0] = toxicity_priors
    weights["trigrams"] = np.zeros((_TRIGRAM_BUCKETS, _CHARACTER_WIDTH), np.float32)

    model = ToxicityModel(vocabulary, weights)
    optimizer = Adam(weights)
    strata = (toxic, _DOCS_PER_STEP // 3), (
        non_toxic,
        _DOCS_PER_STEP - _DOCS_PER_STEP // 3,
    )
    for step in range(steps):
        rows = np.concatenate(
            [rng.choice(docs, count) for docs, count in strata if len(docs)]
        )
        batch = _EncodedBatch(model, words.take(rows))
        optimizer.step(batch.gradients(labels[rows]), 0.03 * (1 - step / steps))
    return model


def _deduplicate_texts(words: Words) -> np.ndarray:
    """Return the indices of non-empty texts that share no MinHash with an earlier text.

    Near-duplicates of a toxic text would make every rare word in it look discriminative.
    """
    word_hashes = words.hashes()[words.codes]
    shingles = extend_hash(
        extend_hash(word_hashes, np.roll(word_hashes, -1)), np.roll(word_hashes, -2)
    )
    non_empty = np.flatnonzero(words.lengths)
    unique_rows = non_empty
    for salt in np.arange(3, dtype=np.uint64):
        signatures = np.minimum.reduceat(
            extend_hash(salt, shingles), words.offsets[non_empty]
        )
        unique_rows = np.intersect1d(
            unique_rows, non_empty[np.unique(signatures, return_index=True)[1]]
        )
    return unique_rows


def _build_vocabulary(
    words: Words, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of common and discriminative words, and their toxicity priors.

    The prior initializes a word's embedding, so rare words contribute from the first step.
    """
    terms, docs, _ = words.postings()
    doc_freq = np.bincount(terms, minlength=len(words.distinct))
    toxic_freq = np.bincount(terms, labels[docs], len(words.distinct))
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    toxic_rate = (toxic_freq + base_rate) / (doc_freq + 1)
    g_statistic = 2 * (
        toxic_freq * np.log(toxic_rate / base_rate)
        + (doc_freq - toxic_freq) * np.log((1 - toxic_rate) / (1 - base_rate))
    )
    discriminative = np.argsort(-g_statistic, kind="stable")[:_TELLING_WORDS]
    common = np.argsort(-doc_freq, kind="stable")[:_COMMON_WORDS]
    vocab_codes = np.union1d(
        discriminative[g_statistic[discriminative] >= _DISCRIMINATIVE_THRESHOLD],
        common[doc_freq[common] > 1],
    )
    toxicity_priors = (
        3
        * np.maximum(toxic_rate - base_rate, 0)
        / (1 - base_rate)
        * np.minimum(g_statistic / (3 * _DISCRIMINATIVE_THRESHOLD), 1)
    )
    hashes, indices = np.unique(words.hashes()[vocab_codes], return_index=True)
    return hashes, toxicity_priors[vocab_codes[indices]]


class _EncodedBatch:
    """Network inputs for a batch of texts: an embedding per distinct word, and window bounds."""

    def __init__(self, model: ToxicityModel, words: Words):
        self._weights = model.weights
        self._codes = words.codes
        self._word_rows = find(model.vocabulary, words.hashes())
        self._trigrams, self._trigram_offsets = _trigrams(words.distinct)
        trigram_counts = np.maximum(np.diff(self._trigram_offsets), 1).astype(
            np.float32
        )
        self._scales = trigram_counts[:, None] ** -1
        trigram_sums = sums(
            self._weights["trigrams"].take(self._trigrams, axis=0),
            self._trigram_offsets,
        )
        self._vectors = np.hstack(
            [self._weights["words"][self._word_rows], trigram_sums * self._scales]
        )

        # The last window is aligned to the end of the text, so only short texts need padding.
        max_shifts = np.maximum(words.lengths - _WINDOW, 0)
        counts = -(-max_shifts // _STRIDE) + (words.lengths > 0)
        self.text_of_window = text_ids = parent_indices(lengths_to_offsets(counts))
        shifts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * _STRIDE, max_shifts[text_ids]
        )
        self._starts = words.offsets[text_ids] + shifts
        self._ends = words.offsets[text_ids + 1]

    def _run(
        self, windows: np.ndarray | slice
    ) -> tuple[gru.Pass, np.ndarray, np.ndarray]:
        positions = self._starts[windows] + np.arange(_WINDOW)[:, None]
        codes = self._codes.take(positions, mode="clip")
        mask = positions < self._ends[windows]
        inputs = self._vectors.take(codes, axis=0)
        inputs[~mask] = 0
        return gru.Pass(self._weights, inputs, mask), codes, mask

    def logits(self) -> np.ndarray:
        """Compute the logit of every window."""
        logits = np.empty(len(self._starts), self._vectors.dtype)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            windows = slice(start, start + _WINDOWS_PER_PASS)
            logits[windows] = self._run(windows)[0].logits
        return logits

    def gradients(self, labels: np.ndarray) -> Gradients:
        """Compute the gradients of the mean cross-entropy loss. Every text must contain words."""
        by_logit = np.lexsort((-self.logits(), self.text_of_window))
        top_windows = by_logit[
            np.searchsorted(self.text_of_window, np.arange(len(labels)))
        ]
        forward, codes, mask = self._run(top_windows)
        d_logits = (sigmoid(forward.logits) - labels).astype(
            forward.logits.dtype
        ) / len(labels)
        gradients, d_inputs = forward.gradients(d_logits)

        used_codes, d_vectors = RowGradient.summed(codes[mask], d_inputs[mask])
        lengths = np.diff(self._trigram_offsets)[used_codes]
        d_trigrams = np.repeat(
            d_vectors[:, _WORD_WIDTH:] * self._scales[used_codes], lengths, axis=0
        )
        return gradients | {
            "words": RowGradient.summed(
                self._word_rows[used_codes], d_vectors[:, :_WORD_WIDTH]
            ),
            "trigrams": RowGradient.summed(
                self._trigrams[
                    concat_ranges(self._trigram_offsets[used_codes], lengths)
                ],
                d_trigrams,
            ),
        }


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each character, and per-word offsets."""
    lengths = pc.utf8_length(words).to_numpy()
    chars = code_points(" ".join(["", *to_python_strings(words), " "])).astype(
        np.uint64
    )
    hashes = extend_hash(
        chars[:-2] << np.uint64(42) | chars[1:-1] << np.uint64(21), chars[2:]
    )
    buckets = (hashes % np.uint64(_TRIGRAM_BUCKETS)).view(np.int64)
    return buckets[
        concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)
    ], lengths_to_offsets(lengths)
