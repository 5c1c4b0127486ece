"""Document quality scoring by co-training (Blum and Mitchell, 1998) on two feature views.

The content view uses bag-of-words and repetition features. The metadata view uses the document's
origin and layout, but none of its words. In each round, both classifiers score all unlabelled
documents and add their most confident predictions to each other's training set. They are then
calibrated on held-out labels and combined.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cratebook.llm.batches import Columns, map_partitions, iter_text_slices
from cratebook.llm.documents import text_or_empty
from cratebook.llm.learning import (
    sample_labels,
    fit_logistic,
    resolve_labels,
    predict_logits,
    sigmoid,
)
from cratebook.llm.ragged import Words, parent_indices, sums, utf8_bytes
from cratebook.operators.joins import anti_join, literal_table
from cratebook.operators.ordering import top_per_group
from cratebook.sources.scratch import materialize, tidy

VIEWS = ("content", "metadata")

_WORD_BUCKETS, _ORIGIN_BUCKETS = 192, 64
_CALIBRATE_ONE_IN = 4
# ASCII character classes whose proportions are layout features. Other bytes form one extra class.
_LAYOUT_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "|\t",
    "#$%&*<>=@^_{}~",
)


@dataclass(frozen=True)
class _Examples:
    """Training examples for one view. Pseudo-labels get a lower weight than true labels."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, column: str, weight: float = 1.0) -> "_Examples":
        return cls(
            _unpack_features(table[column].combine_chunks()),
            table["label"].to_numpy(),
            np.full(len(table), weight),
        )

    def __add__(self, other: "_Examples") -> "_Examples":
        return _Examples(
            *map(
                np.concatenate,
                zip(vars(self).values(), vars(other).values(), strict=True),
            )
        )

    def fit(self) -> np.ndarray:
        return fit_logistic(self.features, self.labels, self.weights)


@tidy
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_label: int = 4000,
    exchanges: int = 3,
    picks: int = 200,
    confidence: float = 0.9,
) -> DataFrame:
    """Return each row's `doc_id` with `score`, `content_score` and `metadata_score` in [0, 1].

    `docs` must also have `lang`, `source` and `n_chars`. Training starts from at most
    `docs_per_label` documents per class in `labels` (`doc_id`, `label`), where 1 is high quality
    and 0 is low. In each of `exchanges` co-training rounds, each view pseudo-labels at most `picks`
    documents per class, all with a predicted probability of at least `confidence`. Scores are
    calibrated to the positive rate in `labels`.

    Null text is treated as empty, and null metadata as a separate value. Texts are never truncated,
    and duplicate rows get identical scores. Rows with a null id are unlabelled. Null labels are
    ignored and conflicting labels resolve to 1. If there are no labels, every score is 0.5.
    """
    features = materialize(
        _extract_view_features(docs).withColumn("row", monotonically_increasing_id())
    )
    labelled = features.join(sample_labels(features, labels, docs_per_label), "doc_id")
    deduplicated = labelled.groupBy("draw", "label").agg(
        *[F.min(view).alias(view) for view in VIEWS]
    )
    sample = deduplicated.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    if not len(sample):
        score_columns = ("score", *(f"{view}_score" for view in VIEWS))
        return features.select(
            "doc_id", *[lit(0.5).alias(name) for name in score_columns]
        )

    held_out = np.arange(len(sample)) % _CALIBRATE_ONE_IN == _CALIBRATE_ONE_IN - 1
    examples = {view: _Examples.of(sample.filter(~held_out), view) for view in VIEWS}
    unlabelled = materialize(anti_join(features, resolve_labels(labels), ["doc_id"]))
    used_row_ids: list[int] = []
    for _ in range(exchanges):
        models = {view: examples[view].fit() for view in VIEWS}
        used_rows = broadcast(
            literal_table(docs.sparkSession, zip(used_row_ids), "row long")
        )
        candidates = unlabelled.join(used_rows, "row", "left_anti")
        pseudo_labels = _select_pseudo_labels(candidates, models, picks, confidence)
        used_row_ids += pseudo_labels["row"].to_pylist()
        for view in VIEWS:
            if len(new_examples := pseudo_labels.filter(pc.field("pupil") == view)):
                examples[view] += _Examples.of(new_examples, "features", 0.5)

    models = {view: examples[view].fit() for view in VIEWS}
    positive_rate = resolve_labels(labels).agg(avg("label")).first()[0]
    return _combined_scores(
        features,
        models,
        sample.filter(held_out) if held_out.any() else sample,
        positive_rate,
    )


def _extract_view_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the features of both views, packed as float16 bytes."""

    def hash_bucket(name: str) -> Column:
        return pmod(xxhash64(lit(name), name), _ORIGIN_BUCKETS).alias(name)

    log_n_chars = log1p(greatest(col("n_chars").try_cast("long"), lit(0))).alias(
        "stated_size"
    )
    inputs = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        hash_bucket("lang"),
        hash_bucket("source"),
        log_n_chars,
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            views = {
                "content": _content_features(batch["text"]),
                "metadata": _metadata(batch),
            }
            packed = {
                name: [row.tobytes() for row in matrix.astype("<f2")]
                for name, matrix in views.items()
            }
            yield {"doc_id": batch["doc_id"]} | packed

    return map_partitions(
        inputs, extract_features, "doc_id long, content binary, metadata binary"
    )


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute hashed term frequencies and consecutive-repeat, top-word and distinct-word ratios."""
    words = Words.of(texts)
    terms, doc_indices, counts = words.postings()
    doc_lengths = np.maximum(words.lengths, 1)
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).view(np.int64)
    bag_of_words = np.bincount(
        doc_indices * _WORD_BUCKETS + buckets[terms], counts, len(texts) * _WORD_BUCKETS
    )

    is_repeat = np.diff(words.codes, prepend=-1) == 0
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_indices, counts)
    repetition = [
        sums(is_repeat.astype(np.int64), words.offsets),
        max_term_counts,
        np.bincount(doc_indices, minlength=len(texts)),
    ]
    return 4 * np.sqrt(
        np.column_stack([bag_of_words.reshape(-1, _WORD_BUCKETS), *repetition])
        / doc_lengths[:, None]
    )


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Compute hashed source and language features, character class ratios and size features."""
    origin = np.zeros((len(batch), _ORIGIN_BUCKETS))
    for name in ("lang", "source"):
        origin[np.arange(len(batch)), batch[name].to_numpy()] = 1

    byte_classes = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_LAYOUT_CHAR_CLASSES, 1):
        byte_classes[list(characters.encode())] = class_id
    data, offsets = utf8_bytes(batch["text"])
    n_classes = len(_LAYOUT_CHAR_CLASSES) + 1
    sizes = np.diff(offsets) + 1
    counts = np.bincount(
        parent_indices(offsets) * n_classes + byte_classes[data],
        minlength=len(batch) * n_classes,
    )
    layout = 8 * np.sqrt(counts.reshape(-1, n_classes) / sizes[:, None])

    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = [
        len(compressor.compress(text)) for text in np.split(data, offsets[1:-1])
    ]
    return np.column_stack(
        [
            origin,
            layout,
            np.log(sizes),
            np.log(compressed_sizes),
            batch["stated_size"].to_numpy(),
        ]
    )


def _unpack_features(packed: pa.Array) -> np.ndarray:
    return utf8_bytes(packed)[0].view("<f2").reshape(len(packed), -1).astype(np.float32)


def _select_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, np.ndarray], picks: int, confidence: float
) -> pa.Table:
    """Return each view's most confident rows per `label`, with the other view's `features`."""

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for teacher, student in (VIEWS, VIEWS[::-1]):
                logits = predict_logits(
                    models[teacher], _unpack_features(batch[teacher])
                )
                for label, margins in enumerate([-logits, logits]):
                    top_indices = np.argsort(-margins, kind="stable")[:picks]
                    top_indices = top_indices[
                        sigmoid(margins[top_indices]) >= confidence
                    ]
                    yield {
                        "pupil": [student] * len(top_indices),
                        "label": [label] * len(top_indices),
                        "margin": margins[top_indices],
                        "row": batch["row"].take(top_indices),
                        "features": batch[student].take(top_indices),
                    }

    candidates = map_partitions(
        unlabelled,
        select_candidates,
        "pupil string, label int, margin double, row long, features binary",
    )
    selected = top_per_group(
        candidates, ["pupil", "label"], [desc("margin"), "row"], picks
    )
    return selected.toArrow().sort_by("row")


def _combined_scores(
    features: DataFrame,
    models: dict[str, np.ndarray],
    calibration_set: pa.Table,
    positive_rate: float,
) -> DataFrame:
    """Calibrate each view's logits with Platt scaling and combine them by logistic regression."""
    labels = calibration_set["label"].to_numpy()
    weights = (
        np.array([1 - positive_rate, positive_rate])[labels]
        * len(labels)
        / np.bincount(labels)[labels]
    )

    def predict_raw(view: str, packed: pa.Array) -> np.ndarray:
        return predict_logits(models[view], _unpack_features(packed))[:, None]

    raw_logits = {
        view: predict_raw(view, calibration_set[view].combine_chunks())
        for view in VIEWS
    }
    calibrators = {
        view: fit_logistic(raw_logits[view], labels, weights) for view in VIEWS
    }
    stacking_model = fit_logistic(
        np.column_stack(
            [predict_logits(calibrators[view], raw_logits[view]) for view in VIEWS]
        ),
        labels,
        weights,
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            logits = {
                view: predict_logits(calibrators[view], predict_raw(view, batch[view]))
                for view in VIEWS
            }
            combined_logits = predict_logits(
                stacking_model, np.column_stack(list(logits.values()))
            )
            view_scores = {f"{view}_score": sigmoid(logits[view]) for view in VIEWS}
            yield {
                "doc_id": batch["doc_id"],
                "score": sigmoid(combined_logits),
            } | view_scores

    return map_partitions(
        features,
        score_partition,
        "doc_id long, score double, content_score double, metadata_score double",
    )
