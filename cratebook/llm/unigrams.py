"""Exact word counts for a corpus, and smoothed unigram scoring of texts based on those counts.

Texts are split on ASCII whitespace with A-Z lower-cased, and each gets one end-of-text token. The
vocabulary grows with the corpus, so it stays in a DataFrame. Only the most common tokens are
broadcast and scored map-side, which also keeps hot keys out of the join for the remaining tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    split,
    when,
)

from cratebook.llm.batches import BATCH_BYTES, Columns, map_partitions, iter_text_slices
from cratebook.llm.documents import text_or_empty
from cratebook.llm.ragged import Spans, Words, list_array
from cratebook.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words string"
)
# A task merges and flushes its buffered counts once they reach this many bytes.
_HELD_BYTES = 16 << 20


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words with their counts, plus the end-of-text token count."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def partial_scores(self, texts: Words) -> Columns:
        """Compute the `PARTIAL_SCORES_SCHEMA` columns using only the common words.

        All other words are scored as unknown and returned space-separated in `rare_words`.
        """
        vocab_indices = pc.index_in(texts.distinct, self.words).fill_null(-1).to_numpy()
        log_counts = np.log10(np.append(self.counts, 0)[vocab_indices] + 0.5)
        rare_positions = np.flatnonzero((vocab_indices < 0)[texts.codes])
        rare_offsets = np.searchsorted(rare_positions, texts.offsets)
        rare_words = list_array(
            texts.distinct.take(texts.codes[rare_positions]), rare_offsets
        )
        return {
            "n_tokens": texts.lengths + 1,
            "n_known": texts.lengths - np.diff(rare_offsets) + (self.ends > 0),
            "log_counts": texts.total(log_counts) + np.log10(self.ends + 0.5),
            "rare_words": pc.binary_join(
                rare_words, pa.scalar(" ", texts.distinct.type)
            ),
        }


@dataclass(frozen=True)
class Unigrams:
    """A unigram model: the `count` per `token`, plus total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int
    common: CommonWords

    @classmethod
    def of(cls, docs: DataFrame, common_words: int = 100_000) -> "Unigrams":
        """Count all tokens, collecting at most `common_words` short words to the driver."""
        texts = docs.select(text_or_empty().alias("text"))
        partial_counts = map_partitions(
            texts, _count_slices, "token string, count long"
        )
        # Counts are pre-aggregated per task, so skip Spark's map-side aggregation.
        by_token = partial_counts.repartition("token").groupBy("token")
        counts = materialize(by_token.agg(F.sum("count").alias("count")))
        end_count = F.sum(when(col("token") == END_TOKEN, col("count")))
        token_count, vocab_size, end_count = (
            n or 0 for n in counts.agg(F.sum("count"), count("*"), end_count).first()
        )
        short_words = counts.filter(length("token").between(1, 64))
        top = short_words.orderBy(desc("count"), "token").limit(common_words).toArrow()
        return cls(
            counts,
            token_count,
            vocab_size,
            CommonWords(
                top["token"].combine_chunks(), top["count"].to_numpy(), end_count
            ),
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Finalize the `PARTIAL_SCORES_SCHEMA` columns into `n_tokens`, `n_known` and `base_score`.

        `base_score` is the sum over a text's tokens of
        log10((count + 0.5) / (tokens + 0.5 * (distinct + 1))).
        """
        with_ids = materialize(df.withColumn("row", monotonically_increasing_id()))
        token = explode(split("rare_words", " ")).alias("token")
        rare_tokens = with_ids.filter(col("rare_words") != "").select("row", token)
        # Rare words were scored as unknown, so correct for those found in the full vocabulary.
        deltas = (
            rare_tokens.join(self.counts.hint("shuffle_hash"), "token")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(2 * col("count") + 1)).alias("gain"),
            )
        )
        numerators = col("log_counts") + col("gain")
        denominators = col("n_tokens") * np.log10(
            self.tokens + 0.5 * (self.distinct + 1)
        )
        return (
            with_ids.join(deltas, "row", "left")
            .fillna({"rare_known": 0, "gain": 0.0})
            .withColumns(
                {
                    "n_known": col("n_known") + col("rare_known"),
                    "base_score": numerators - denominators,
                }
            )
            .drop("row", "log_counts", "rare_words", "rare_known", "gain")
        )


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, end_count = [], 0
    for text_slice in iter_text_slices(batches, BATCH_BYTES):
        words = Words.of(text_slice["text"])
        end_count = end_count + len(text_slice)
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        buffer.append(pa.record_batch({"token": words.distinct, "count": counts}))
        if sum(batch.nbytes for batch in buffer) >= _HELD_BYTES:
            yield _merge_counts(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _merge_counts(pa.concat_batches(buffer))
    if end_count:
        yield {"token": [END_TOKEN], "count": [end_count]}


def _merge_counts(partial_counts: pa.RecordBatch) -> Columns:
    words = Words.numbered(
        Spans.of(partial_counts["token"]), np.array([0, len(partial_counts)])
    )
    totals = np.bincount(words.codes, partial_counts["count"].to_numpy())
    return {"token": words.distinct, "count": totals.astype(np.int64)}
