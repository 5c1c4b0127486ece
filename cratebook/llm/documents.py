"""Corpus table helpers and the column expressions shared by all document operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    xxhash64,
)

from cratebook.functions.cells import ColumnOrName

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercased input.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def normalize_whitespace() -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII punctuation and whitespace, lowercasing only A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    Documents with a null ID belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def row_key() -> Column:
    """Build `row_key`, a composite key that distinguishes documents with null or duplicate IDs."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("text")
    return struct(*fields).alias("row_key")


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, *, once: bool = False
) -> DataFrame:
    """Keep documents whose `row_key` is in `keys_df`, deduplicating by key if `once` is set."""
    keyed_docs = docs.select(row_key(), struct("*").alias("document"))
    matched = keyed_docs.join(keys_df.select("row_key"), "row_key", "left_semi")
    if once:
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("document")
        )
        matched = matched.withColumn("place", row_number).filter(col("place") == 1)
    return matched.select("document.*")
