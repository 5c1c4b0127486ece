"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All texts start in one bucket. Each level splits every bucket on the next radix digit, a fixed-width
chunk of bytes. A bucket is resolved once it holds a single text or its texts are fully consumed;
other buckets pass only their remaining suffixes to the next level. Texts are compared byte by byte,
so hash collisions cannot produce false duplicates.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    substr,
    substring,
    when,
)

from cratebook.llm.documents import row_key, normalize_whitespace
from cratebook.operators.columns import alias_columns
from cratebook.operators.joins import salted_lookup
from cratebook.sources.scratch import materialize, tidy

# Texts with a common prefix are likely duplicates, so the digit width grows at each level.
_PREFIX_GROWTH_FACTOR = 16
_MAX_PREFIX_STEP_BYTES = 1 << 20


@tidy
def exact_duplicates(
    docs: DataFrame,
    *,
    first_digit: int = 256,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row, with `doc_id`, `keep_id` (the group's minimum ID), `group_size`,
    `kept`, `row_key` and the `carry` expressions. `first_digit` is the number of bytes compared at
    the first level.

    Exactly one row per group is marked `kept`, even if the input has fully duplicated rows. Null
    text is treated as empty. A row with a null ID is kept only if all IDs in its group are null.
    Rows that share an ID are grouped independently by their text. Text length is not limited.
    """
    if first_digit < 1:
        raise ValueError(f"a digit must have at least one byte, got {first_digit}")
    pending_df = docs.select(
        col("doc_id").cast("long"),
        struct(row_key(), *alias_columns(carry or {})).alias("carried"),
        lit(0).cast("long").alias("bucket"),
        normalize_whitespace().cast("binary").alias("rest"),
    )
    resolved_dfs, width = [], first_digit
    while not resolved_dfs or not pending_df.isEmpty():
        level_df = materialize(_split_buckets(pending_df, width))
        resolved_df = level_df.filter(~col("open")).drop("rest")
        resolved_dfs.append(resolved_df.withColumn("depth", lit(len(resolved_dfs))))
        pending_df = level_df.filter("open")
        width = min(width * _PREFIX_GROWTH_FACTOR, _MAX_PREFIX_STEP_BYTES)

    # Singleton buckets have a null bucket ID, so partition those rows by row key.
    singleton_key = when(isnull("bucket"), col("carried.row_key"))
    dedup_window = Window.partitionBy(
        "depth", "bucket", "doc_id", singleton_key
    ).orderBy("carried.row_key")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(dedup_window) == 1
    )
    return reduce(DataFrame.union, resolved_dfs).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "carried.*"
    )


def _split_buckets(df: DataFrame, width: int) -> DataFrame:
    """Split each bucket on the next `width` bytes and flag unresolved buckets as `open`.

    To handle skew, bucket sizes use partial aggregation and large buckets are salted across tasks.
    """
    digits_df = df.select(
        "doc_id",
        "carried",
        "bucket",
        substring("rest", 1, width).alias("digit"),
        substr("rest", lit(width + 1)).alias("rest"),
    )
    bucket_stats_df = digits_df.groupBy("bucket", "digit").agg(
        count("*").alias("count"), F.min("doc_id").alias("smallest_id")
    )
    child_buckets_df = materialize(
        bucket_stats_df.filter(col("count") > 1).withColumn(
            "child", monotonically_increasing_id()
        )
    )
    is_open = isnotnull("child") & (length("digit") == width)
    return salted_lookup(
        digits_df,
        child_buckets_df,
        ["bucket", "digit"],
        "doc_id",
        sizes=child_buckets_df,
    ).select(
        "doc_id",
        "carried",
        col("child").alias("bucket"),
        coalesce("smallest_id", "doc_id").alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        is_open.alias("open"),
        when(is_open, col("rest")).alias("rest"),
    )
