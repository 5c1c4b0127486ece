"""Skew-resistant joins and per-key deduplication."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from cratebook.functions.cells import ColumnOrName
from cratebook.operators.columns import alias_columns

# Keys with at most this many rows are not worth salting, regardless of their share.
_MIN_HOT_KEY_ROWS = 256
# Maximum size of a key filter in 64-bit words. Each word holds about eight keys before saturating.
_FILTER_WORDS = 1 << 20


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salt: str | None = None,
    parts: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A table just aggregated by the same keys, the usual
    case here, violates the first condition. Adding a hash of the keys to the join satisfies both,
    and saves the sort from comparing links with a common prefix. There is no broadcast hint: Spark
    broadcasts a side only when it finds it small enough.

    AQE measures partitions by compressed size, so it underestimates those with many near-duplicate
    rows. Known skew can be spread with `salt`, a column that distinguishes the rows. Salting applies
    to rows with a null join key, which never match, and to keys for which `parts`, an expression
    over the keys giving the number of salt buckets, exceeds 1. The table's rows for such a key are
    replicated once per bucket.
    """
    row_hash = table_hash = xxhash64(*[col(key).cast("string") for key in on])
    if parts is not None:
        table = table.withColumn("_copy", explode(sequence(lit(0), parts - 1)))
        table_hash = table_hash.bitwiseXOR(col("_copy"))
        row_hash = row_hash.bitwiseXOR(pmod(xxhash64(salt), parts))
    if salt is not None:
        row_hash = when(reduce(or_, map(isnull, on)), xxhash64(salt)).otherwise(
            row_hash
        )
    left = rows.withColumn("_key_hash", row_hash)
    right = table.withColumn("_key_hash", table_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash", "_copy")


def salt_buckets_for_share(share: float, num_partitions: int) -> int:
    """Return the number of salt buckets, a power of two, for a key with this share of the rows."""
    return 1 << max(math.ceil(math.log2(share * num_partitions)), 0)


def salt_buckets_for_key(
    key: Column, buckets_by_key: Mapping[str, int]
) -> Column | None:
    """Build `parts` for `lookup` from hot-key bucket counts. Costs a few set lookups per row."""
    cases = [
        when(
            key.isin(
                *(
                    hot_key
                    for hot_key in buckets_by_key
                    if buckets_by_key[hot_key] == parts
                )
            ),
            parts,
        )
        for parts in sorted(set(buckets_by_key.values()) - {1})
    ]
    return coalesce(*cases, lit(1)) if cases else None


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt: str,
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup`, but count rows per key first and salt hot keys according to their size.

    `salt` is a column that distinguishes rows with the same key. `sizes` provides the row `count`
    per key when it is already known or cheaper to compute elsewhere. A key is hot if it exceeds one
    shuffle partition's share of the rows, so the partition count bounds the keys collected.
    """
    sizes = rows.groupBy(*on).count() if sizes is None else sizes
    num_partitions = shuffle_partitions(rows)
    key_hash = xxhash64(*[col(name).cast("string") for name in on]).cast("string")
    # The empty label accumulates the grand total. Only large keys are also counted individually.
    labels = array(lit(""), when(col("count") > _MIN_HOT_KEY_ROWS, key_hash))
    labelled_counts = sizes.select(explode(labels).alias("name"), "count").dropna()
    totals = labelled_counts.groupBy("name").agg(F.sum("count").alias("count"))
    top_counts = dict(totals.orderBy(desc("count")).limit(num_partitions + 1).collect())
    total = top_counts.pop("", 0)
    buckets_by_key = {
        key: salt_buckets_for_share(count / total, num_partitions)
        for key, count in top_counts.items()
    }
    return lookup(
        rows, table, on, how, salt, salt_buckets_for_key(key_hash, buckets_by_key)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    sizes: tuple[str, str],
    salts: tuple[str, str],
    tile: int = 256,
) -> DataFrame:
    """Join two sides that may be skewed on the same key, in tiles of about `tile` by `tile` rows.

    Both sides must have the two `sizes` columns: the key's left and right row counts. `salts` names
    a column on each side that distinguishes its rows. The partition count is fixed, because Spark
    would otherwise size partitions by the small input rather than the much larger output.
    """
    join_keys = [*dict.fromkeys([*on, *sizes]), "_band_0", "_band_1"]
    band_counts = [ceil(col(size) / tile) for size in sizes]

    def assign_tiles(rows: DataFrame, side: int) -> DataFrame:
        band = pmod(xxhash64(salts[side]), band_counts[side])
        opposite_bands = explode(
            sequence(lit(0).cast("long"), band_counts[1 - side] - 1)
        )
        replicated = rows.select(
            "*", band.alias(f"_band_{side}"), opposite_bands.alias(f"_band_{1 - side}")
        )
        return replicated.repartition(shuffle_partitions(rows), *join_keys).hint(
            "merge"
        )

    return (
        assign_tiles(left, 0)
        .join(assign_tiles(right, 1), join_keys)
        .drop("_band_0", "_band_1")
    )


def broadcast_if_small(table: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Count a table of fixed-width rows and add a broadcast hint if it has at most `max_rows`."""
    return broadcast(table) if table.count() <= max_rows else table


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the plan as a literal, avoiding the Python tasks of `createDataFrame`."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in `other`."""
    return lookup(rows, other.select(*on).distinct(), on, "left_semi").select(
        *rows.columns
    )


def bloom_prefilter(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key exists in `other`, plus some false positives, without shuffling `rows`.

    Use this before an exact join. The keys are broadcast as a Bloom filter of bounded size, so a
    very large key set only raises the false positive rate.
    """
    key_hash = xxhash64(*[col(name).cast("string") for name in on])
    word_index = pmod(key_hash, _FILTER_WORDS)
    one = lit(1).cast("long")
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (32, 40, 48)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), might_match, "left_semi")


def might_contain_key(other: DataFrame, key: str) -> Column:
    """Return a predicate that is true if `key` exists in `other` or has a hash collision there.

    It saturates sooner than `bloom_prefilter`, but as a predicate it is pushed down to the scan,
    ahead of any upstream joins.
    """
    hash_bucket = pmod(xxhash64(col(key).cast("string")), _FILTER_WORDS)
    return hash_bucket.isin(broadcast(other.select(hash_bucket).distinct()))


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in `other`."""
    return lookup(rows, other.select(*on).distinct(), on, "left_anti").select(
        *rows.columns
    )


def repartition_for_fanout(rows: DataFrame) -> DataFrame:
    """Spread distinct rows across all shuffle partitions before a fan-out step.

    Spark sizes tasks by input bytes, so it would otherwise run such a step in only a few tasks.
    """
    return rows.repartition(shuffle_partitions(rows), *rows.columns)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order`, with any `aggregates` over all the key's rows."""
    return _one_per_key(rows, keys, min_by, order, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`, with any `aggregates` over all the key's rows."""
    return _one_per_key(rows, keys, max_by, order, aggregates)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    selector: Callable[[Column, Column], Column],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Partial aggregation lets each task shuffle only one row per key.
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = selector(struct(*value_columns), struct(*order)).alias("_chosen")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *alias_columns(aggregates))
        .select(*keys, "_chosen.*", *aggregates)
    )
