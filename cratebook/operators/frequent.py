"""Detect heavy-hitter links with a frequent-items sketch, without shuffling the input rows."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from cratebook.operators.joins import salt_buckets_for_share, shuffle_partitions
from cratebook.operators.validation import filter_linked_rows

# Sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64
# Cap the sketch's resolution at one in this many rows to stay within Spark's size limits.
_MAX_ONE_IN = 50_000

# Maps each link that is too frequent for a single join task to its number of salt buckets.
HotLinks = Mapping[str, int]
NO_HOT_LINKS: HotLinks = MappingProxyType({})


def frequent_links(rows: DataFrame, k: int) -> DataFrame:
    """Return each `link` in at least 1/`k` of the `total` linked rows, with its `approx_rows`.

    A frequent-items sketch with 10 * `k` counters has an error below 25% of that threshold. A
    cutoff at 75% of the threshold therefore gives no false negatives and no links below 50% of it.
    """
    num_counters = lit(10 * k)
    sketch = call_function("approx_top_k_accumulate", col("link"), num_counters)
    groups = filter_linked_rows(rows).groupBy(spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = groups.agg(sketch.alias("sketch"), count("*").alias("total"))
    # Group by a constant, because Spark fails when combining sketches over empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_links = call_function("approx_top_k_estimate", col("sketch"), lit(2 * k))
    estimates = merged.select("total", inline(top_links).alias("link", "approx_rows"))
    return estimates.filter(col("approx_rows") >= 0.75 * col("total") / k)


def find_hot_links(rows: DataFrame) -> HotLinks:
    """Return salt bucket counts for links exceeding one shuffle partition's share of the rows."""
    num_partitions = shuffle_partitions(rows)
    estimates = frequent_links(rows, min(num_partitions, _MAX_ONE_IN)).collect()
    return {
        row.link: salt_buckets_for_share(row.approx_rows / row.total, num_partitions)
        for row in estimates
    }
