"""Usage statistics for reasons, genres, styles and works across all sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from cratebook.operators.frequent import frequent_links
from cratebook.operators.validation import catalog_entries
from cratebook.sources.schemas import DESCRIPTOR_CELLS, ROW_KEYS
from cratebook.sources.workspace import Workspace

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1%.
_DISTINCT_SKETCH_BITS = 13


def descriptor_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every reason, genre and style in use, with its entry and sheet counts."""
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    return (
        entries.unpivot(
            [*ROW_KEYS, "listened"], list(DESCRIPTOR_CELLS), "field", "tags"
        )
        .withColumn("tag", explode(array_distinct("tags")))
        .groupBy("field", "tag")
        .agg(
            count("*").alias("entries"),
            count_if("listened").alias("listened"),
            count_distinct("sheet_id").alias("sheets"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def approx_reason_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sheet and work counts per reason. Reason '' is the total over all reasons.

    Only small HyperLogLog sketches are shuffled, never the sheet IDs and links themselves.
    """

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _DISTINCT_SKETCH_BITS))

    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    return (
        entries.filter(array_size("reasons") > 0)
        .withColumn("reason", explode(array_union("reasons", array(lit("")))))
        .groupBy("reason")
        .agg(
            count("*").alias("entries"),
            estimate_distinct("sheet_id").alias("approx_sheets"),
            estimate_distinct("link").alias("approx_links"),
        )
    )


def heavy_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters in one pass: works that make up at least 1/`one_in` of linked entries.

    Their records and covers should be refreshed first. Counts are approximate, with an error below
    a quarter of the threshold, so works slightly under the threshold may also be returned.
    """
    return frequent_links(
        Workspace(spark, data_dir, out_dir).sheet_rows(), one_in
    ).drop("total")
