"""Parse published lists: third-party CSV files, one per award or chart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, isnull, when

from cratebook.functions import cells, csv_lines
from cratebook.operators.columns import with_columns_once
from cratebook.operators.joins import lookup
from cratebook.operators.validation import filter_linked_rows
from cratebook.sources.schemas import LIST_CELLS


def _split_lines(lines: DataFrame) -> DataFrame:
    return with_columns_once(
        lines, _cells=csv_lines.split("line_text", len(LIST_CELLS))
    )


def _decode_cells(split_lines: DataFrame) -> DataFrame:
    decoded = {
        name: csv_lines.decode(get("_cells", i)) for i, name in enumerate(LIST_CELLS)
    }
    return split_lines.withColumns(decoded).drop("_cells")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the decoded cells and `outcome`: blank, malformed, repeat or loaded."""
    split_lines = _split_lines(lines)
    dedup_keys = ["file_name", "_cells"]
    grouped = split_lines.filter(isnotnull("_cells")).groupBy(*dedup_keys)
    occurrences = grouped.agg(
        F.min("line_id").alias("_first"), count("*").alias("_copies")
    )
    outcome = (
        when(cells.is_blank("line_text"), "blank")
        .when(isnull("_cells"), "malformed")
        .when(col("line_id") > col("_first"), "repeat")
        .otherwise("loaded")
    )
    joined = lookup(split_lines, occurrences.filter(col("_copies") > 1), dedup_keys)
    return _decode_cells(
        joined.withColumn("outcome", outcome).drop("_first", "_copies")
    )


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """Decode well-formed lines, keeping duplicates to save a shuffle where they are harmless."""
    return _decode_cells(_split_lines(lines).filter(isnotnull("_cells")))


def list_links(lines: DataFrame) -> DataFrame:
    """Return each list's distinct links, with the `line_id` of their first occurrence."""
    linked = filter_linked_rows(well_formed_lines(lines))
    return linked.groupBy("file_name", "link").agg(F.min("line_id").alias("line_id"))
