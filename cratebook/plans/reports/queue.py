"""Per-sheet listening queues and pick lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from cratebook.functions import cells
from cratebook.operators.joins import anti_join
from cratebook.operators.ordering import OrderedGroups, top_per_group
from cratebook.operators.validation import catalog_entries, is_unrated
from cratebook.sources.schemas import NAME_CELLS, ROW_KEYS
from cratebook.sources.workspace import Workspace


def _queue(rows: DataFrame, order_by: list[Column | str], count: int) -> DataFrame:
    # Skip validation so that entries with errors, such as a mistyped year, are still queued.
    top_rows = top_per_group(rows.filter(is_unrated()), ["sheet_id"], order_by, count)
    name_cols = [cells.shown(cell).alias(cell) for cell in NAME_CELLS]
    return top_rows.select("sheet_id", "place", "row_id", *name_cols)


def next_unlistened(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """List the next unrated entries of each sheet, in sheet order."""
    rows = Workspace(spark, data_dir, out_dir).sheet_rows(required=True)
    return _queue(rows, ["row_id"], count)


def random_unlistened(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Randomly sample unrated entries from each sheet.

    Rows are ordered by a hash of the seed and row ID, so the sample is deterministic for a given
    seed, regardless of partitioning or task retries.
    """
    rows = Workspace(spark, data_dir, out_dir).sheet_rows()
    return _queue(rows, [xxhash64(lit(seed), "row_id"), "row_id"], count)


def pick_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each sheet's valid entries a zero-based index and a label, for selection by number.

    Sheets with no valid entries are written to `sheets_without_entries`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rows = workspace.sheet_rows()
    entries = catalog_entries(rows).select(
        *ROW_KEYS, concat_ws("|", *NAME_CELLS).alias("names")
    )
    sheets = OrderedGroups.of(entries, ["sheet_id"], ["row_id"])
    all_sheets = rows.select("sheet_id").distinct()
    workspace.save(
        "sheets_without_entries", anti_join(all_sheets, sheets.rows, ["sheet_id"])
    )

    pick_no = col("place") - 1
    return sheets.with_running_sum("place", lit(1)).rows.select(
        "sheet_id",
        pick_no.alias("pick_no"),
        "row_id",
        concat_ws("|", pick_no, "names").alias("tag"),
    )


def high_score_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_score: float = 9.0,
    count: int = 5,
) -> DataFrame:
    """List each sheet's first highly scored entries, in sheet order, as 'title - artist'."""
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    high_scoring = entries.filter(col("score") >= min_score)
    caption = concat_ws(" - ", "album_name", "cover_artists").alias("caption")
    top_rows = top_per_group(high_scoring, ["sheet_id"], ["row_id"], count)
    return top_rows.select("sheet_id", "place", "row_id", "score", caption)
