"""Load published list files and merge them into a starter sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cratebook.functions import cells
from cratebook.operators import lists
from cratebook.operators.ordering import number_rows
from cratebook.operators.validation import with_link
from cratebook.sources.schemas import LIST_CELLS, NAME_CELLS, SHEET_CELLS
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

_COPIED_CELLS = (*NAME_CELLS, "main_artists", "genres", "styles")


def load_list_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse published list lines (eight quoted cells each) and return each line's outcome.

    Loaded lines are written to `list_entries` and malformed ones to `malformed_lines`. Blank lines
    and duplicates of an earlier line in the same file are written to neither.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    classified = materialize(lists.classify_lines(workspace.delivered("list_lines")))
    keys = ("line_id", "file_name")
    outcome = col("outcome")
    workspace.save(
        "list_entries",
        classified.filter(outcome == "loaded").select(*keys, *LIST_CELLS),
    )
    malformed = classified.filter(outcome == "malformed").select(*keys, "line_text")
    workspace.save("malformed_lines", malformed)
    return classified.select(*keys, "outcome", *LIST_CELLS)


def merge_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, sheet_id: int = 0
) -> DataFrame:
    """Merge all lists into one entry per work with all its reasons, ordered by first occurrence.

    Works are deduplicated by link, or by title, artists and year if unlinked. The entries are
    written to `starter_sheet` as unrated rows of sheet `sheet_id`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    lines = with_link(lists.well_formed_lines(workspace.delivered("list_lines")))
    merged = number_rows(_one_row_per_work(lines), [], ["first_line_id"])

    cell_exprs = {
        **{cell: col(cell) for cell in (*_COPIED_CELLS, "reasons")},
        "catalog_url": cells.stored("link"),
    }
    starter_sheet = merged.select(
        col("place").alias("row_id"),
        lit(sheet_id).cast("long").alias("sheet_id"),
        *[cell_exprs.get(cell, lit("")).alias(cell) for cell in SHEET_CELLS],
    )
    workspace.save("starter_sheet", starter_sheet)
    return merged.select(
        "first_line_id", "place", "link", *NAME_CELLS, "reasons", "files"
    )


def _one_row_per_work(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumns({cell: cells.value(cell) for cell in _COPIED_CELLS})
    fallback_key = when(isnull("link"), array(*NAME_CELLS)).alias("names")
    works = (
        cleaned.withColumn("reason", explode_outer(cells.parts("reasons")))
        .groupBy("link", fallback_key)
        .agg(
            F.min("line_id").alias("first_line_id"),
            min_by(struct(*_COPIED_CELLS), "line_id").alias("first"),
            cells.format_sorted_list_cell(collect_set("reason")).alias("reasons"),
            count_distinct("file_name").alias("files"),
        )
    )
    return works.select("first_line_id", "link", "first.*", "reasons", "files")
