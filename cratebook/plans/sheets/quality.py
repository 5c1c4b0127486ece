"""Data quality checks and cleanup for sheets: malformed links, invalid cells and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from cratebook.functions import cells, links
from cratebook.operators import duplicates, validation
from cratebook.operators.columns import explode_true_conditions
from cratebook.operators.joins import lookup, salted_lookup
from cratebook.operators.ordering import number_rows
from cratebook.sources.schemas import RATING_CELLS, ROW_KEYS, SHEET_COLUMNS
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace


def canonical_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize each URL to its canonical master or release link and classify its original format.

    Rows with an unrecognized URL are written to `unknown_links`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rows = validation.with_link(workspace.sheet_rows())
    is_unknown = links.is_unrecognized_url("catalog_url", "link")
    workspace.save("unknown_links", rows.filter(is_unknown).drop("link"))
    kind = (
        when(is_unknown, "unknown")
        .when(isnull("link"), "blank")
        .when(links.is_master("link"), "master")
        .otherwise("release")
    )
    return rows.select(
        *ROW_KEYS,
        kind.alias("kind"),
        "link",
        links.is_strict("catalog_url").alias("is_strict"),
        links.is_padded("catalog_url").alias("is_padded"),
    )


def sheet_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count errors and warnings by sheet and issue type, and report the first affected row.

    A rejected row has exactly one error. A valid row may have multiple warnings.
    """
    rows = Workspace(spark, data_dir, out_dir).sheet_rows()
    is_valid = isnull("code")
    conditions = {
        name: is_valid & cond for name, cond in validation.warning_conditions().items()
    }
    issues = validation.validate_rows(validation.with_link(rows)).select(
        *ROW_KEYS,
        "code",
        explode_true_conditions({"error": ~is_valid, **conditions}).alias("finding"),
    )
    issue_counts = issues.groupBy(
        "sheet_id",
        coalesce("code", "finding").alias("issue"),
        when(is_valid, "warning").otherwise("error").alias("severity"),
    ).agg(count("*").alias("entries"), F.min("row_id").alias("first_row_id"))
    row_counts = rows.groupBy("sheet_id").agg(count("*").alias("sheet_size"))
    fraction = (col("entries") / col("sheet_size")).alias("fraction")
    return lookup(issue_counts, row_counts, ["sheet_id"]).select(
        *issue_counts.columns, fraction
    )


def duplicate_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return rows that duplicate the link of an earlier row in the same sheet.

    `is_stop_row` flags each sheet's first duplicate, where the update of that sheet stops.
    """
    rows = validation.with_link(Workspace(spark, data_dir, out_dir).sheet_rows())
    duplicate_groups = duplicates.repeated_entries(rows.select(*ROW_KEYS, "link"))
    duplicate_rows = duplicate_groups.filter(col("row_id") > col("first_row_id"))
    numbered = number_rows(
        duplicate_rows, duplicates.ENTRY_KEY, ["row_id"], "repeat_no"
    )
    stop_rows = numbered.groupBy("sheet_id").agg(F.min("row_id").alias("stop_row_id"))
    return salted_lookup(numbered, stop_rows, ["sheet_id"], "row_id").select(
        *ROW_KEYS,
        "link",
        "first_row_id",
        (col("repeat_no") + 1).alias("occurrence"),
        (col("row_id") == col("stop_row_id")).alias("is_stop_row"),
    )


def merge_duplicate_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each sheet's duplicate entries into their first occurrence so updates can complete.

    The first occurrence receives the combined reasons and the latest rating. The other rows are
    removed from the sheets and archived in `removed_rows`. Rejected rows are excluded from
    deduplication. Returns the merged entries.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rows = workspace.sheet_rows()
    entries = validation.catalog_entries(rows).select(
        *ROW_KEYS,
        "link",
        "reasons",
        "score",
        "listened_on",
        "note",
        "listened",
        "dropped",
    )
    duplicate_groups = materialize(duplicates.repeated_entries(entries))
    merged = workspace.save("merged_entries", duplicates.fold_entries(duplicate_groups))

    deletes = duplicate_groups.filter(col("row_id") > col("first_row_id"))
    deletes = deletes.select("row_id", col("first_row_id").alias("merged_into"))
    workspace.table("removed_rows", key=["row_id"]).upsert(rows.join(deletes, "row_id"))
    workspace.sheets.replace(
        _with_merged_cells(rows, merged).join(deletes, "row_id", "left_anti")
    )
    return merged.drop("rating_row_id")


def _with_merged_cells(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Apply merged values to surviving rows, copying rating cells verbatim from the source row."""
    ratings = rows.select(col("row_id").alias("rating_row_id"), *RATING_CELLS)
    column_names = ("reasons", *RATING_CELLS)
    updates = (
        merged.select("row_id", "rating_row_id", "reasons")
        .join(ratings, "rating_row_id")
        .select(
            "row_id",
            *[cells.stored(name).alias(f"merged_{name}") for name in column_names],
        )
    )
    new_cells = {name: coalesce(f"merged_{name}", name) for name in column_names}
    return (
        rows.join(updates, "row_id", "left")
        .withColumns(new_cells)
        .select(*SHEET_COLUMNS)
    )
