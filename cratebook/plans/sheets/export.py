"""Export sheets as typed JSON and load previous exports."""

from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from cratebook.errors import RejectedRowError
from cratebook.operators import dumps
from cratebook.operators.joins import anti_join
from cratebook.operators.validation import (
    CATALOG_COLUMNS,
    catalog_entries,
    find_failing_sheets,
    rejected_rows,
)
from cratebook.plans.catalog.records import DEFAULT_AS_OF, wall_clock
from cratebook.sources.tables import JSON_LINES, Table
from cratebook.sources.workspace import Workspace

RejectPolicy = Literal["report", "raise", "drop"]


def catalog_table(workspace: Workspace) -> Table:
    """Return the JSON Lines export table. Each record's row_id defines its order in the sheet."""
    return workspace.table("catalog", key=["sheet_id"], file_format=JSON_LINES)


def _with_sorted_keys(rows: DataFrame) -> DataFrame:
    return catalog_entries(rows).select(*sorted(CATALOG_COLUMNS))


def export_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all sheet rows and return the first error for each invalid row.

    Invalid rows are written to `rejected_rows` with their raw cell values.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rejected = workspace.save("rejected_rows", rejected_rows(workspace.sheet_rows()))
    return rejected.select("row_id", "sheet_id", "code", "message")


def export_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    on_reject: RejectPolicy = "report",
) -> DataFrame:
    """Convert valid sheet rows to typed entries and write the catalog as JSON.

    `on_reject` controls how invalid rows are handled: "report" writes them to `rejected_rows`,
    "raise" fails the job before any write, and "drop" skips them. Returns the `catalog` table, read
    back from the written JSON.
    """
    if on_reject not in get_args(RejectPolicy):
        raise ValueError(
            f"on_reject must be one of {get_args(RejectPolicy)}, got {on_reject!r}"
        )
    workspace = Workspace(spark, data_dir, out_dir)
    rows = workspace.sheet_rows(required=True)
    if on_reject == "report":
        workspace.save("rejected_rows", rejected_rows(rows))
    elif on_reject == "raise" and (
        error := rejected_rows(rows).orderBy("row_id").first()
    ):
        raise RejectedRowError(error.row_id, error.code, error.message)
    return (
        catalog_table(workspace)
        .replace(_with_sorted_keys(rows))
        .select(*CATALOG_COLUMNS)
    )


def export_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export only fully valid sheets and return the export status of every sheet.

    A sheet with any invalid row keeps its previous export in `catalog` and is recorded in
    `failed_exports` with its first error.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rows = workspace.sheet_rows()
    failed_sheets = workspace.save("failed_exports", find_failing_sheets(rows))
    catalog_table(workspace).upsert(
        _with_sorted_keys(anti_join(rows, failed_sheets, ["sheet_id"]))
    )

    has_errors = isnotnull("first_row_id")
    row_counts = rows.groupBy("sheet_id").agg(count("*").alias("total_rows"))
    return row_counts.join(failed_sheets, "sheet_id", "left").select(
        "sheet_id",
        when(has_errors, "failed").otherwise("exported").alias("outcome"),
        "total_rows",
        coalesce("rejected_rows", lit(0)).alias("rejected_rows"),
        when(has_errors, 0).otherwise(col("total_rows")).alias("exported_rows"),
        "first_row_id",
        "first_code",
    )


def export_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    entries_per_part: int = 1000,
) -> DataFrame:
    """Export each sheet's valid entries as a JSON array for the listener to download or archive.

    Dumps are timestamped with `as_of` and written to `sheet_dumps` using the `dump_files` schema.
    A sheet with no valid entries produces '[]'. Dumps with more than `entries_per_part` entries are
    split across multiple rows to bound the size of each JSON string.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rows = workspace.sheet_rows()
    serialized = dumps.serialize_entries(
        catalog_entries(rows), rows, wall_clock(as_of), entries_per_part
    )
    return workspace.save("sheet_dumps", serialized)


def load_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse previous JSON exports into typed entries.

    Entries are written to `dump_entries`. A dump that is truncated or contains an invalid entry is
    rejected in full and written to `invalid_dumps` with the cause.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validated = dumps.validate_dumps(workspace.delivered("dump_files"))
    workspace.save(
        "invalid_dumps", validated.filter(isnotnull("cause")).drop("entries")
    )
    return workspace.save("dump_entries", dumps.dump_entries(validated))
