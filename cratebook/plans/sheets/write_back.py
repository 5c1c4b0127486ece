"""Generate the updates that write job changes back to the listeners' source sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, isnull, lit

from cratebook.operators import marks, write_back
from cratebook.operators.covers import DEFAULT_COVER_PREFIX
from cratebook.operators.ordering import position_to_page
from cratebook.plans.catalog.update import is_updated, run_update
from cratebook.plans.commands.adding import run_adds
from cratebook.plans.commands.rating import run_marks
from cratebook.plans.sheets.synced import rows_as_taken_in
from cratebook.sources.schemas import ROW_KEYS
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace


def _split_writable_and_held(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    pulls = workspace.optional("sheet_pulls")
    aligned = write_back.align_rows(
        workspace.sheet_rows(), rows_as_taken_in(workspace), pulls
    )
    rows = materialize(aligned)
    held = rows.filter(isnotnull("hold")).select(*ROW_KEYS, "place", "hold")
    return rows.filter(isnull("hold")), held


def write_back_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resolve: bool = False,
    cover_prefix: str = DEFAULT_COVER_PREFIX,
    rows_per_batch: int = 500,
) -> DataFrame:
    """Return the cell ranges needed to sync each listener's sheet with its updated stored version.

    Runs the update first, unless it was the most recent operation on the sheets. Each range (e.g.
    F12:K14) includes its cell values as CSV. Ranges cover all differences from the latest pull:
    catalog data, ratings and added rows. They are written to `write_back_ranges` in batches
    spanning at most `rows_per_batch` rows. Rows that must be inserted first are written to
    `rows_to_insert`.

    Sheets and rows edited by the listener since the last sync are skipped and recorded in
    `held_rows` with the cause.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if not is_updated(workspace) and not workspace.sheet_rows().isEmpty():
        run_update(workspace, resolve, cover_prefix)
    writable, held = _split_writable_and_held(workspace)
    workspace.save("held_rows", held)
    workspace.save("rows_to_insert", write_back.rows_to_insert(writable))
    versions = write_back.with_versions(
        writable, workspace.sheet_rows(), rows_as_taken_in(workspace)
    )
    return workspace.save(
        "write_back_ranges", write_back.changed_ranges(versions, rows_per_batch)
    )


def write_back_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_batch: int = 500,
) -> DataFrame:
    """Return the cell writes for ratings (columns A and E) and added entries (columns F and H).

    Pending requests are applied first, as in `replay_commands`. A cell is emitted on every run
    until a sync supersedes its request. Cell writes are saved to `sheet_requests` in batches, with
    batch 0 reserved for inserting the sheet's new rows. Requests for sheets and rows that
    `write_back_ranges` would hold back are written to `held_requests`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _, added = run_adds(workspace)
    applied_marks = run_marks(workspace, added).filter(marks.is_applied())
    writable, held = _split_writable_and_held(workspace)

    add_requests, mark_requests = (
        requests.select(lit(kind).alias("kind"), "request_id", "row_id")
        for kind, requests in (("add", added), ("mark", applied_marks))
    )
    workspace.save(
        "held_requests", add_requests.union(mark_requests).join(held, "row_id")
    )

    insert_range = format_string(
        f"{write_back.TAB}!%d:%d", "first_row_no", "last_row_no"
    )
    insertions = write_back.rows_to_insert(writable).select(
        "sheet_id",
        lit(0).alias("batch_no"),
        lit("insert_rows").alias("action"),
        insert_range.alias("cell_range"),
    )
    cells = write_back.requested_cells(
        writable, added, marks.tally_marks(applied_marks)
    )
    batch_cols = {
        "batch_no": position_to_page("place", rows_per_batch),
        "action": lit("write_cell"),
    }
    writes = cells.withColumns(batch_cols).drop("place")
    saved = workspace.save("sheet_requests", writes.unionByName(insertions, True))
    return saved.filter(col("action") == "write_cell").drop(*batch_cols)
