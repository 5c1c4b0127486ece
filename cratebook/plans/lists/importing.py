"""Import published lists into the sheets that follow them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from cratebook.functions import cells, reasons
from cratebook.operators.joins import semi_join, salted_lookup
from cratebook.operators.lists import classify_lines
from cratebook.operators.ordering import number_rows
from cratebook.operators.validation import (
    catalog_entries,
    filter_linked_rows,
    with_link,
)
from cratebook.plans.commands.adding import last_row_id
from cratebook.sources.schemas import LIST_CELLS, ROW_KEYS, SHEET_CELLS, SHEET_COLUMNS
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

_ENTRY_KEYS = ["sheet_id", "link"]


def import_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert works from followed lists into each sheet, returning all updated and appended rows.

    A sheet follows the lists that its valid rows name as reasons. Missing reasons are added to an
    existing work's first row, and new works are appended in list order. Malformed or unlinked lines
    are written to `unimported_lines`.

    Imported reasons are tracked in `imported_reasons` and excluded when determining which lists a
    sheet follows, so the job is idempotent.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    lines = materialize(with_link(classify_lines(workspace.delivered("list_lines"))))
    is_loaded = col("outcome") == "loaded"
    cause = when(col("outcome") == "malformed", "malformed").when(
        is_loaded & isnull("link"), "no_link"
    )
    lines_with_cause = lines.select(
        "line_id", "file_name", cause.alias("cause"), "line_text"
    )
    workspace.save("unimported_lines", lines_with_cause.dropna(subset="cause"))
    lines = lines.filter(is_loaded & isnotnull("link"))

    rows = workspace.sheet_rows()
    empty_reasons = workspace.no_rows("sheet_id bigint, link string, reason string")
    import_log = workspace.table("imported_reasons", initial=empty_reasons)
    first_rows = (
        filter_linked_rows(rows)
        .groupBy(*_ENTRY_KEYS)
        .agg(F.min("row_id").alias("row_id"))
    )
    candidates = materialize(
        _import_candidates(rows, lines, import_log.read()).join(
            first_rows, _ENTRY_KEYS, "left"
        )
    )
    appended = _build_appended_rows(
        candidates.filter(isnull("row_id")), lines, last_row_id(workspace)
    )
    changed = materialize(_add_missing_reasons(candidates, rows).unionByName(appended))

    # Log reasons before the upsert. A logged reason that isn't on the sheet yet is harmless, so a
    # failure between the two writes loses no data.
    import_log.append(changed.select(*_ENTRY_KEYS, explode("gained").alias("reason")))
    workspace.sheets.upsert(changed.select(*SHEET_COLUMNS))

    existing_keys = semi_join(rows.select(*ROW_KEYS), changed, ["sheet_id"])
    all_keys = existing_keys.union(
        changed.filter(col("outcome") == "appended").select(*ROW_KEYS)
    )
    return changed.join(
        number_rows(all_keys, ["sheet_id"], ["row_id"]), list(ROW_KEYS)
    ).select(
        *_ENTRY_KEYS,
        "outcome",
        when(col("outcome") == "tagged", col("row_id")).alias("row_id"),
        "line_id",
        "place",
        "reasons",
    )


def _import_candidates(
    rows: DataFrame, lines: DataFrame, imported_reasons: DataFrame
) -> DataFrame:
    """Return the first `line_id` and all `offered` reasons per sheet and followed-list link."""
    all_reasons = catalog_entries(rows).select(
        *_ENTRY_KEYS, explode("reasons").alias("reason")
    )
    user_reasons = all_reasons.join(
        imported_reasons, [*_ENTRY_KEYS, "reason"], "left_anti"
    )
    followed = user_reasons.select(
        "sheet_id", reasons.file_name("reason").alias("file_name")
    ).distinct()
    list_entries = lines.select(
        "file_name", "link", "line_id", cells.parts("reasons").alias("reasons")
    )
    return (
        salted_lookup(
            materialize(followed), list_entries, ["file_name"], "sheet_id", "inner"
        )
        .withColumn("reason", explode_outer("reasons"))
        .groupBy(*_ENTRY_KEYS)
        .agg(
            F.min("line_id").alias("line_id"),
            sort_array(collect_set("reason")).alias("offered"),
        )
    )


def _add_missing_reasons(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    existing = cells.parts("reasons")
    return (
        rows.join(candidates, list(ROW_KEYS))
        .withColumn("gained", array_except("offered", existing))
        .filter(array_size("gained") > 0)
        .withColumns(
            {
                "reasons": cells.format_list_cell(concat(existing, "gained")),
                "outcome": lit("tagged"),
            }
        )
        .drop("offered")
    )


def _build_appended_rows(
    candidates: DataFrame, lines: DataFrame, last_id: int
) -> DataFrame:
    numbered = number_rows(candidates.drop("row_id"), [], ["sheet_id", "line_id"])
    key_counts = candidates.groupBy("line_id").count()
    line_cells = lines.select("line_id", *LIST_CELLS)
    cell_exprs = {cell: col(cell) for cell in LIST_CELLS}
    cell_exprs |= {
        "catalog_url": col("link"),
        "reasons": cells.format_list_cell("offered"),
    }
    return salted_lookup(
        numbered, line_cells, ["line_id"], "sheet_id", sizes=key_counts
    ).select(
        (col("place") + last_id).alias("row_id"),
        *_ENTRY_KEYS,
        *[cell_exprs.get(cell, lit("")).alias(cell) for cell in SHEET_CELLS],
        "line_id",
        col("offered").alias("gained"),
        lit("appended").alias("outcome"),
    )
