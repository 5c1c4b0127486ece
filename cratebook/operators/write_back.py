"""Determine which cells and ranges can safely be written back to the listeners' sheets.

Cells are written by position, so each row goes through a three-way comparison: `ours` is the
version produced by the jobs, `base` is the ingested version, and `pulled` is the latest read.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    struct,
    substring,
    when,
)

from cratebook.functions import cells, csv_lines, links
from cratebook.operators import pulls
from cratebook.operators.columns import with_columns_once, alias_columns
from cratebook.operators.joins import (
    broadcast_if_small,
    might_contain_key,
    salted_lookup,
)
from cratebook.operators.ordering import concat_in_order, number_rows, position_to_page
from cratebook.operators.pulls import HEADER_ROW_NO
from cratebook.sources.schemas import ROW_KEYS, SHEET_CELLS
from cratebook.sources.scratch import materialize

# The tab that holds the entries, and the column letter of each cell.
TAB = "Music"
COLUMN_LETTERS = dict(zip(SHEET_CELLS, "ABCDEFGHIJK", strict=True))
# Blocks of columns that are written together, by first and last letter. The score (A) and the
# listening date (E) have their own blocks, so they are only written when a rating changes them.
_COLUMN_BLOCKS = ("AA", "BD", "EE", "FK")
_POSITION_KEYS = ["sheet_id", "place"]


def _cell(version: str, name: str) -> Column:
    return get(version, SHEET_CELLS.index(name))


def _places(df: DataFrame) -> DataFrame:
    return number_rows(df.select(*ROW_KEYS), ["sheet_id"], ["row_id"])


def _occurrence_number(order_col: str) -> Column:
    """Number rows with duplicate keys so that they can be distinguished."""
    return row_number().over(Window.partitionBy(*ROW_KEYS).orderBy(order_col))


def _with_cells(df: DataFrame, **versions: DataFrame) -> DataFrame:
    """Add each version's cells as an array column, joining on the row keys and `copy` number."""
    key_aliases = {key: f"_{key}" for key in (*ROW_KEYS, "copy")}
    for version, version_rows in versions.items():
        cell_arrays = version_rows.select(
            *ROW_KEYS, array(*map(cells.stored, SHEET_CELLS)).alias(version)
        )
        cell_arrays = cell_arrays.withColumn(
            "copy", _occurrence_number(version)
        ).withColumnsRenamed(key_aliases)
        join_conditions = [col(key) == col(key_aliases[key]) for key in ROW_KEYS]
        # Using the copy number as an equi-join key would shuffle the cells a second time.
        join_conditions.append(col("copy").between(col("_copy"), col("_copy")))
        df = df.join(cell_arrays, join_conditions, "left").drop(*key_aliases.values())
    return df


def align_rows(
    current_rows: DataFrame, base_rows: DataFrame, sheet_pulls: DataFrame
) -> DataFrame:
    """Return each stored row's `place`, `copy` number, `pulled` cells and any `hold` reason.

    A whole sheet is put on hold if its listener added or removed rows ('length_differs'), or if
    stored rows were merged ('rows_moved'). A row is put on hold if the listener entered new values
    in it ('edited') or beyond its last column ('too_wide'). Cells already written back are not
    conflicts. `is_new` marks rows that are not yet in the listener's sheet.

    Rows are sorted using only their ids. Cells are loaded only for sheets that were pulled.
    """
    latest_pulls = materialize(pulls.newest_pulls(sheet_pulls))
    pulled_rows = latest_pulls.filter(col("row_no") != HEADER_ROW_NO).select(
        "sheet_id",
        (col("row_no").cast("long") - HEADER_ROW_NO).alias("place"),
        array(*pulls.stored_cells().values()).alias("pulled"),
        pulls.is_too_wide().alias("is_too_wide"),
    )
    base_positions = _places(base_rows).select(
        *_POSITION_KEYS, struct("row_id").alias("taken_in")
    )
    positions = (
        _places(current_rows)
        .join(base_positions, _POSITION_KEYS, "full")
        .join(pulled_rows, _POSITION_KEYS, "full")
    )
    positions = materialize(positions)
    was_pulled = might_contain_key(latest_pulls, "sheet_id")
    rows_by_version = {
        "ours": current_rows.filter(was_pulled),
        "base": base_rows.filter(was_pulled),
    }
    stored_positions = positions.filter(isnotnull("row_id")).withColumn(
        "copy", _occurrence_number("place")
    )
    stored_rows = materialize(_with_cells(stored_positions, **rows_by_version))
    versions = stored_rows.unionByName(
        positions.filter(isnull("row_id")), allowMissingColumns=True
    )

    pulled_link, current_link = (
        links.link_of(_cell(version, "catalog_url")) for version in ("pulled", "ours")
    )
    was_written_back = (col("pulled") == col("ours")) | (pulled_link == current_link)
    has_base = isnotnull("taken_in")
    is_extra = ~has_base & isnotnull("pulled") & ~was_written_back.eqNullSafe(True)
    is_missing = has_base & isnull("pulled")
    has_moved = has_base & ~col("taken_in.row_id").eqNullSafe(col("row_id"))
    conflicting_sheets = materialize(
        versions.groupBy("sheet_id")
        .agg(
            bool_or(is_extra | is_missing).alias("length_differs"),
            bool_or(has_moved).alias("rows_moved"),
        )
        .join(
            latest_pulls.select("sheet_id", "pulled_at").distinct(), "sheet_id", "left"
        )
        .filter("rows_moved OR (length_differs AND pulled_at IS NOT NULL)")
    )

    def is_edited(name: str) -> Column:
        pulled_value, *known_values = (
            cells.value(_cell(version, name)) for version in ("pulled", "base", "ours")
        )
        return ~pulled_value.isin(*known_values)

    differs_from_base = isnotnull("pulled") & ~col("pulled").eqNullSafe(col("base"))
    hold_reason = (
        when(col("rows_moved"), "rows_moved")
        .when(col("length_differs"), "length_differs")
        .when(col("is_too_wide"), "too_wide")
        .when(differs_from_base & reduce(or_, map(is_edited, SHEET_CELLS)), "edited")
    )
    is_new = isnull("pulled") & ~has_base
    return salted_lookup(
        stored_rows, broadcast_if_small(conflicting_sheets), ["sheet_id"], "row_id"
    ).select(
        *ROW_KEYS,
        "copy",
        "place",
        "pulled",
        is_new.alias("is_new"),
        hold_reason.alias("hold"),
    )


def with_versions(
    writable_rows: DataFrame, current_rows: DataFrame, base_rows: DataFrame
) -> DataFrame:
    """Add the stored cells (`ours`) and the listener's (`theirs`) to aligned rows with no hold."""
    joined = _with_cells(writable_rows, ours=current_rows, base=base_rows)
    return joined.select(
        *_POSITION_KEYS, "ours", coalesce("pulled", "base").alias("theirs")
    )


def _row_no() -> Column:
    return col("place") + HEADER_ROW_NO


def rows_to_insert(writable_rows: DataFrame) -> DataFrame:
    """Return the `first_row_no` and `last_row_no` to append for each sheet with new rows."""
    return (
        writable_rows.filter("is_new")
        .groupBy("sheet_id")
        .agg(
            F.min(_row_no()).alias("first_row_no"),
            F.max(_row_no()).alias("last_row_no"),
        )
    )


def changed_ranges(writable_rows: DataFrame, rows_per_batch: int) -> DataFrame:
    """Return one range per run of consecutive rows where a block of `ours` differs from `theirs`.

    Runs never span batches (pages of the sheet), so even a single sheet is processed in parallel.
    """

    def encode_if_changed(block: str) -> Column:
        cell_names = [
            name
            for name, letter in COLUMN_LETTERS.items()
            if block[0] <= letter <= block[1]
        ]
        our_line, their_line = (
            csv_lines.encode(
                [cells.stored(_cell(version, name)) for name in cell_names]
            )
            for version in ("ours", "theirs")
        )
        return nullif(our_line, their_line)

    changed_blocks = (
        with_columns_once(
            writable_rows,
            **{block: encode_if_changed(block) for block in _COLUMN_BLOCKS},
        )
        .unpivot(_POSITION_KEYS, list(_COLUMN_BLOCKS), "block", "line")
        .filter(isnotnull("line"))
        .withColumn("batch_no", position_to_page("place", rows_per_batch))
    )
    partition_keys = ["sheet_id", "batch_no", "block"]
    # Gaps and islands: position minus row number is constant across consecutive rows.
    run_id = col("place") - row_number().over(
        Window.partitionBy(*partition_keys).orderBy("place")
    )
    first_row = F.min(_row_no())
    last_row = F.max(_row_no())
    range_bounds = (
        substring("block", 1, 1),
        first_row,
        substring("block", 2, 1),
        last_row,
    )
    return (
        changed_blocks.withColumn("run", run_id)
        .groupBy(*partition_keys, "run")
        .agg(
            format_string("%s%d:%s%d", *range_bounds).alias("cell_range"),
            count("*").alias("row_count"),
            concat_in_order("line", "place", "\n").alias("csv_text"),
        )
        .drop("block", "run")
    )


def requested_cells(
    writable_rows: DataFrame, added_rows: DataFrame, rating_summaries: DataFrame
) -> DataFrame:
    """Return the cell updates from added rows and ratings, each with its originating request."""

    def build_update_columns(
        name: str, request_id_col: str, **value_columns: Column
    ) -> list[Column]:
        letter = lit(COLUMN_LETTERS[name]).alias("letter")
        return [
            col("row_id"),
            letter,
            col(request_id_col).alias("request_id"),
            *alias_columns(value_columns),
        ]

    listened_on = col("last_dated.listened_on").cast("string")
    update_dfs = [
        added_rows.select(
            build_update_columns("reasons", "request_id", cell_text=col("reasons"))
        ),
        added_rows.select(
            build_update_columns("catalog_url", "request_id", cell_text=col("link"))
        ),
        rating_summaries.select(
            build_update_columns(
                "score", "last.request_id", cell_number=col("last.score")
            )
        ),
        rating_summaries.select(
            build_update_columns(
                "listened_on", "last_dated.request_id", cell_text=listened_on
            )
        ).dropna(),
    ]
    updates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), update_dfs
    )
    return updates.join(writable_rows, "row_id").select(
        "sheet_id",
        format_string(f"{TAB}!%s%d", "letter", _row_no()).alias("cell_range"),
        _row_no().alias("row_no"),
        "cell_number",
        "cell_text",
        "request_id",
        "place",
    )
