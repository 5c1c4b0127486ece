"""Test sync, request, write-back and publish jobs run in sequence on one output directory."""

import csv
import io
import re
from pathlib import Path

import pytest
from cratebook.plans.sheets.quality import merge_duplicate_entries
from cratebook.plans.sheets.write_back import write_back_commands, write_back_ranges
from cratebook.sources.schemas import SHEET_CELLS
from tests.builders import at, download, master, request, response, row
from tests.comparing import to_sorted_tuples

Grids = dict[int, list[list[str]]]


def make_cells(**cells: str) -> list[str]:
    return [cells.get(name, "") for name in SHEET_CELLS]


def rows_to_grids(df) -> Grids:
    grids = {}
    for sheet_id, *cells in (
        df.orderBy("row_id").select("sheet_id", *SHEET_CELLS).collect()
    ):
        grids.setdefault(sheet_id, []).append([cell or "" for cell in cells])
    return grids


def apply_write_back(grids: Grids, insertions_df, ranges_df) -> Grids:
    for sheet_id, first_row, last_row in insertions_df.collect():
        assert first_row == len(grids.setdefault(sheet_id, [])) + 2
        grids[sheet_id] += [make_cells() for _ in range(first_row, last_row + 1)]
    for change in ranges_df.collect():
        left, top, right, bottom = re.fullmatch(
            r"(.)(\d+):(.)(\d+)", change.cell_range
        ).groups()
        target_rows = grids[change.sheet_id][int(top) - 2 : int(bottom) - 1]
        new_rows = csv.reader(io.StringIO(change.csv_text, newline=""))
        for cells, new_cells in zip(target_rows, new_rows, strict=True):
            cells[ord(left) - ord("A") : ord(right) - ord("A") + 1] = new_cells
    return grids


def links_and_scores(delivery) -> list[tuple]:
    df = delivery.workspace.sheet_rows().orderBy("sheet_id", "row_id")
    return list(map(tuple, df.select("catalog_url", "score").collect()))


def test_positional_write_back_skips_sheet_with_merged_rows(delivery):
    rows = [
        row(i, catalog_url=master(master_id)) for i, master_id in enumerate([1, 1, 2])
    ]
    delivery.add(sheet_rows=rows).run(merge_duplicate_entries)
    assert delivery.run(write_back_ranges).isEmpty()
    assert to_sorted_tuples(delivery.output("held_rows"), "row_id", "hold") == [
        (0, "rows_moved"),
        (2, "rows_moved"),
    ]
