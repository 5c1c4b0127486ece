"""Tests for the output tables of the list jobs."""

import pytest

from cratebook.plans.lists.comparing import list_file_audit
from cratebook.plans.lists.importing import import_lists
from cratebook.plans.lists.loading import load_list_files, merge_lists
from tests.builders import line, master, quoted_line, row
from tests.comparing import to_mapping, to_sorted_tuples

TIDE = quoted_line(
    ["Tide", "Ola", "1999", "Prize", f"{master(1)}-Tide", "5", "Rock", ""]
)
FILES = [
    (
        "_x__Chart.csv",
        quoted_line([" Dune ", "Bo", "2004", "/x/ Chart", "", "", "", "Dub"]),
    ),
    ("Prize.csv", TIDE),
    ("Prize.csv", f"{TIDE}\r"),
    ("Prize.csv", TIDE[:-1]),
    ("Medal.csv", TIDE.replace("Prize", "Medal")),
]
LINES = [
    {"line_id": line_id, "file_name": name, "line_text": text}
    for line_id, (name, text) in enumerate(FILES)
]


def test_load_deduplicates_lines_and_quarantines_malformed_lines(delivery):
    delivery.add(list_lines=LINES).run(load_list_files)
    assert to_sorted_tuples(delivery.output("list_entries"), "line_id") == [
        (0,),
        (1,),
        (4,),
    ]
    assert to_sorted_tuples(delivery.output("malformed_lines")) == [
        (3, "Prize.csv", TIDE[:-1])
    ]


def test_merge_lists_creates_unrated_sheet(delivery):
    delivery.add(list_lines=LINES).run(merge_lists, sheet_id=8)
    dune = {
        "album_name": "Dune",
        "cover_artists": "Bo",
        "release_year": "2004",
        "styles": "Dub",
    }
    tide = {
        "album_name": "Tide",
        "cover_artists": "Ola",
        "release_year": "1999",
        "genres": "Rock",
    }
    assert [
        r.asDict() for r in delivery.output("starter_sheet").orderBy("row_id").collect()
    ] == [
        row(1, 8, reasons="/x/ Chart", **dune),
        row(
            2,
            8,
            reasons="Medal; Prize",
            catalog_url=master(1),
            main_artists="5",
            **tide,
        ),
    ]


def test_audit_detects_mismatches_between_files_and_lines(delivery):
    misfiled = quoted_line(
        ["Reef", "Bo", "2004", "Prize; Unpublished", master(2), "", "", ""]
    )
    extra = {"line_id": 9, "file_name": "Medal.csv", "line_text": misfiled}
    assert to_sorted_tuples(
        delivery.add(list_lines=[*LINES, extra]).run(list_file_audit)
    ) == [
        ("Medal.csv", 2, 0, 0, 0, 0, 1),
        ("Prize.csv", 1, 0, 1, 1, 1, 0),
        ("_x__Chart.csv", 1, 1, 0, 0, 0, 0),
    ]
    assert to_sorted_tuples(delivery.output("list_findings")) == [
        ("Medal.csv", master(2), "stray", 9),
        ("Prize.csv", master(2), "missing", 9),
    ]


def test_import_of_followed_lists_is_idempotent(delivery, stop_before_commit):
    delivery.add(
        sheet_rows=[
            row(5, catalog_url=master(1), reasons="Z|Top", score="nope"),
            row(9, 2),
        ],
        list_lines=[
            line(
                1,
                "Top.csv",
                catalog_url=f"{master(3)}-Dune",
                album_name="Dune",
                reasons="Top",
            ),
            line(2, "Top.csv", catalog_url=master(1), reasons="Top; Best"),
            line(3, "Top.csv", catalog_url=master(2)),
            line(4, "Top.csv", album_name="No link"),
            line(5, "Best.csv", catalog_url=master(4)),
            {"line_id": 6, "file_name": "Top.csv", "line_text": '"cut'},
        ],
    )
    stop_before_commit("sheet_rows")
    with pytest.raises(InterruptedError):
        delivery.run(import_lists)
    assert to_sorted_tuples(delivery.run(import_lists)) == [
        (1, master(1), "tagged", 5, 2, 1, "Z; Top; Best"),
        (1, master(2), "appended", None, 3, 3, ""),
        (1, master(3), "appended", None, 1, 2, "Top"),
    ]
    assert delivery.run(import_lists).isEmpty()
    sheet_rows_df = delivery.workspace.sheet_rows()
    assert to_sorted_tuples(
        sheet_rows_df, "row_id", "catalog_url", "album_name", "score"
    ) == [
        (5, master(1), "", "nope"),
        (9, "", "", ""),
        (10, master(3), "Dune", ""),
        (11, master(2), "", ""),
    ]
    assert to_mapping(delivery.output("unimported_lines"), "line_id", "cause") == {
        4: "no_link",
        6: "malformed",
    }
