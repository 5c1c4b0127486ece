"""Tests for the outputs that the sheet jobs write in addition to their return values."""

import json
import os
from datetime import UTC
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from cratebook.errors import MissingTableError, RejectedRowError
from cratebook.plans.reports.listening import dump_changes
from cratebook.plans.sheets.export import (
    catalog_table,
    export_catalog,
    export_dumps,
    export_strict,
    load_dumps,
)
from cratebook.plans.sheets.quality import canonical_links, merge_duplicate_entries
from cratebook.sources import sheet_files
from cratebook.sources.schemas import ENTRY_FIELDS
from cratebook.sources.sheet_files import MAX_SHEET_ROWS, read_sheet_files
from tests.builders import JULY, at, dump_entry, master, quoted_line, row
from tests.comparing import to_mapping, run_sql, to_sorted_tuples

RATED_ROW = row(
    1, score="7.5", listened_on="43515", album_name="Tide", main_artists="5; 5000000000"
)
BAD_ROWS = [row(9, score="7"), row(3, release_year="19x9", listened_on="soon")]


def test_export_writes_sorted_keys_iso_dates_and_nulls(delivery):
    delivery.add(sheet_rows=[RATED_ROW, *BAD_ROWS]).run(export_catalog)
    (file,) = Path(delivery.out_dir, "catalog").glob("commit=*/part-*.json")
    entry = json.loads(file.read_text())
    assert list(entry) == sorted(entry)
    assert (entry["row_id"], entry["listened_on"], entry["note"]) == (
        1,
        "2019-02-19",
        None,
    )
    assert entry["main_artists"] == [5, 5000000000]
    assert to_sorted_tuples(
        delivery.output("rejected_rows"), "row_id", "code", "listened_on"
    ) == [
        (3, "bad_year", "soon"),
        (9, "score_without_date", ""),
    ]


def test_export_raise_mode_fails_on_first_invalid_row(delivery):
    with pytest.raises(RejectedRowError) as exc_info:
        delivery.add(sheet_rows=[RATED_ROW, *BAD_ROWS]).run(
            export_catalog, on_reject="raise"
        )
    assert (exc_info.value.row_id, exc_info.value.code) == (3, "bad_year")
    assert not Path(delivery.out_dir).exists()


def test_export_drop_mode_skips_invalid_rows(delivery):
    exported_df = delivery.add(sheet_rows=[RATED_ROW, *BAD_ROWS]).run(
        export_catalog, on_reject="drop"
    )
    assert to_sorted_tuples(exported_df, "row_id") == [(1,)]
    assert not Path(delivery.out_dir, "rejected_rows").exists()


def test_export_reads_quoted_csv(spark, tmp_path):
    title = 'Say "so",\ntwice \\'
    cells = [str(cell) for cell in (RATED_ROW | {"album_name": title}).values()]
    (tmp_path / "sheet_rows.csv").write_text(quoted_line(cells) + "\n")
    exported_df = export_catalog(spark, str(tmp_path))
    assert to_sorted_tuples(exported_df, "row_id", "score", "album_name", "genres") == [
        (1, 7.5, title, [])
    ]


def test_export_reads_one_ragged_csv_per_sheet(spark, tmp_path):
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets/0.csv").write_text(
        'Score,Title\n7.5,"Low\nTide",Ola,1999,43515\n,,\n'
    )
    (tmp_path / "sheets/2.csv").write_text(f"Score,Title\r\n,Dune{', ' * 12}\r\n")
    exported_df = export_catalog(spark, str(tmp_path))
    assert to_sorted_tuples(
        exported_df, "row_id", "sheet_id", "score", "album_name"
    ) == [
        (1, 0, 7.5, "Low\nTide"),
        (2, 0, None, ""),
        (2 * MAX_SHEET_ROWS + 1, 2, None, "Dune"),
    ]


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        ("mine.csv", ",Tide", "sheet id"),
        ("1.csv", "," * 13 + "stray", "more than eleven"),
        ("1.csv", "," * 500 + "stray", "more than eleven"),
        ("1.csv", ',12" single\n,Dune', "stray quote"),
        ("1.csv", "\n" * 5, "more rows"),
    ],
)
def test_invalid_sheet_file_is_rejected(
    spark, tmp_path, monkeypatch, name, text, message
):
    monkeypatch.setattr(sheet_files, "MAX_SHEET_ROWS", 5)
    (tmp_path / name).write_text(text)
    with pytest.raises(SparkRuntimeException, match=message):
        read_sheet_files(spark, str(tmp_path), header=False).collect()


@pytest.mark.usefixtures("spread_out")
def test_preserves_blank_rows_and_newlines_across_input_splits(
    spark, configured, tmp_path
):
    configured({"spark.sql.files.maxPartitionBytes": "200"})
    titles = [f'No. "{i}",\r\n\nside B' if i % 3 else "" for i in range(60)]
    lines = [quoted_line(["", title]) if title else "" for title in titles]
    (tmp_path / "0.csv").write_bytes(
        "".join(f"{text}\r\n" for text in ["Score", *lines]).encode()
    )
    df = read_sheet_files(spark, str(tmp_path))
    assert to_sorted_tuples(df, "row_id", "album_name") == list(enumerate(titles, 1))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="sheet_rows.parquet"):
        export_catalog(spark, str(tmp_path))


def test_failed_sheet_retains_previous_export(delivery):
    delivery.add(sheet_rows=[row(1, 1), row(2, 2)]).run(export_strict)
    delivery.add(sheet_rows=[row(3, 1), row(4, 1, score="7"), row(5, 2)])
    outcomes = to_mapping(delivery.run(export_strict), "sheet_id", "outcome")
    assert outcomes == {1: "failed", 2: "exported"}
    assert to_sorted_tuples(catalog_table(delivery.workspace).read(), "row_id") == [
        (1,),
        (2,),
        (5,),
    ]
    assert to_sorted_tuples(delivery.output("failed_exports")) == [
        (1, 1, 4, "score_without_date")
    ]


@pytest.mark.usefixtures("spread_out")
def test_catalog_round_trips_through_dumps(spark, odd_dir, delivery):
    parts = export_dumps(spark, odd_dir, entries_per_part=7).toArrow().to_pylist()
    for part in parts:
        entries = json.loads(part["json_text"])
        assert len(entries) <= 7 and all(
            list(entry) == sorted(ENTRY_FIELDS) for entry in entries
        )

    loaded_df = (
        delivery.add(dump_files=parts).run(load_dumps).orderBy("sheet_id", "entry_no")
    )
    columns = ["sheet_id", *ENTRY_FIELDS]
    expected = sorted(
        run_sql(odd_dir, "export_catalog"), key=itemgetter("sheet_id", "row_id")
    )
    assert list(map(tuple, loaded_df.select(*columns).collect())) == [
        itemgetter(*columns)(entry) for entry in expected
    ]


def test_multipart_dump_is_loaded_only_when_complete(delivery):
    rows = [row(i, catalog_url=master(i)) for i in range(1200)]
    delivery.add(sheet_rows=[*rows, row(5000, 2, score="7")])
    parts = (
        delivery.run(export_dumps)
        .orderBy("sheet_id", "entries_before")
        .toArrow()
        .to_pylist()
    )
    assert [len(json.loads(part["json_text"])) for part in parts] == [1000, 200, 0]
    partial_dump_df = delivery.run(export_dumps, as_of=at(days=1)).filter(
        "entries_before > 0"
    )
    delivery.add(dump_files=parts + partial_dump_df.toArrow().to_pylist())
    assert delivery.run(dump_changes).isEmpty()
    assert to_sorted_tuples(delivery.run(load_dumps), "entry_no") == list(
        zip(range(1, 1201))
    )
    assert to_sorted_tuples(delivery.output("invalid_dumps"), "cause") == [
        ("wrong_parts",)
    ]


def test_dumps_load_from_json_files(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    for name in ("1_2024-07-02.json", "2_2024-07-01T183000.json", "3.json"):
        file = tmp_path / "dumps" / name
        file.write_text(json.dumps([dump_entry(album_name="Tide")], indent=2))
        os.utime(file, (0, JULY.replace(tzinfo=UTC).timestamp()))
    assert to_sorted_tuples(
        load_dumps(spark, str(tmp_path)), "sheet_id", "exported_at", "album_name"
    ) == [
        (1, at(days=1), "Tide"),
        (2, at(hours=18.5), "Tide"),
        (3, JULY, "Tide"),
    ]


def test_invalid_dumps_are_fully_quarantined(delivery):
    causes = {None: "no_text", "[{": "no_complete_array", '[{"score": 7}]': "bad_entry"}
    dumps = [
        {"dump_id": dump_id, "sheet_id": 1, "exported_at": JULY, "json_text": text}
        for dump_id, text in enumerate([*causes, "[]"])
    ]
    assert delivery.add(dump_files=dumps).run(load_dumps).isEmpty()
    assert to_mapping(delivery.output("invalid_dumps"), "json_text", "cause") == causes


def test_unknown_links_are_quarantined(delivery):
    rows = [
        row(1, catalog_url="ask Bo"),
        row(2, catalog_url=" "),
        row(3, catalog_url=master(1)),
    ]
    delivery.add(sheet_rows=rows).run(canonical_links)
    assert to_sorted_tuples(
        delivery.output("unknown_links"), "row_id", "catalog_url"
    ) == [(1, "ask Bo")]
