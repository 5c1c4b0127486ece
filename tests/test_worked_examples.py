"""Tests for ties, nulls and boundary values, using small inputs and hand-computed expected rows."""

import json
from datetime import date

import pytest

from cratebook.jobs import all_jobs
from tests.builders import (
    JULY,
    at,
    dump_entry,
    line,
    master,
    record,
    release,
    request,
    response,
    row,
)
from tests.comparing import to_sorted_tuples

NEW_YEAR_2019_SERIAL = 43466


@pytest.fixture
def result(delivery):
    """Return a function that runs a named job on input tables and collects its rows as a set."""

    def run_job(job_name: str, **tables: list[dict]) -> set[tuple]:
        rows = to_sorted_tuples(delivery.add(**tables).run(all_jobs()[job_name]))
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_job


def heard(row_id: int, sheet_id: int, score: float, day: int = 0, **cells: str) -> dict:
    return row(
        row_id,
        sheet_id,
        score=str(score),
        listened_on=str(NEW_YEAR_2019_SERIAL + day),
        **cells,
    )


def key_mapping_row(
    item_key: str, object_key: str | None, missing: bool = False
) -> dict:
    return {"item_key": item_key, "object_key": object_key, "missing": missing}


def test_response_checks_assigns_first_matching_verdict(result):
    four_key_payload = '{"a": null, "b": 1, "c": 2, "main_release": "7"}'
    responses = [
        response(1, f"{master(1)}-Tide", http_status=500),
        response(2, master(1), http_status=None),
        response(3, master(1)) | {"payload": "[{}]"},
        response(4, master(1))
        | {"payload": '{"a": 1, "a": 2, "b": 3, "main_release": 7}'},
        response(5, master(1)) | {"payload": four_key_payload},
        *[response(6, release(1)) | {"payload": four_key_payload}] * 2,
    ]
    assert result("response_checks", catalog_responses=responses) == {
        (1, master(1), "bad_url", None),
        (2, master(1), "http_error", None),
        (3, master(1), "bad_json", None),
        (4, master(1), "too_few_keys", 3),
        (5, master(1), "no_main_release", 4),
        (6, release(1), "accepted", 4),
    }


def test_fetch_worklist_marks_records_older_than_224_days_stale(result):
    urls = [master(1), master(2), release(7), master(3), "ask Bo"]
    stale_ts = at(days=-224, seconds=-1)
    assert result(
        "fetch_worklist",
        sheet_rows=[
            row(row_id, row_id % 2, catalog_url=url) for row_id, url in enumerate(urls)
        ],
        catalog_records=[
            record(1, master(1), at(days=-224), main_release=7, title=None),
            record(2, master(2), stale_ts, main_release=7),
            record(3, master(9), stale_ts),
        ],
    ) == {
        (master(2), "stale", stale_ts, 1, 0, 1),
        (master(3), "absent", None, 1, 0, 1),
        (release(7), "absent", None, 1, 2, 2),
    }


def test_record_history_starts_new_version_when_content_reverts(result):
    records = [
        record(9, master(1), at(days=1), styles=["b", "a", None]),
        record(1, master(1), at(days=2), styles=["a", "b", "a"]),
        record(2, master(1), at(days=3)) | {"metadata": None},
        record(3, master(1), at(days=3), styles=["a", "b"]),
    ]
    assert result("record_history", catalog_records=records) == {
        (master(1), 1, at(days=1), at(days=3), 2, "Tide", 1999, "a; b"),
        (master(1), 2, at(days=3), at(days=3), 1, None, None, ""),
        (master(1), 3, at(days=3), None, 1, "Tide", 1999, "a; b"),
    }


def test_record_is_cache_hit_from_fetch_time_through_224_days(result):
    timestamps = [
        at(seconds=-1),
        JULY,
        at(days=224),
        at(days=224, seconds=1),
        at(days=300),
    ]
    assert result(
        "record_age_at_add",
        add_requests=[request(n, master(1), ts) for n, ts in enumerate(timestamps)] * 2,
        catalog_records=[record(1, master(1), JULY)],
        catalog_responses=[
            response(1, master(1), at(days=9), 500),
            response(2, master(1), at(days=250)),
        ],
    ) == {
        (0, master(1), None, "miss"),
        (1, master(1), JULY, "hit"),
        (2, master(1), JULY, "hit"),
        (3, master(1), JULY, "stale"),
        (4, master(1), at(days=250), "hit"),
    }


def test_related_releases_ranks_works_by_favourite_artists_newest_first(result):
    def make_work(work_id: int, year: int | None, *artist_ids: int) -> dict:
        return record(
            work_id,
            master(work_id),
            year=year,
            artists=[{"id": i, "name": "X"} for i in artist_ids],
        )

    rows = [heard(1, 1, 9, main_artists="6;5;0"), heard(2, 1, 11, main_artists="7")]
    rows += [row(3, catalog_url=master(1), release_year="?")]
    works = [
        make_work(1, 2020, 5),
        make_work(2, 2001, 6, 5),
        make_work(10, 2001, 6),
        make_work(3, None, 5),
        make_work(4, 2022, 7, 0),
    ]
    assert result("related_releases", sheet_rows=rows, catalog_records=works) == {
        (1, 1, master(10), 2001, 6),
        (1, 2, master(2), 2001, 5),
        (1, 3, master(3), None, 5),
    }


def test_list_coverage_counts_links_regardless_of_reason(result):
    lines = [
        line(n, "Top_3.csv", catalog_url=master(work_id))
        for n, work_id in enumerate([1, 3, 2, 3])
    ]
    rows = [heard(1, 1, 7, catalog_url=master(1)), row(2, 1, reasons="Top 3")]
    rows += [row(3, 1, catalog_url=master(3), score="7"), row(4, 2, reasons="top 3")]
    assert result("list_coverage", sheet_rows=rows, list_lines=lines) == {
        (1, "Top_3.csv", 3, 1, 1, master(3))
    }


def test_descriptor_index_preserves_commas_and_deduplicates_per_row(result):
    rows = [
        heard(5, 1, 7, genres="Folk, World; Folk, World"),
        row(2, 2, genres="Folk, World", styles="Dub"),
    ]
    assert result("descriptor_index", sheet_rows=rows) == {
        ("genres", "Folk, World", 2, 1, 2, 2),
        ("styles", "Dub", 1, 0, 1, 2),
    }


def test_list_progress_counts_dropped_entries_as_done(result):
    rows = [heard(1, 1, 6, reasons="A;A"), heard(2, 1, 12, reasons="A;B")]
    rows += [
        row(3, score="nope", reasons="A"),
        row(4, score="later", reasons="A"),
        row(5),
    ]
    assert result("list_progress", sheet_rows=rows) == {
        (1, "A", 4, 2, 1, 1, 0.75, 6.0, 4),
        (1, "B", 1, 1, 0, 0, 1.0, None, None),
    }


def test_listening_calendar_counts_empty_months_in_trailing_year_window(result):
    rows = [
        heard(1, 1, 4),
        heard(2, 1, 7),
        heard(3, 1, 11, day=31),
        heard(4, 1, 8, day=365),
    ]
    assert result("listening_calendar", sheet_rows=rows) == {
        (1, date(2019, 1, 1), 2, 1, 5.5, 2, 2),
        (1, date(2019, 2, 1), 1, 1, None, 3, 3),
        (1, date(2020, 1, 1), 1, 1, 8.0, 2, 4),
    }


def test_longest_streak_breaks_ties_by_earliest_start(result):
    rows = [heard(row_id, 1, 5, day) for row_id, day in enumerate([0, 2, 3, 3, 30, 31])]
    assert result("listening_streaks", sheet_rows=rows) == {
        (1, date(2019, 1, 1), date(2019, 1, 1), 1, 1, None, False),
        (1, date(2019, 1, 3), date(2019, 1, 4), 2, 3, 1, True),
        (1, date(2019, 1, 31), date(2019, 2, 1), 2, 2, 26, False),
    }


def test_dump_changes_compares_against_latest_valid_dump(result):
    old_scores = {1: None, 2: 7, 3: 7, 4: 7, 5: 7}
    entries = [
        dump_entry(catalog_url=master(work_id), score=score)
        for work_id, score in old_scores.items()
    ]
    payloads = [(1, "[]"), (1, json.dumps(entries)), (1, "[{"), (2, "[]")]
    dumps = [
        {
            "dump_id": dump_id,
            "sheet_id": sheet_id,
            "exported_at": JULY,
            "json_text": json_text,
        }
        for dump_id, (sheet_id, json_text) in enumerate(payloads)
    ]
    rows = [
        heard(work_id, 1, score, catalog_url=master(work_id))
        for work_id, score in ((1, 6), (2, 7), (3, 8))
    ]
    rows += [
        row(row_id, sheet_id, catalog_url=master(4))
        for row_id, sheet_id in ((4, 1), (5, 2), (6, 3))
    ]
    assert result("dump_changes", sheet_rows=rows, dump_files=dumps) == {
        (1, master(1), "rated", None, 6.0),
        (1, master(3), "rescored", 7.0, 8.0),
        (1, master(4), "unrated", 7.0, None),
        (1, master(5), "removed", 7.0, None),
        (2, master(4), "added", None, None),
    }


def test_high_score_list_preserves_sheet_order(result):
    scores = [8.99, 9, 12, 9, 9, 9, 10]
    rows = [
        heard(n, 1, score, album_name='=T("4:30")') for n, score in enumerate(scores)
    ]
    assert result("high_score_list", sheet_rows=rows) == {
        (1, position, position, score, "4:30 - ")
        for position, score in enumerate([9, 12, 9, 9, 9], 1)
    }


def test_community_chart_breaks_ties_by_rating_count_then_url(result):
    scores_by_work = {1: [8] * 3, 10: [7, 8, 9], 2: [8] * 4, 3: [10] * 2, 4: [10] * 3}
    rows = [
        heard(work_id * 10 + sheet_id, sheet_id, score, catalog_url=master(work_id))
        for work_id, scores in scores_by_work.items()
        for sheet_id, score in enumerate(scores)
    ]
    records = [
        record(work_id, master(work_id), year=0 if work_id == 4 else 1999)
        for work_id in scores_by_work
    ]
    assert result("community_chart", sheet_rows=rows, catalog_records=records) == {
        (1990, 1, master(2), "Tide", 4, 8.0),
        (1990, 2, master(1), "Tide", 3, 8.0),
        (1990, 3, master(10), "Tide", 3, 8.0),
    }


def test_genre_decade_scores_counts_multi_genre_row_once_in_totals(result):
    rows = [
        heard(1, 1, 4, genres="A;B", release_year="1990"),
        heard(2, 1, 8, genres="A", release_year="1999"),
    ]
    rows += [
        row(3, score="nope", release_year="2000"),
        row(4, genres="A", release_year="999"),
    ]
    assert result("genre_decade_scores", sheet_rows=rows) == {
        ("genre_decade", "A", 1990, 2, 2, 0, 6.0, 2.0),
        ("genre_decade", "B", 1990, 1, 1, 0, 4.0, 0.0),
        ("genre_decade", "", 2000, 1, 0, 1, None, None),
        ("genre", "A", 0, 2, 2, 0, 6.0, 2.0),
        ("genre", "B", 0, 1, 1, 0, 4.0, 0.0),
        ("genre", "", 0, 1, 0, 1, None, None),
        ("decade", "*", 1990, 2, 2, 0, 6.0, 2.0),
        ("decade", "*", 2000, 1, 0, 1, None, None),
        ("total", "*", 0, 3, 2, 1, 6.0, 2.0),
    }


def test_artist_scores_uses_most_frequent_normalized_name(result):
    credits = [(5, "Ola (2)"), (5, "Ola"), (5, "Bo"), (6, "b"), (6, "C")]
    records = [
        record(
            1, master(1), artists=[{"id": id_, "name": name} for id_, name in credits]
        )
    ]
    rows = [
        heard(1, 1, 6, main_artists="5;5;0"),
        heard(2, 2, 11, main_artists="5;6"),
        row(3, main_artists="7"),
    ]
    assert result("artist_scores", sheet_rows=rows, catalog_records=records) == {
        (5, "Ola", 2, 2, 2, 6.0),
        (6, "C", 1, 1, 1, None),
        (7, None, 1, 1, 0, None),
    }


def test_rejected_row_has_one_error_and_valid_row_can_have_multiple_warnings(result):
    valid_cells = {"release_year": "1999", "album_artwork": '=IMAGE("u")'}
    rows = [row(1, score="7"), row(2, score="great", catalog_url=" ask Bo")]
    rows += [heard(3, 1, 10.5, **valid_cells), heard(4, 1, 10, **valid_cells)]
    warnings = (
        "unexpected_score",
        "default_year",
        "no_artwork",
        "unknown_link",
        "padded_link",
    )
    assert result("sheet_quality_report", sheet_rows=rows) == {
        (1, "score_without_date", "error", 1, 1, 0.25),
        *[(1, warning, "warning", 1, 2, 0.25) for warning in warnings],
        (1, "score_out_of_range", "warning", 1, 3, 0.25),
    }


def test_duplicate_links_flags_only_first_duplicate_per_sheet_as_blocking(result):
    urls = [
        master(1),
        master(2),
        f"{master(2)}-Dune?x",
        master(1),
        master(1),
        "ask Bo",
        "ask Bo",
    ]
    rows = [row(row_id, catalog_url=url) for row_id, url in enumerate(urls)]
    assert result(
        "duplicate_links", sheet_rows=[*rows, row(9, 2, catalog_url=master(1))]
    ) == {
        (2, 1, master(2), 1, 2, True),
        (3, 1, master(1), 0, 2, False),
        (4, 1, master(1), 0, 3, False),
    }


def test_mismatched_links_compares_title_and_artists_separately_and_ignores_blanks(
    result,
):
    artists = "The Royal Orchestra of the Low Tide"
    entries = [
        ("Dune", artists),
        ("Tide", "Bo"),
        ("Dune", "Bo"),
        ("Tide", ""),
        ("", artists),
    ]
    entries += [
        ("Tdie", "Royal Orchestra"),
        ("TIDE (Deluxe Edition)", f"{artists}, Bo"),
    ]
    mismatches = result(
        "mismatched_links",
        sheet_rows=[
            row(
                row_id,
                catalog_url=master(1),
                album_name=title,
                cover_artists=artist_names,
            )
            for row_id, (title, artist_names) in enumerate(entries)
        ],
        catalog_records=[record(1, master(1), artists=[{"id": 5, "name": artists}])],
    )
    assert {(mismatch[0], mismatch[3]) for mismatch in mismatches} == {
        (0, "title"),
        (1, "artists"),
        (2, "both"),
    }
