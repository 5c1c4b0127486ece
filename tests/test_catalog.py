"""Tests for the catalog update, record store and artwork map across multiple runs."""

import pytest
from cratebook.plans.catalog.records import (
    current_records,
    read_store,
    refresh_record_store,
)
from cratebook.plans.catalog.retries import download_retries, fetch_retries
from tests.builders import at, download, master, record, response, row
from tests.comparing import to_mapping, to_sorted_tuples


def test_fetch_retries_count_only_failures_since_last_success(delivery):
    statuses_by_work = {1: [500] * 5 + [200, None], 2: [500] * 5, 3: [500, 200]}
    responses = [
        response(work_id * 10 + minute, master(work_id), at(minutes=minute), status)
        for work_id, statuses in statuses_by_work.items()
        for minute, status in enumerate(statuses)
    ]
    empty_response = response(40, master(4)) | {"payload": "{}"}
    assert to_sorted_tuples(
        delivery.add(catalog_responses=[*responses * 2, empty_response]).run(
            fetch_retries
        )
    ) == [
        (master(1), 1, "http_error", "retry", at(minutes=6, seconds=10)),
        (master(2), 5, "http_error", "give_up", None),
        (master(4), 1, "too_few_keys", "inspect", None),
    ]


def test_download_retries_back_off_after_each_failure(delivery):
    statuses_by_url = {
        "a": [None],
        "b": [None, 429],
        "c": [429] * 3,
        "d": [404],
        "e": [200, 500],
    }
    attempts = [
        (url, status)
        for url, statuses in statuses_by_url.items()
        for status in statuses
    ]
    downloads = [
        download(i, url, status=status) for i, (url, status) in enumerate(attempts)
    ]
    retry_plan = delivery.add(image_downloads=downloads * 2).run(download_retries)
    assert to_sorted_tuples(retry_plan, "image_url", "action", "retry_at") == [
        ("a", "retry", at(seconds=1)),
        ("b", "retry", at(seconds=62)),
        ("c", "give_up", None),
        ("d", "replace", None),
    ]


def test_records_expire_after_32_weeks(delivery):
    delivery.add(catalog_records=[record(1, master(1), at())])
    for as_of, is_stale in (
        (at(weeks=32), False),
        (at(weeks=32, microseconds=1), True),
    ):
        assert delivery.run(current_records, as_of=as_of).first().is_stale is is_stale
    assert delivery.output("current_records").first().artists[0].name == "Ola"


def test_record_store_refresh_is_incremental_and_idempotent(delivery):
    delivery.add(
        catalog_records=[
            record(1, master(1), title="Stored"),
            record(2, master(2), title="Kept"),
        ],
        catalog_responses=[response(1, master(1), at(days=2), title="Newest")],
    ).run(refresh_record_store)
    second_batch = [
        response(2, master(1), at(days=1), title="Late"),
        response(3, master(2), http_status=500),
        response(4, master(3), title="Fresh"),
    ]
    delivery.add(catalog_responses=second_batch).run(refresh_record_store)
    table = delivery.workspace.open("record_store")
    assert to_sorted_tuples(table.rows_of(table.commits()[-1]), "link") == [
        (master(3),)
    ]
    assert {row.outcome for row in delivery.run(refresh_record_store).collect()} == {
        "kept"
    }
    titles = to_mapping(read_store(delivery.workspace, ["title"]), "link", "title")
    assert titles == {master(1): "Newest", master(2): "Kept", master(3): "Fresh"}
    rejected = to_sorted_tuples(
        delivery.output("refused_responses"), "verdict", "payload"
    )
    assert rejected == [("http_error", second_batch[1]["payload"])]


@pytest.fixture
def covers(delivery):
    files = {"a": "a.jpg", "b": "b.png", "c": "c.gif", "d": "d.jpg"}
    return delivery.add(
        sheet_rows=[
            row(row_id, album_name=key, album_artwork=f'=IMAGE("{file}")')
            for row_id, (key, file) in enumerate(files.items())
        ],
        artwork_map=[{"item_key": "a", "object_key": None, "missing": True}],
        image_downloads=[
            download(1, "b.png"),
            download(2, "d.jpg", status=None),
            download(3, "scan.jpg", key="a"),
            download(4, "scan.jpg", key="z"),
        ],
    )
