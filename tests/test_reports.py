"""Test that sampled and approximate reports stay within their stated bounds."""

from collections import Counter, defaultdict

import pytest

from cratebook.plans.reports.contents import approx_reason_reach, heavy_links
from cratebook.plans.reports.queue import next_unlistened, pick_list, random_unlistened
from cratebook.plans.reports.scores import approx_score_quantiles
from tests.builders import Delivery, master, row
from tests.comparing import to_mapping, run_sql, to_sorted_tuples


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_queue_returns_requested_row_count(delivery):
    delivery.add(
        sheet_rows=[row(4), row(1, score="nope"), row(3, release_year="?"), row(2)]
    )
    assert to_sorted_tuples(
        delivery.run(next_unlistened, count=2), "place", "row_id"
    ) == [(1, 2), (2, 3)]


def test_random_sample_is_uniform_and_deterministic_per_seed(spark, tmp_path):
    rows = [row(n, n // 50, score="nope" if n % 5 == 0 else "") for n in range(10_004)]
    one_batch = Delivery(spark, tmp_path / "whole").add(sheet_rows=rows)
    two_batches = (
        Delivery(spark, tmp_path / "split")
        .add(sheet_rows=rows[::-2])
        .add(sheet_rows=rows[::2])
    )

    sample = to_sorted_tuples(
        one_batch.run(random_unlistened), "sheet_id", "place", "row_id"
    )
    assert sample == to_sorted_tuples(
        two_batches.run(random_unlistened), "sheet_id", "place", "row_id"
    )
    assert sample != to_sorted_tuples(
        one_batch.run(random_unlistened, seed=1), "sheet_id", "place", "row_id"
    )
    assert len({row_id for _, _, row_id in sample}) == len(sample) == 200 * 10 + 3
    assert all(
        row_id // 50 == sheet_id and row_id % 5 for sheet_id, _, row_id in sample
    )
    second_half_fraction = sum(row_id % 50 >= 25 for _, _, row_id in sample) / len(
        sample
    )
    assert second_half_fraction == pytest.approx(0.5, abs=0.04)


def test_pick_list_reports_sheets_without_candidates(delivery):
    delivery.add(
        sheet_rows=[row(1, 1), row(2, 1, score="7"), row(3, 2, score="7")]
    ).run(pick_list)
    assert to_sorted_tuples(delivery.output("sheets_without_entries")) == [(2,)]


def test_approx_reason_reach_within_error_bounds(spark, data_dir):
    entries = defaultdict(list)
    for entry in run_sql(data_dir, "catalog_entries"):
        for reason in entry["reasons"] and {"", *entry["reasons"]}:
            entries[reason].append(entry)
    estimates = approx_reason_reach(spark, data_dir).collect()
    assert sorted(row.reason for row in estimates) == sorted(entries)
    for reason, count, approx_sheets, approx_links in estimates:
        assert count == len(entries[reason])
        for estimate, column in ((approx_sheets, "sheet_id"), (approx_links, "link")):
            exact = len({entry[column] for entry in entries[reason]} - {None})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_score_quantiles_within_error_bounds(spark, data_dir):
    scores = defaultdict(list)
    for entry in run_sql(data_dir, "catalog_entries"):
        if entry["listened"] and 0 <= entry["score"] <= 10:
            for style in set(entry["styles"]):
                scores[style].append(entry["score"])
    estimates = approx_score_quantiles(spark, data_dir).collect()
    assert sorted(row.style for row in estimates) == sorted(scores)
    for style, count, *quantiles in estimates:
        assert count == len(scores[style])
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert estimate in scores[style]
            assert (
                sum(score < estimate for score in scores[style])
                <= (probability + 0.01) * count
            )
            assert (
                sum(score <= estimate for score in scores[style])
                >= (probability - 0.01) * count
            )


def assert_heavy_hitters(
    estimates: dict, counts: Counter, inverse_support: int
) -> None:
    threshold = counts.total() / inverse_support
    assert {
        link for link, count in counts.items() if count >= threshold
    } <= estimates.keys()
    for link, estimate in estimates.items():
        assert counts[link] >= threshold / 2 >= abs(estimate - counts[link])


def test_heavy_links_within_error_bounds(spark, data_dir):
    counts = Counter(
        row["link"] for row in run_sql(data_dir, "canonical_links") if row["link"]
    )
    assert_heavy_hitters(
        to_mapping(heavy_links(spark, data_dir), "link", "approx_rows"), counts, 1000
    )


def test_heavy_links_when_cardinality_exceeds_sketch_capacity(delivery):
    links = [
        master(0 if n % 20 == 0 else 1 if n % 50 == 1 else n) for n in range(12_000)
    ]
    for start in range(0, len(links), 2000):
        delivery.add(
            sheet_rows=[
                row(n, catalog_url=links[n]) for n in range(start, start + 2000)
            ]
        )
    estimates = to_mapping(delivery.run(heavy_links, one_in=20), "link", "approx_rows")
    assert_heavy_hitters(estimates, Counter(links), 20)
