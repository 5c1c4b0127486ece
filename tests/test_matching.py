"""Test similarity joins, entry clusters and style itemsets against brute-force results."""

import math
from itertools import combinations
from random import Random

import pytest

from cratebook.operators.sets import find_similar_sets
from cratebook.operators.spelling import trigrams, edit_distance_join
from cratebook.plans.discovery.matching import entry_clusters, suggest_links
from cratebook.plans.discovery.works import style_itemsets
from tests import brute_force
from tests.comparing import to_mapping, run_sql, to_sorted_tuples

MOON = "\N{CRESCENT MOON}"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(0.25, 3), (0.5, 1), (0.7, 2), (1, 1)]
)
def test_find_similar_sets_matches_brute_force(spark, min_jaccard, min_shared):
    rng = Random(11)
    weights = [1 / rank for rank in range(1, 41)]
    sets = [
        set(rng.choices(range(40), weights, k=rng.randint(1, 30))) for _ in range(120)
    ]
    sets += [*rng.choices(sets, k=20), set(range(40))]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(rows, "owner int, item int"),
        "owner",
        "item",
        min_jaccard,
        min_shared,
    )
    assert to_sorted_tuples(pairs_df) == [
        (a, b, len(left & right), brute_force.jaccard(left, right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if brute_force.jaccard(left, right) >= min_jaccard
        and len(left & right) >= min_shared
    ]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng, alphabet = Random(13), f"ab{MOON}"
    texts = set()
    for length in range(1, 30):
        text = "".join(rng.choices(alphabet, k=length))
        for _ in range(9):
            texts.add(text)
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
    rows = [(1, text) for text in texts] + [(2, "abab")]
    texts_df = spark.createDataFrame(rows, "group int, text string")
    pairs_df = edit_distance_join(texts_df, ["group"], max_edits)
    assert sorted(
        (*sorted([r.text_a, r.text_b]), r.distance) for r in pairs_df.collect()
    ) == [
        (left, right, distance)
        for left, right in combinations(sorted(texts), 2)
        if abs(len(left) - len(right)) <= max_edits
        and (distance := brute_force.edit_distance(left, right)) <= max_edits
    ]


def test_trigrams_use_unicode_code_points(spark):
    texts = ["", "ab", "aaaa", f"{MOON}a{MOON}{MOON}\nb"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, actual in df.select("text", trigrams("text")).collect():
        assert sorted(actual) == sorted(brute_force.trigrams(text))


def test_suggest_links_approximates_brute_force_best_match(spark, data_dir):
    def to_trigrams(title: str, artists: str) -> set[str]:
        return brute_force.trigrams(f"{title.strip()} {artists.strip()}".lower())

    def unescape_title(title: str) -> str:
        return title[4:-2] if title.startswith('=T("') and "\n" not in title else title

    candidates = {
        cells["link"]: to_trigrams(
            unescape_title(cells["album_name"]), cells["cover_artists"]
        )
        for cells in run_sql(data_dir, "record_cells")
    }
    queries = {
        row["row_id"]: to_trigrams(row["album_name"], row["cover_artists"])
        for row in run_sql(data_dir, "checked_rows")
        if row["album_name"] and not row["link"]
    }
    suggestions_df = suggest_links(spark, data_dir)
    for row_id, link, similarity in suggestions_df.collect():
        assert (
            0.6 <= similarity == brute_force.jaccard(queries[row_id], candidates[link])
        )

    similarity_by_row = to_mapping(suggestions_df, "row_id", "similarity")
    hits = [
        similarity_by_row.get(row_id, 0) >= best - 0.05
        for row_id, query in queries.items()
        if (best := max(brute_force.jaccard(query, c) for c in candidates.values()))
        >= 0.6
    ]
    assert sum(hits) >= 0.95 * len(hits) > 0


def test_style_itemsets_match_brute_force(spark, data_dir):
    masters = [
        r for r in run_sql(data_dir, "stored_records") if "/master/" in r["link"]
    ]
    baskets = [basket for r in masters if (basket := set(r["styles"] or []) - {None})]
    counts = brute_force.subset_counts(baskets)
    total = len(baskets)

    def compute_lift(styles: tuple) -> float:
        return (
            counts[styles]
            / total
            / math.prod(counts[(style,)] / total for style in styles)
        )

    assert to_sorted_tuples(style_itemsets(spark, data_dir)) == sorted(
        ("; ".join(styles), len(styles), count, pytest.approx(compute_lift(styles)))
        for styles, count in counts.items()
        if len(styles) > 1 and count >= max(2, total / 1000)
    )
