"""Test that similarity joins stay correct and prune most pairs when signatures are skewed."""

from fractions import Fraction
from itertools import combinations
from math import comb
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cratebook.operators import sets, spelling
from tests import brute_force
from tests.comparing import to_sorted_tuples


def make_texts_df(spark, texts) -> DataFrame:
    return spark.createDataFrame(
        [(1, text) for text in texts], "sheet_id int, text string"
    )


def words(count: int, length: int) -> list[str]:
    rng = Random(11)
    return ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(count)]


def test_edit_distance_join_handles_common_prefix(spark):
    titles = [f"live {word}" for word in words(400, 7)]
    typos = [
        titles[0][:-1],
        f"{titles[1]}xy",
        f"{titles[2][:5]}é{titles[2][6:-1]}国",
        titles[3][1:],
    ]
    texts = sorted(
        {*titles, *typos, "tide", "tides", ""}, key=lambda text: (len(text), text)
    )
    expected = [
        (1, shorter, longer, distance)
        for shorter, longer in combinations(texts, 2)
        if len(set(shorter) ^ set(longer)) <= 4
        and (distance := brute_force.edit_distance(shorter, longer)) <= 2
    ]
    df = make_texts_df(spark, texts)
    assert len(expected) >= 5
    assert to_sorted_tuples(spelling.edit_distance_join(df, ["sheet_id"], 2)) == sorted(
        expected
    )
    assert (
        spelling.edit_candidates(df, ["sheet_id"], 2).count()
        < comb(len(texts), 2) / 100
    )


def test_trigram_candidates_are_pruned_despite_long_common_suffix(spark):
    targets = [
        f"{title} the royal orchestra of the low tide" for title in words(3000, 10)
    ]
    expected_matches = {target[1:]: target for target in targets[:500]}
    input_dfs = make_texts_df(spark, expected_matches), make_texts_df(spark, targets)
    pairs = spelling.trigram_candidates(*input_dfs, Fraction(3, 4)).toPandas()
    assert (pairs.left_text.map(expected_matches) == pairs.right_text).sum() == len(
        expected_matches
    )
    assert len(pairs) < len(expected_matches) * len(targets) / 100


def test_finds_best_trigram_match_in_hot_buckets(spark):
    rng = Random(4)
    texts = [
        f"{word[: rng.randint(2, 12)]} by the low tide" for word in words(1200, 12)
    ]
    queries = {*texts[:400], "", "ab", "abc"}
    targets = {*texts[400:], "abc", "abcd"}
    trigrams = {text: brute_force.trigrams(text) for text in queries | targets}
    matches = spelling.nearest_by_trigrams(
        make_texts_df(spark, queries), make_texts_df(spark, targets), 0.6
    )
    assert dict(matches.groupBy("left_text").max("similarity").collect()) == {
        text: max_similarity
        for text in queries
        if (
            max_similarity := max(
                brute_force.jaccard(trigrams[text], trigrams[target])
                for target in targets
            )
        )
        >= 0.6
    }


def test_identical_set_pairs_are_spread_across_partitions(spark):
    members = spark.range(1500).selectExpr("id", "explode(array('a', 'b')) AS member")
    pairs = sets.find_similar_sets(members, "id", "member", 0.5)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == comb(1500, 2)
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_small_sets_sharing_two_hot_keys_are_pruned(spark):
    links_by_set = {
        set_id: ["hit", "classic", f"a{set_id}", f"b{set_id}"] for set_id in range(300)
    }
    links_by_set[300] = ["hit", "classic", "a7"]
    rows = [
        (set_id, link, len(links))
        for set_id, links in links_by_set.items()
        for link in links
    ]
    members = spark.createDataFrame(rows, "set_id int, member string, size long")
    assert to_sorted_tuples(
        sets.find_similar_sets(members, "set_id", "member", 0.25, 3)
    ) == [(7, 300, 3, 0.75)]
    assert sets.candidate_pairs(members, Fraction(1, 4), 3).count() == 1


def test_random_trigram_collisions_in_small_alphabet_are_pruned(spark):
    rng = Random(3)
    targets = ["".join(rng.choices("abcdef", k=30)) for _ in range(3000)]
    expected_matches = {target[1:]: target for target in targets[:200]}
    input_dfs = make_texts_df(spark, expected_matches), make_texts_df(spark, targets)
    pairs = spelling.trigram_candidates(*input_dfs, Fraction(3, 5)).toPandas()
    assert (pairs.left_text.map(expected_matches) == pairs.right_text).sum() == len(
        expected_matches
    )
    assert len(pairs) < 2 * len(expected_matches)
