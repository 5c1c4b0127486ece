"""Intersections and similarity joins over sets stored as one row per distinct member.

Sets are never collected into a single row, so they can be of any size.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    call_function,
    col,
    conv,
    count,
    greatest,
    least,
    lit,
    sha2,
    substring,
)

from cratebook.operators.joins import lookup, tiled_join
from cratebook.operators.ordering import number_rows
from cratebook.sources.scratch import materialize

PAIR_KEYS = ("left_id", "right_id")


class PairSide(NamedTuple):
    """One side of a set pair: its member rows and the names of its id and size columns."""

    members: DataFrame
    set_id: str
    size: str


def shared_members(
    pairs: DataFrame, left: PairSide, right: PairSide, member_col: str
) -> DataFrame:
    """Return one row per member of each pair's intersection, with the columns from both sides.

    Each pair scans its smaller set and probes the larger one, so a very large set adds no extra
    cost regardless of how many pairs it appears in.
    """

    def intersect(condition: Column, smaller: PairSide, larger: PairSide) -> DataFrame:
        selected_pairs = pairs.filter(condition).select(left.set_id, right.set_id)
        probe_rows = lookup(selected_pairs, smaller.members, [smaller.set_id], "inner")
        return lookup(probe_rows, larger.members, [larger.set_id, member_col], "inner")

    left_is_smaller = col(left.size) <= col(right.size)
    return intersect(left_is_smaller, left, right).unionByName(
        intersect(~left_is_smaller, right, left)
    )


def find_similar_sets(
    rows: DataFrame,
    set_id_col: str,
    member_col: str,
    min_jaccard: float,
    min_overlap: int = 1,
    min_size: int = 1,
) -> DataFrame:
    """Return exactly the set pairs that meet the thresholds, as set_a < set_b, shared and jaccard.

    Identical sets are deduplicated and compared through one representative. Other pairs are found
    by prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008): with members sorted by ascending frequency, similar sets must have overlapping prefixes,
    so sharing a frequent member is not enough to make two sets a candidate pair.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    threshold = Fraction(str(min_jaccard))
    members = materialize(rows.select(set_id_col, member_col).toDF("set_id", "member"))
    sets = materialize(group_identical_sets(members, max(min_size, min_overlap)))
    distinct_sets = sets.filter(col("set_id") == col("twin_id")).select(
        "set_id", "size"
    )
    members_with_size = lookup(members, distinct_sets, ["set_id"], "inner")

    candidates = materialize(candidate_pairs(members_with_size, threshold, min_overlap))
    left = PairSide(members.toDF("left_id", "member"), "left_id", "left_size")
    right = PairSide(members.toDF("right_id", "member"), "right_id", "right_size")
    overlap = col("shared")
    verified = (
        shared_members(candidates, left, right, "member")
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("shared"))
        .join(candidates, list(PAIR_KEYS))
        .filter(overlap >= _required_overlap(threshold, min_overlap))
        .withColumn(
            "jaccard", overlap / (col("left_size") + col("right_size") - overlap)
        )
    )
    self_pairs = distinct_sets.select("set_id", "set_id", "size", lit(1.0))
    return _expand_identical_sets(
        verified.select(*PAIR_KEYS, "shared", "jaccard").union(self_pairs), sets
    )


def group_identical_sets(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Return each `set_id` with its size and `twin_id`, the smallest id among identical sets.

    Sets with fewer than `min_size` members are dropped.
    """
    digest = sha2(col("member").cast("string"), 256)
    # XOR 120 bits of each member's digest into an order-independent fingerprint.
    digest_parts = [
        conv(substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)
    ]
    sets = members.groupBy("set_id").agg(
        count("*").alias("size"), array(*map(bit_xor, digest_parts)).alias("content")
    )
    sets = sets.filter(col("size") >= min_size)
    representatives = sets.groupBy("size", "content").agg(
        F.min("set_id").alias("twin_id")
    )
    return lookup(sets, representatives, ["size", "content"]).drop("content")


def ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ceil(`size` * `fraction`) using exact integer arithmetic."""
    scaled = size * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))


def _required_overlap(threshold: Fraction, min_overlap: int) -> Column:
    combined_size = col("left_size") + col("right_size")
    return greatest(
        ceil_fraction(combined_size, threshold / (1 + threshold)), lit(min_overlap)
    )


def candidate_pairs(
    members: DataFrame, threshold: Fraction, min_overlap: int
) -> DataFrame:
    """Return the pairs whose prefixes overlap sufficiently, with the smaller set on the left.

    Sets that share n members still share n - t after each drops its suffix of the t most frequent
    members. The suffix leaves `min_overlap` prefix matches to count, but always has at least
    `min_overlap` - 1 members, so even small sets are not paired on a member common to every set.
    """
    frequencies = members.groupBy("member").agg(count("*").alias("holders"))
    ranked = number_rows(
        lookup(members, frequencies, ["member"]), ["set_id"], ["holders", "member"]
    )
    num_remaining = col("size") - col("place")

    def get_suffix_length(overlap: Column) -> Column:
        return greatest(overlap - min_overlap, lit(min_overlap - 1))

    def select_prefix(side: str, min_fraction: Fraction) -> DataFrame:
        can_match = (col("holders") > 1) & (
            num_remaining >= get_suffix_length(ceil_fraction(col("size"), min_fraction))
        )
        return ranked.filter(can_match).select(
            "member",
            col("set_id").alias(f"{side}_id"),
            col("size").alias(f"{side}_size"),
            num_remaining.alias(f"{side}_after"),
        )

    smaller = select_prefix("left", 2 * threshold / (1 + threshold))
    larger = select_prefix("right", threshold)
    in_order = (col("left_size") < col("right_size")) | (
        (col("left_size") == col("right_size")) & (col("left_id") < col("right_id"))
    )
    overlap = _required_overlap(threshold, min_overlap)
    in_prefix = least("left_after", "right_after") >= get_suffix_length(overlap)
    return (
        lookup(smaller, larger, ["member"], "inner")
        .filter(in_order & in_prefix & (col("left_size") >= overlap))
        .groupBy(*PAIR_KEYS, "left_size", "right_size")
        .agg(count("*").alias("met"))
        .filter(col("met") >= overlap - get_suffix_length(overlap))
        .drop("met")
    )


def member_pairs(
    pairs: DataFrame,
    members: DataFrame,
    left_key: Sequence[str],
    right_key: Sequence[str],
) -> DataFrame:
    """Expand each distinct pair of groups into the cross product of their members, `a` and `b`.

    `members` has the group key columns followed by the member. Large groups are joined in tiles.
    """
    keys = {"a": left_key, "b": right_key}
    sizes = members.groupBy(*members.columns[:-1]).count()
    sized_pairs = pairs
    for side, key in keys.items():
        sized_pairs = lookup(
            sized_pairs, sizes.toDF(*key, f"_{side}_count"), key, "inner"
        )
    sized_pairs = materialize(sized_pairs)
    left, right = (
        lookup(sized_pairs, members.toDF(*key, side), key, "inner")
        for side, key in keys.items()
    )
    on = list(dict.fromkeys([*left_key, *right_key]))
    count_cols = ("_a_count", "_b_count")
    joined = tiled_join(
        left,
        right.select(*on, *count_cols, "b"),
        on,
        sizes=count_cols,
        salts=("a", "b"),
    )
    return joined.select(*pairs.columns, "a", "b")


def _expand_identical_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    expanded = member_pairs(
        pairs, sets.select("twin_id", "set_id"), ["left_id"], ["right_id"]
    )
    is_canonical_pair = (col("left_id") != col("right_id")) | (col("a") < col("b"))
    return expanded.filter(is_canonical_pair).select(
        least("a", "b").alias("set_a"),
        greatest("a", "b").alias("set_b"),
        "shared",
        "jaccard",
    )
