"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With tokens
sorted by ascending frequency, two similar sets must share a prefix token, so only prefix tokens
are joined. Length, positional and suffix filters then prune the candidate pairs, and each
remaining pair is verified once.

A large cluster of duplicates would make this quadratic, so pairs that cannot change the connected
components are skipped. Identical sets are deduplicated first. While posting lists are long, their
entries are compared only with a pivot, the list's most central set. The final round uses a tiled
join to pair all entries that are still in different components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cratebook.llm.batches import Columns, map_partitions
from cratebook.llm.shingles import HASH_BITS, build_ordered_sets
from cratebook.operators.graph import component_roots
from cratebook.operators.joins import lookup, salted_lookup, tiled_join
from cratebook.sources.scratch import materialize, tidy

# Up to this many pairs per index entry, generating all pairs is cheaper than another pivot round.
_PAIRS_PER_ENTRY_THRESHOLD = 16
# Number of segments whose sizes the suffix filter compares.
_SUFFIX_PARTS = 32


@tidy
def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Cluster documents into components connected by a Jaccard similarity of at least `percent`.

    Each document is represented by its distinct shingles of `width` words, split on ASCII
    whitespace with A-Z lowercased. Shorter documents produce a single shingle. Shingles are
    compared by their 56-bit hashes.

    Returns one row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    the component), `component_size`, `kept` and `row_key`. Exactly one row per component is marked
    `kept`: the one with that id.

    Null or blank texts have no shingles and never match, even with their own duplicates. Other
    duplicate rows belong to the same component. Rows with a null or non-unique id are compared by
    their own text, regardless of its length. Null ids sort last.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"need width >= 1 and percent from 1 to 100, got {width} and {percent}"
        )
    doc_sets = materialize(build_ordered_sets(docs, width, percent))
    sort_key = struct(
        isnull("row_key.doc_id").alias("nameless"), "row_key.doc_id", "row"
    )
    sets = materialize(
        doc_sets.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint", "size")
        .agg(
            F.min("row").alias("node"),
            first("tokens").alias("tokens"),
            F.min(sort_key).alias("first"),
            count("*").alias("count"),
        )
    )

    roots = _cluster_similar_sets(sets, _build_prefix_index(sets, percent), percent)
    members = _with_component(sets.drop("tokens"), roots)
    components = materialize(
        members.groupBy("component").agg(
            F.min("first").alias("first"),
            F.sum("count").alias("rows"),
            count("*").alias("count"),
        )
    )
    labels = members.select("fingerprint", "component")
    assignments = salted_lookup(
        labels, components, ["component"], "fingerprint", sizes=components
    )
    metadata = doc_sets.drop("tokens")
    labelled_docs = salted_lookup(
        metadata, assignments, ["fingerprint"], "row", "inner", sizes=sets
    )
    return labelled_docs.unionByName(
        metadata.filter(isnull("fingerprint")), True
    ).select(
        "row_key.doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce("first.doc_id", "row_key.doc_id").alias("component_id"),
        coalesce("rows", lit(1)).alias("component_size"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
        "row_key",
    )


def _meets_overlap_threshold(overlap: Column, sizes: Column, percent: int) -> Column:
    """Check whether `overlap` meets the Jaccard threshold for two sets of combined size `sizes`."""
    return overlap.cast("long") * (100 + percent) >= sizes.cast("long") * percent


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup(df, roots, ["node"])
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of prefix tokens, with `token`, `node`, `size` and `position`.

    Near duplicates share long runs of tokens. Posting lists with identical members are deduplicated
    to the earliest token, because a pair is evaluated at its first shared token.
    """
    prefix_length = (
        floor(col("size").cast("long") * (100 - percent) / 100).cast("int") + 1
    )
    prefixes = sets.select(
        "node",
        "size",
        posexplode(F.slice("tokens", 1, prefix_length)).alias("position", "token"),
    )
    entries = prefixes.filter(shiftright("token", HASH_BITS) > 0)
    list_stats = entries.groupBy("token").agg(
        count("*").alias("count"),
        F.min("node").alias("first_member"),
        bit_xor(xxhash64("node")).alias("members"),
        F.min("size").alias("smallest"),
    )
    by_members = list_stats.filter(col("count") > 1).groupBy(
        "count", "first_member", "members", "smallest"
    )
    unique_lists = materialize(by_members.agg(F.min("token").alias("token")))
    postings = salted_lookup(
        entries, unique_lists, ["token"], "node", "inner", sizes=unique_lists
    )
    can_meet_threshold = _meets_overlap_threshold(
        col("size") - col("position"), col("size") + col("smallest"), percent
    )
    return materialize(postings.filter(can_meet_threshold).select(*entries.columns))


def _cluster_similar_sets(
    sets: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    """Return each matched `node` with the `root` of its connected component."""
    labelled = entries.withColumn("component", col("node"))
    verified, prev_n_pairs = None, float("inf")
    while True:
        list_stats = materialize(_multi_component_lists(labelled))
        pair_estimate = F.sum(col("outsiders").cast("double") * col("count"))
        n_entries, n_pairs = (
            total or 0
            for total in list_stats.agg(F.sum("count"), pair_estimate).first()
        )
        is_last = (
            n_pairs <= _PAIRS_PER_ENTRY_THRESHOLD * n_entries
            or n_pairs > prev_n_pairs / 2
        )

        postings = salted_lookup(
            labelled, list_stats, ["token"], "node", "inner", sizes=list_stats
        )
        pairs = _filter_candidates(
            _all_candidates(postings) if is_last else _pivot_candidates(postings),
            percent,
        )
        if verified is not None:
            pairs = pairs.join(verified, ["source", "target"], "left_anti")
        newly_verified = materialize(_verify(materialize(pairs), sets, percent))
        verified = (
            newly_verified if verified is None else verified.union(newly_verified)
        )

        roots = component_roots(verified.filter("similar"))
        if is_last:
            return roots
        labelled = materialize(_with_component(entries, roots))
        prev_n_pairs = n_pairs


def _entry() -> Column:
    return struct("position", "node", "size", "component")


def _multi_component_lists(entries: DataFrame) -> DataFrame:
    """Summarize the posting lists that span multiple components.

    Returns each list's entry `count`, its largest component (`main`), the number of entries in
    other components (`outsiders`) and a `pivot`. The pivot is a set outside the main component
    with few rarer tokens, which makes it central to the list.
    """
    component_stats = entries.groupBy("token", "component").agg(
        count("*").alias("share"), F.min(_entry()).alias("centre")
    )
    sort_key = struct("share", "centre")
    list_stats = component_stats.groupBy("token").agg(
        F.sum("share").alias("count"),
        F.max(sort_key)["centre"]["component"].alias("main"),
        (F.sum("share") - F.max("share")).alias("outsiders"),
        F.min(sort_key)["centre"].alias("pivot"),
    )
    return list_stats.filter(col("outsiders") > 0)


def _pivot_candidates(postings: DataFrame) -> DataFrame:
    return postings.select(_entry().alias("one"), col("pivot").alias("other"))


def _all_candidates(postings: DataFrame) -> DataFrame:
    """Pair each entry outside the main component once with every other entry in its list."""
    in_main = col("component") == col("main")
    common_cols = "token", "outsiders", "count"
    left = postings.filter(~in_main).select(*common_cols, _entry().alias("one"))
    right = postings.select(
        *common_cols, _entry().alias("other"), in_main.alias("in_main")
    )
    joined = tiled_join(
        left,
        right,
        ["token"],
        sizes=("outsiders", "count"),
        salts=("one.node", "other.node"),
    )
    return joined.filter(col("in_main") | (col("one.node") < col("other.node")))


def _filter_candidates(candidates: DataFrame, percent: int) -> DataFrame:
    """Apply length and positional filters and return distinct pairs with first-match positions."""
    left, right = col("one"), col("other")
    sizes = left["size"].cast("long"), right["size"].cast("long")
    max_overlap = least(
        left["size"] - left["position"], right["size"] - right["position"]
    )
    filtered = candidates.filter(
        (left["component"] != right["component"])
        & (100 * least(*sizes) >= percent * greatest(*sizes))
        & _meets_overlap_threshold(max_overlap, sum(sizes), percent)
    )
    in_order = left["node"] < right["node"]
    source = when(in_order, left).otherwise(right)
    target = when(in_order, right).otherwise(left)
    return filtered.groupBy(
        source["node"].alias("source"), target["node"].alias("target")
    ).agg(
        F.min(source["position"]).alias("source_at"),
        F.min(target["position"]).alias("target_at"),
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that pass the suffix filter, flagging Jaccard matches as `similar`."""
    with_tokens = pairs
    for side in ("target", "source"):
        tokens = sets.select(
            col("node").alias(side), col("tokens").alias(f"{side}_tokens")
        )
        other_side = "source" if side == "target" else "target"
        with_tokens = salted_lookup(
            with_tokens,
            tokens,
            [side],
            other_side,
            "inner",
            pairs.groupBy(side).count(),
        )
    verify_partition = partial(_verify_pairs, percent=percent)
    return map_partitions(
        with_tokens, verify_partition, "source long, target long, similar boolean"
    )


def _verify_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[Columns]:
    def unpack_side(
        batch: pa.RecordBatch, side: str
    ) -> Iterator[tuple[np.ndarray, int]]:
        token_lists = batch[f"{side}_tokens"]
        sets = np.split(token_lists.values.to_numpy(), token_lists.offsets.to_numpy())[
            1:-1
        ]
        return zip(sets, batch[f"{side}_at"].to_pylist(), strict=True)

    for batch in batches:
        passed_indices, similar = [], []
        pairs = zip(
            unpack_side(batch, "source"), unpack_side(batch, "target"), strict=True
        )
        for row_index, ((left, left_pos), (right, right_pos)) in enumerate(pairs):
            sizes = len(left) + len(right)
            min_diff = (
                left_pos
                + right_pos
                + symmetric_difference_lower_bound(
                    left[left_pos + 1 :], right[right_pos + 1 :]
                )
            )
            if min_diff * (100 + percent) <= sizes * (100 - percent):
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                passed_indices.append(row_index)
                similar.append(100 * overlap >= percent * (sizes - overlap))
        node_ids = {
            side: batch[side].to_numpy()[passed_indices]
            for side in ("source", "target")
        }
        yield node_ids | {"similar": similar}


def symmetric_difference_lower_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the size of the symmetric difference of two sorted sets.

    Both sets are split at the same few probe tokens. Each pair of corresponding segments
    contributes at least the difference between their sizes.
    """
    splits = np.arange(0, len(left), len(left) // _SUFFIX_PARTS + 1)
    rank_diffs = np.concatenate(
        [[0], splits - np.searchsorted(right, left[splits]), [len(left) - len(right)]]
    )
    return int(np.abs(rank_diffs[1:] - rank_diffs[:-1]).sum())
