"""Co-membership graph, in which two nodes are neighbours if they share a group.

Groups have a `group` id and `members`, a sorted array of distinct 64-bit ids. Enumerating a group's
pairs is quadratic in its size, so only small groups are expanded into edges. For a large group,
values are summed once and joined back to its members. This overcounts nodes that share several
large groups, so only those pairs are enumerated to subtract the excess. The results are identical
to enumerating every pair.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    sqrt,
    xxhash64,
)

from cratebook.operators.joins import lookup, salted_lookup, tiled_join
from cratebook.operators.sets import group_identical_sets
from cratebook.sources.scratch import materialize

MAX_SMALL_GROUP = 64
ENDPOINT_COLUMNS = ("source", "target")


def _is_large_group() -> Column:
    return array_size("members") > MAX_SMALL_GROUP


def _small_group_pairs(groups: DataFrame) -> DataFrame:
    return (
        groups.filter(~_is_large_group())
        .withColumn("source", explode("members"))
        .withColumn("target", explode("members"))
        .filter(col("source") != col("target"))
    )


def explode_memberships(groups: DataFrame) -> DataFrame:
    """Return one row per `node` and `group` that contains it."""
    return groups.select(explode("members").alias("node"), "group")


def distinct_nodes(groups: DataFrame) -> DataFrame:
    """Return each distinct `node` that belongs to a group."""
    return groups.select(explode("members").alias("node")).distinct()


def spanning_edges(groups: DataFrame) -> DataFrame:
    """Return edges from each group's first member to all its members, preserving connectivity."""
    return groups.select(get("members", 0), explode("members")).toDF(*ENDPOINT_COLUMNS)


def membership_edges(groups: DataFrame, weight_col: str) -> DataFrame:
    """Return edges in both directions between each member and a virtual node for its group.

    The edge weight is the group's `weight_col` times the square root of (group size - 1).
    """
    num_neighbours = array_size("members") - 1
    group_nodes = groups.filter(num_neighbours > 0).select(
        "members",
        xxhash64("members").alias("source"),
        (col(weight_col) * sqrt(num_neighbours)).alias("weight"),
    )
    edges = group_nodes.select("source", explode("members").alias("target"), "weight")
    return edges.union(edges.select("target", "source", "weight"))


def _group_equivalent_nodes(memberships: DataFrame) -> DataFrame:
    """Map each `node` to `crowd` (the smallest node with identical groups) and a `groups` count."""
    equivalent_nodes = group_identical_sets(memberships.toDF("set_id", "member"))
    return equivalent_nodes.select("set_id", "twin_id", "size").toDF(
        "node", "crowd", "groups"
    )


def find_max_degree_node(groups: DataFrame) -> DataFrame:
    """Return the `node` with the highest degree, if any, breaking ties by smallest id.

    Group sizes give an upper bound on each node's degree. Exact degrees are computed only for the
    node with the highest bound, and then for nodes whose bound shows they could outrank it.
    """
    memberships = explode_memberships(groups)
    sized_groups = groups.select((array_size("members") - 1).alias("others"), "members")
    upper_bounds = materialize(
        sized_groups.select("others", explode("members").alias("node"))
        .groupBy("node")
        .agg(F.sum("others").alias("bound"))
    )

    def select_max_degree(nodes: DataFrame) -> DataFrame:
        node_groups = lookup(memberships, nodes, ["node"], "left_semi")
        pairs = salted_lookup(
            memberships.toDF("other", "group"), node_groups, ["group"], "other", "inner"
        )
        degrees = pairs.groupBy("node").agg(
            (count_distinct("other") - 1).alias("degree")
        )
        return materialize(degrees.orderBy(desc("degree"), "node").limit(1))

    baseline = select_max_degree(upper_bounds.orderBy(desc("bound"), "node").limit(1))
    if not (baseline_row := baseline.first()):
        return baseline
    min_degree = baseline_row.degree + (col("node") > baseline_row.node).cast("int")
    candidates = lookup(
        memberships,
        upper_bounds.filter(col("bound") >= min_degree),
        ["node"],
        "left_semi",
    )
    return select_max_degree(
        _group_equivalent_nodes(candidates).filter(col("node") == col("crowd"))
    )


@dataclass(frozen=True)
class Crowds:
    """Equivalence classes (`crowd`) of nodes that belong to exactly the same large groups.

    `members` maps nodes to classes, and `held` maps classes to groups. `overlaps` lists the class
    pairs, including self-pairs, that share several groups, with `excess` as that count minus one.
    """

    members: DataFrame
    held: DataFrame
    overlaps: DataFrame

    @classmethod
    def of(cls, large_groups: DataFrame) -> "Crowds":
        """Build the equivalence classes. Overlaps are recomputed by a tiled join on each use."""
        memberships = explode_memberships(large_groups)
        members = materialize(_group_equivalent_nodes(memberships))
        representatives = members.filter(col("node") == col("crowd"))
        class_groups = materialize(
            lookup(memberships, representatives, ["node"], "inner").drop("node")
        )

        multi_group = class_groups.filter(col("groups") > 1).select("group", "crowd")
        with_counts = lookup(
            multi_group, multi_group.groupBy("group").count(), ["group"]
        )
        sides = [
            with_counts.withColumnRenamed("crowd", endpoint)
            for endpoint in ENDPOINT_COLUMNS
        ]
        class_pairs = tiled_join(
            *sides, ["group"], sizes=("count", "count"), salts=ENDPOINT_COLUMNS
        )
        overlaps = class_pairs.groupBy(*ENDPOINT_COLUMNS).agg(
            (count("*") - 1).alias("excess")
        )
        return cls(
            members.drop("groups"),
            class_groups.drop("groups"),
            overlaps.filter("excess > 0"),
        )

    def not_covering(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose endpoints share no large group."""
        class_cols = [f"{endpoint}_crowd" for endpoint in ENDPOINT_COLUMNS]
        for endpoint, class_col in zip(ENDPOINT_COLUMNS, class_cols, strict=True):
            edges = lookup(edges, self.members.toDF(endpoint, class_col), [endpoint])
        source_groups, target_groups = (
            self.held.withColumnRenamed("crowd", class_col) for class_col in class_cols
        )
        candidates = lookup(
            edges.select(*class_cols).dropna().distinct(),
            source_groups,
            class_cols[:1],
            "inner",
        )
        covered = lookup(
            candidates, target_groups, [class_cols[1], "group"], "left_semi"
        )
        return lookup(edges, covered, class_cols, "left_anti", salt="source").select(
            *ENDPOINT_COLUMNS
        )

    def pooled(self, values: DataFrame) -> DataFrame:
        """For each member, sum `value` over itself and all nodes sharing a large group with it."""
        value_sum = F.sum("value").alias("value")
        class_sums = self.members.join(values, "node").groupBy("crowd").agg(value_sum)
        group_sums = (
            lookup(self.held, class_sums, ["crowd"], "inner")
            .groupBy("group")
            .agg(value_sum)
        )
        incoming = lookup(self.held, group_sums, ["group"], "inner").select(
            "crowd", "value"
        )
        overcounted = lookup(
            self.overlaps, class_sums.toDF("source", "value"), ["source"], "inner"
        )
        corrections = overcounted.select("target", -col("excess") * col("value"))
        corrected_sums = incoming.union(corrections).groupBy("crowd").agg(value_sum)
        return lookup(self.members, corrected_sums, ["crowd"], "inner").select(
            "node", "value"
        )


@dataclass(frozen=True)
class Network:
    """A graph in which each neighbour relation is represented once, in `edges` or in `crowds`."""

    nodes: DataFrame
    edges: DataFrame
    crowds: Crowds | None = None

    @classmethod
    def of(cls, groups: DataFrame) -> "Network":
        """Build the network from `groups` without materializing any pairs."""
        edges = _small_group_pairs(groups).select(*ENDPOINT_COLUMNS).distinct()
        large_groups = groups.filter(_is_large_group())
        if large_groups.isEmpty():
            return cls(distinct_nodes(groups), edges)
        node_classes = Crowds.of(large_groups)
        return cls(
            distinct_nodes(groups), node_classes.not_covering(edges), node_classes
        )

    def stored(self) -> "Network":
        """Return the network with its edges and overlaps materialized for reuse."""
        node_classes = self.crowds and replace(
            self.crowds, overlaps=materialize(self.crowds.overlaps)
        )
        return replace(self, edges=materialize(self.edges), crowds=node_classes)

    def neighbour_sums(self, values: DataFrame) -> DataFrame:
        """Sum `value` over the neighbours of each `node` that has neighbours in `values`."""
        if self.crowds:
            values = materialize(values)
        messages = lookup(
            self.edges, values.toDF("source", "value"), ["source"], "inner"
        )
        incoming = messages.select(col("target").alias("node"), "value")
        if self.crowds:
            self_corrections = values.join(self.crowds.members, "node").select(
                "node", -col("value")
            )
            incoming = incoming.union(self.crowds.pooled(values)).union(
                self_corrections
            )
        return incoming.groupBy("node").agg(F.sum("value").alias("value"))

    def degrees(self) -> DataFrame:
        """Return each `node` with `degree`, its number of neighbours."""
        counts = self.neighbour_sums(self.nodes.withColumn("value", lit(1)))
        return self.nodes.join(counts.toDF("node", "degree"), "node", "left").fillna(
            0, "degree"
        )
