"""Graph algorithms implemented as iterative joins and aggregations.

Nodes are 64-bit ids in a `node` column, and edges have `source` and `target` columns. Neighbours
are aggregated but never collected into one row, so high-degree nodes are safe. Each iteration is
materialized to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from cratebook.operators.joins import lookup
from cratebook.operators.network import Network
from cratebook.sources.scratch import materialize

# PageRank's lineage grows linearly, so it only needs to be truncated periodically.
_RANK_STEPS_PER_WRITE = 5


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Alternates the large-star and small-star operations of Kiveris et al. ("Connected Components in
    MapReduce and Beyond", 2014), which roughly halve a path per iteration and never add edges.
    """
    endpoints = greatest("source", "target").alias("high"), least(
        "source", "target"
    ).alias("low")
    current_edges = materialize(
        edges.filter(col("source") != col("target")).select(*endpoints).distinct()
    )
    while True:
        current_edges = materialize(_small_star(_large_star(current_edges)))
        if current_edges.filter("moved").isEmpty():
            return current_edges.select(
                col("high").alias("node"), col("low").alias("root")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lower", "low").alias("low"), isnotnull("lower").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_rewiring = col("low") != col("lowest")
    rewired = lookup(edges, min_neighbours, ["high"]).select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (needs_rewiring | col("moved")).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def page_rank(network: Network, steps: int, damping: float) -> DataFrame:
    """Compute each node's PageRank as `rank`, running exactly `steps` iterations."""
    network = network.stored()
    degrees = materialize(network.degrees())
    num_nodes, num_isolated = degrees.agg(
        count("*"), count_if(col("degree") == 0)
    ).first()
    connected = degrees.filter(col("degree") > 0)
    contribution = (col("rank") / col("degree")).alias("value")

    # Every node receives the base rank plus its neighbours' contributions. Isolated nodes have only
    # the base rank, so the mass they redistribute can be computed on the driver without an action.
    base_rank = 1 / max(num_nodes, 1)
    ranks = connected.withColumn("rank", lit(base_rank))
    for step in range(1, steps + 1):
        base_rank = (1 - damping + damping * num_isolated * base_rank) / max(
            num_nodes, 1
        )
        incoming = network.neighbour_sums(ranks.select("node", contribution))
        ranks = incoming.join(connected, "node").withColumn(
            "rank", base_rank + damping * col("value")
        )
        if step % _RANK_STEPS_PER_WRITE == 0:
            ranks = materialize(ranks)
    ranked = degrees.join(ranks, "node", "left")
    return ranked.select("node", coalesce("rank", lit(base_rank)).alias("rank"))


def shortest_paths(memberships: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each node reachable from `start_nodes`, with `hops` and smallest predecessor `via`.

    `memberships` has one row per `node` and `group`. The breadth-first search expands from nodes to
    groups and back, so it never generates node pairs. Neighbours are at most one level apart, so
    each frontier is checked against the previous two levels instead of all visited nodes.
    """
    frontier = materialize(
        start_nodes.select(
            "node", lit(0).alias("hops"), lit(None).cast("long").alias("via")
        )
    )
    levels = [frontier]
    while not frontier.isEmpty():
        visited = reduce(DataFrame.union, levels[-2:])
        frontier_groups = lookup(memberships, frontier, ["node"], "left_semi").groupBy(
            "group"
        )
        neighbours = lookup(
            memberships,
            frontier_groups.agg(F.min("node").alias("via")),
            ["group"],
            "inner",
        )
        unvisited = (
            neighbours.groupBy("node")
            .agg(F.min("via").alias("via"))
            .join(visited, "node", "left_anti")
        )
        frontier = materialize(
            unvisited.select("node", lit(len(levels)).alias("hops"), "via")
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)
