"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Edges have source, target and weight columns, and are listed in both directions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from cratebook.operators.joins import lookup
from cratebook.sources.scratch import materialize

# A level stops once an iteration's modularity gain falls below this fraction of the first
# iteration's. At that point, merging whole communities at the next level gains more.
_GAIN_DECAY_THRESHOLD = 0.1


def _shuffle_join(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
    """Force a sort-merge join, as a broadcast would collect all nodes to the driver every step."""
    return lookup(df, lookup_df.hint("merge"), on)


def find_communities(
    edges: DataFrame, resolution: float, tolerance: float
) -> DataFrame:
    """Assign a `community` to each `node` that has at least one edge.

    Each level moves nodes between communities while modularity improves, then collapses the
    communities into the nodes of the next level. The algorithm stops when a level raises modularity
    by less than `tolerance`. A higher `resolution` gives smaller communities.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1.0
    assignments, gain = _move_nodes(edges, total_weight, resolution, tolerance)
    members = assignments
    while gain >= tolerance:
        edges = materialize(_collapse_communities(edges, assignments))
        assignments, gain = _move_nodes(edges, total_weight, resolution, tolerance)
        merged = _shuffle_join(
            members, assignments.toDF("community", "merged"), ["community"]
        )
        members = merged.select("node", col("merged").alias("community"))
    return members


def _move_nodes(
    edges: DataFrame, total_weight: float, resolution: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run one level of local moves and return the community assignments and modularity gain."""

    def compute_modularity(nodes: DataFrame) -> float:
        internal = when(col("source") == col("target"), col("weight")).otherwise(0.0)
        term = (
            F.sum(internal) / total_weight
            - resolution * (F.sum("weight") / total_weight) ** 2
        )
        collapsed = _collapse_communities(edges, nodes.select("node", "community"))
        terms = collapsed.groupBy("source").agg(term.alias("term"))
        return terms.agg(F.round(F.sum("term"), 9)).first()[0] or 0.0

    strengths = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes = materialize(strengths.withColumn("community", col("node")))
    non_loop_edges = edges.filter(col("source") != col("target"))
    initial_modularity = compute_modularity(nodes)
    gains = []
    while not gains or gains[-1] >= max(tolerance, _GAIN_DECAY_THRESHOLD * gains[0]):
        moved = nodes
        for downward in (True, False):
            moved = materialize(
                _apply_best_moves(
                    moved, non_loop_edges, resolution / total_weight, downward
                )
            )
        # Individually beneficial moves can reduce modularity when combined; if so, roll them back.
        gains.append(
            max(compute_modularity(moved) - initial_modularity - sum(gains), 0)
        )
        nodes = moved if gains[-1] else nodes
    return nodes.select("node", "community"), sum(gains)


def _apply_best_moves(
    nodes: DataFrame, edges: DataFrame, penalty: float, downward: bool
) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain.

    All nodes move simultaneously. Restricting moves to only lower or only higher community ids
    prevents two nodes from swapping communities.
    """
    target_nodes = nodes.select(
        col("node").alias("target"), col("community").alias("option")
    )
    candidates = (
        _shuffle_join(edges, target_nodes, ["target"])
        .select(col("source").alias("node"), "option", "weight")
        .union(nodes.select("node", "community", lit(0.0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy("community").agg(F.sum("strength")).toDF("option", "volume")
    candidates = _shuffle_join(candidates, volumes, ["option"])

    candidate = col("option")
    community = col("community")
    strength = col("strength")
    is_current = candidate == community
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0.0)
    # Round to nine decimals so that floating-point summation order can't affect tie-breaking.
    gain = F.round(col("weight") - penalty * strength * volume_without_node, 9)
    return (
        _shuffle_join(candidates, nodes, ["node"])
        .filter(candidate <= community if downward else candidate >= community)
        .groupBy("node", "strength")
        .agg(max_by("option", struct(gain, is_current, "option")).alias("community"))
    )


def _collapse_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = _shuffle_join(
            edges, assignments.toDF(endpoint, "community"), [endpoint]
        )
        edges = joined.withColumn(endpoint, col("community")).drop("community")
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
