"""The artist collaboration graph, where two artists are adjacent if a current record credits both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    sort_array,
)

from cratebook.functions import records
from cratebook.operators import graph, network
from cratebook.operators.communities import find_communities
from cratebook.operators.joins import lookup
from cratebook.operators.network import Network
from cratebook.plans.catalog.records import read_store
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace


def _credited_artist_sets(workspace: Workspace) -> DataFrame:
    """Return each distinct set of credited artists as a group with its record `count`."""
    members = sort_array(records.distinct_artist_ids("artists.id")).alias("members")
    record_counts = read_store(workspace, ["artists"]).groupBy(members).count()
    return materialize(record_counts.withColumn("group", monotonically_increasing_id()))


def _with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    sizes = members.groupBy(group_col).agg(count("*").alias(size_col))
    return lookup(members, sizes, [group_col]).select(*members.columns, size_col)


def artist_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group artists into the connected components of the collaboration graph."""
    artist_sets = _credited_artist_sets(Workspace(spark, data_dir, out_dir))
    roots = graph.component_roots(network.spanning_edges(artist_sets))
    assignments = Network.of(artist_sets).degrees().join(roots, "node", "left")
    members = assignments.select(
        col("node").alias("artist_id"),
        col("degree").alias("partners"),
        coalesce("root", "node").alias("component_id"),
    )
    return _with_group_size(materialize(members), "component_id", "component_size")


def artist_rank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph. The ranks sum to 1."""
    artist_network = Network.of(
        _credited_artist_sets(Workspace(spark, data_dir, out_dir))
    )
    return graph.page_rank(artist_network, steps, damping).toDF(
        "artist_id", "centrality"
    )


def artist_distance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each artist's shortest-path distance and next hop to the highest-degree artist."""
    artist_sets = _credited_artist_sets(Workspace(spark, data_dir, out_dir))
    paths = graph.shortest_paths(
        network.explode_memberships(artist_sets),
        network.find_max_degree_node(artist_sets),
    )
    distances = network.distinct_nodes(artist_sets).join(paths, "node", "left")
    return distances.toDF("artist_id", "hops", "via_artist_id")


def artist_scenes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resolution: float = 1.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Detect scenes: communities of artists who share far more credits than expected by chance.

    Artists are linked to their credited sets of any size, weighted so that a duet counts more than
    two artists on a compilation. Scenes are merged until the modularity gain is below `tolerance`.
    A scene's id is its smallest artist id. An isolated artist forms a singleton scene.
    """
    artist_sets = _credited_artist_sets(Workspace(spark, data_dir, out_dir))
    edges = materialize(network.membership_edges(artist_sets, "count"))
    communities = find_communities(edges, resolution, tolerance)
    assignments = network.distinct_nodes(artist_sets).join(communities, "node", "left")
    members = materialize(
        assignments.withColumn("community", coalesce("community", "node"))
    )
    scenes = members.groupBy("community").agg(
        F.min("node").alias("scene_id"), count("*").alias("scene_size")
    )
    return lookup(members, scenes, ["community"]).select(
        col("node").alias("artist_id"), "scene_id", "scene_size"
    )
