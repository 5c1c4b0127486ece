"""Test the artist graph jobs against brute-force reference implementations."""

from itertools import pairwise
from random import Random

import pytest

from cratebook.operators import communities
from cratebook.operators.network import Network, find_max_degree_node
from cratebook.plans.discovery.artists import (
    artist_components,
    artist_distance,
    artist_rank,
    artist_scenes,
)
from tests import brute_force
from tests.builders import Delivery, at, master, record
from tests.comparing import to_mapping, run_sql, to_sorted_tuples


def make_artist_records(line_ups: list) -> list[dict]:
    return [
        record(
            index, master(index), artists=[{"id": id_, "name": "X"} for id_ in line_up]
        )
        for index, line_up in enumerate(line_ups)
    ]


@pytest.fixture(
    scope="module", params=[(), (50, 50, 70, 70, 80)], ids=["bands", "compilations"]
)
def network(spark, tmp_path_factory, request):
    """Build a graph with a hub, overlapping cliques, shuffled paths, an isolated node and edge-case IDs."""
    rng = Random(5)
    line_ups = [[50, neighbor] for neighbor in range(100, 220)]
    line_ups += [
        rng.sample(range(200, 320), size)
        for size in (2, 2, 3, 3, 4, 30, *request.param)
    ]
    line_ups += pairwise([100, *rng.sample(range(400, 409), 9)])
    line_ups += pairwise(rng.sample(range(1000, 1200), 200))
    line_ups += [[7], [8, 8, 0, None, -3], [2**40, 8], [8, 2**40], []]
    outdated_record = record(
        9999, master(0), at(days=-9), artists=[{"id": 7}, {"id": 50}]
    )
    delivery = Delivery(spark, tmp_path_factory.mktemp("network"))
    delivery.add(catalog_records=[*make_artist_records(line_ups), outdated_record])
    return delivery, brute_force.build_graph(
        filter(None, line_up) for line_up in line_ups
    )


def test_connected_components_match_brute_force(network):
    delivery, graph = network
    assert to_sorted_tuples(delivery.run(artist_components)) == sorted(
        (artist, len(graph[artist]), min(component), len(component))
        for component in brute_force.components(graph)
        for artist in component
    )


def test_pagerank_matches_brute_force(network):
    delivery, graph = network
    ranks = to_mapping(delivery.run(artist_rank), "artist_id", "centrality")
    assert ranks == pytest.approx(brute_force.page_rank(graph), rel=1e-11)
    assert sum(ranks.values()) == pytest.approx(1)


def test_shortest_paths_match_brute_force(network):
    delivery, graph = network
    hops = brute_force.distances(
        graph, min(graph, key=lambda node: (-len(graph[node]), node))
    )

    def find_predecessor(artist: int) -> int | None:
        predecessors = [
            node for node in graph[artist] if hops.get(node) == hops.get(artist, 0) - 1
        ]
        return min(predecessors, default=None)

    expected = [
        (artist, hops.get(artist), find_predecessor(artist)) for artist in sorted(graph)
    ]
    assert to_sorted_tuples(delivery.run(artist_distance)) == expected


def test_computes_large_clique_degrees_without_materializing_edges(spark):
    line_ups = [range(20_000), range(10_000, 40_000), [0, 1], [0, 39_999]]
    groups = list(enumerate(map(list, line_ups)))
    artist_network = Network.of(
        spark.createDataFrame(groups, "group long, members array<long>")
    )
    assert (artist_network.edges.count(), artist_network.crowds.overlaps.count()) == (
        2,
        1,
    )
    assert to_mapping(
        artist_network.degrees().groupBy("degree").count(), "degree", "count"
    ) == {
        19_999: 9_999,
        20_000: 1,
        29_999: 19_999,
        30_000: 1,
        39_999: 10_000,
    }


def test_overlapping_cliques_materialize_only_duplicate_pairs(spark):
    rng = Random(3)
    line_ups = [sorted(rng.sample(range(4000), 300)) for _ in range(40)]
    graph = brute_force.build_graph(line_ups)
    groups = spark.createDataFrame(
        list(enumerate(line_ups)), "group long, members array<long>"
    )
    artist_network = Network.of(groups).stored()
    assert artist_network.crowds.overlaps.count() < sum(map(len, graph.values())) / 8
    sums = artist_network.neighbour_sums(
        artist_network.nodes.selectExpr("node", "node AS value")
    )
    assert to_mapping(sums, "node", "value") == {
        node: sum(graph[node]) for node in graph
    }
    hub = min(graph, key=lambda node: (-len(graph[node]), node))
    assert to_sorted_tuples(find_max_degree_node(groups)) == [(hub, len(graph[hub]))]


def test_detects_planted_communities_despite_bridge_edges(delivery):
    rng = Random(7)
    artists = rng.sample(range(1, 1000), 48)
    scenes = [artists[start : start + 8] for start in range(0, 48, 8)]
    line_ups = [rng.sample(scene, 3) for scene in scenes for _ in range(20)]
    bridges = [[left[0], right[1]] for left, right in pairwise(scenes)]
    singleton, compilation = [5000], range(6000, 6100)
    delivery.add(
        catalog_records=make_artist_records(
            [*line_ups, *bridges, singleton, compilation]
        )
    )
    scenes += [singleton, compilation]
    expected = [
        (artist, min(scene), len(scene)) for scene in scenes for artist in scene
    ]
    assert to_sorted_tuples(delivery.run(artist_scenes)) == sorted(expected)


def test_sample_catalog_communities_have_high_modularity(spark, large_dir):
    line_ups = {}
    for credit in run_sql(large_dir, "artist_credits"):
        line_ups.setdefault(credit["link"], []).append(credit["artist_id"])
    graph = brute_force.build_graph(line_ups.values())
    scene_by_artist = to_mapping(
        artist_scenes(spark, large_dir), "artist_id", "scene_id"
    )
    assert scene_by_artist.keys() == graph.keys()
    assert brute_force.modularity(graph, scene_by_artist) > 0.8


def test_community_reassignment_does_not_broadcast(spark, capsys):
    nodes = spark.range(4).selectExpr("id AS node", "1D AS strength", "id AS community")
    edges = spark.range(4).selectExpr(
        "id AS source", "id ^ 1 AS target", "1D AS weight"
    )
    reassigned = communities._apply_best_moves(nodes, edges, 0.25, downward=True)
    assert {row.node: row.community for row in reassigned.collect()} == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
    }
    reassigned.explain()
    assert "Broadcast" not in capsys.readouterr().out
