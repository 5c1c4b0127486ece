"""Brute-force reference implementations of the algorithms, used as test oracles."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

Graph = dict[Hashable, set]


def build_graph(groups: Iterable[Iterable[Hashable]]) -> Graph:
    """Build an adjacency map in which each group forms a clique."""
    graph = defaultdict(set)
    for group in map(set, groups):
        for node in group:
            graph[node] |= group - {node}
    return dict(graph)


def distances(graph: Graph, start: Hashable) -> dict:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def components(graph: Graph) -> list[set]:
    result, unvisited = [], set(graph)
    while unvisited:
        result.append(set(distances(graph, unvisited.pop())))
        unvisited -= result[-1]
    return result


def page_rank(graph: Graph, steps: int = 20, damping: float = 0.85) -> dict:
    ranks = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(steps):
        dangling_mass = sum(ranks[node] for node in graph if not graph[node])
        ranks = {
            node: (1 - damping + damping * dangling_mass) / len(graph)
            + damping
            * sum(ranks[neighbour] / len(graph[neighbour]) for neighbour in graph[node])
            for node in graph
        }
    return ranks


def modularity(graph: Graph, community: dict) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(community[u] == community[v] for u in graph for v in graph[u])
    volumes = Counter(community[node] for node in graph for _ in graph[node])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_costs[j] + (left_char != right_char)
            costs.append(min(costs[-1] + 1, prev_costs[j + 1] + 1, substitution_cost))
    return costs[-1]


def subset_counts(baskets: Iterable[set]) -> Counter:
    return Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
