import random
from itertools import pairwise

import pytest

from scoremill.operators.graph import (
    MAX_BFS_DEPTH,
    component_roots,
    shortest_paths,
    shortest_paths_from,
)
from tests.rows import to_multiset

EDGES_SCHEMA = "source bigint, target bigint"
_RNG = random.Random(0)
GRAPHS = {
    "none": [],
    "loops_and_copies": [(1, 1), (1, 2), (1, 2), (2, 3), (3, 1), (4, 4)],
    "long_chain": list(
        pairwise([1, *_RNG.sample(range(2, 500), 2 * MAX_BFS_DEPTH + 3)])
    ),
    "hub": [(leaf, 500) for leaf in range(200)] + [(500, 501)],
    "tangle": [(_RNG.randrange(60), _RNG.randrange(60)) for _ in range(70)],
}


def _bfs_depths(edges, start):
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in edges if source in frontier
        } - depths.keys()
        depth += 1
    return depths


def _expected_paths(edges, starts):
    return [
        (start, end, depth)
        for start in starts
        for end, depth in _bfs_depths(edges, start).items()
        if depth
    ]


@pytest.mark.parametrize("shape", GRAPHS)
def test_all_pairs_shortest_paths(frame, shape):
    edges = GRAPHS[shape]
    assert to_multiset(shortest_paths(frame(EDGES_SCHEMA, *edges))) == to_multiset(
        _expected_paths(edges, dict(edges))
    )


@pytest.mark.parametrize("shape", ["none", "loops_and_copies", "long_chain"])
def test_shortest_paths_from_given_nodes(frame, shape):
    edges = GRAPHS[shape]
    assert to_multiset(
        shortest_paths_from(frame(EDGES_SCHEMA, *edges), [1, 999])
    ) == to_multiset(_expected_paths(edges, [1]))


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_component_root_is_minimum_node_id(frame, shape):
    edges = GRAPHS[shape]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = [
        (node, min(_bfs_depths(undirected_edges, node)))
        for node in dict(undirected_edges)
    ]
    assert to_multiset(component_roots(frame(EDGES_SCHEMA, *edges))) == to_multiset(
        (node, root) for node, root in roots if node != root
    )
