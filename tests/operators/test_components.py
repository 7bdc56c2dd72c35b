"""Compare connected components with a union-find reference implementation."""

import random

from quotelake.operators.components import connected_components
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows


def union_find(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return [(node, find_root(node)) for node in parent]


def test_matches_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)),
        *[(600, 601), (601, 600), (700, 700)],
    ]
    edges_df = make_dataframe(
        spark, {"a": "int", "b": "int"}, ({"a": a, "b": b} for a, b in edges)
    )
    assert_same_rows(connected_components(edges_df), union_find(edges))
