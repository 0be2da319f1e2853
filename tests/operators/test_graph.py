import random
from collections import defaultdict

import pytest

from coverstar.operators import graph
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture
def writes(monkeypatch):
    """Record the DataFrames that the graph operators materialize, as a proxy for their iteration count."""
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    return materialized_dfs


def test_trace_to_roots_matches_naive_traversal(spark, writes):
    ids = random.Random(0).sample(range(1000, 10**12), 300)
    parents = dict(zip(ids, [None, *ids]))
    parents |= {1: 1, 2: 1, 3: 4, 4: 5, 5: 3, 6: 5, 7: 999, 8: 7} | {
        leaf: ids[5] for leaf in range(100, 200)
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth, parents[node] is not None
            node = parents[node]
        return None, None, None

    roots_df = graph.trace_to_roots(
        make_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert_same_rows(roots_df, [(node, *find_root(node)) for node in parents])
    assert len(writes) <= 12


def test_connected_components_match_naive_set_union(spark, writes):
    rng = random.Random(0)
    path_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        (5000, 5000),
        (-1, 6000),
        (6000, -1),
    ]

    expected_by_node = {}
    for a, b in edges:
        merged = expected_by_node.get(a, frozenset([a])) | expected_by_node.get(
            b, frozenset([b])
        )
        expected_by_node |= dict.fromkeys(merged, merged)
    actual_components = defaultdict(list)
    for node, component in collect_sorted_rows(
        graph.connected_components(
            make_df(spark, edges, "node bigint, neighbour bigint")
        )
    ):
        actual_components[component].append(node)

    assert sorted(actual_components.values()) == sorted(
        sorted(nodes) for nodes in set(expected_by_node.values()) if len(nodes) > 1
    )
    assert len(writes) <= 15
