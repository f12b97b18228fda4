from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shelfmark.operators import sums
from shelfmark.operators.graphs import (
    connected_components,
    build_edges_by_key,
    page_rank,
)
from tests.support import make_df, rows, get_shuffles


def reference_components(edges):
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = component_by_node[node] | component_by_node[neighbor]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_page_rank(edges, iterations, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for node, target, weight in edges:
        transition_matrix[nodes.index(node), nodes.index(target)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = (1 - damping) / len(nodes) + damping * scores @ transition_matrix
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_of_chain_star_and_random_graphs(shuffling_spark):
    rng = Random(3)
    chain_edges = list(pairwise(range(300)))
    star_edges = [(-1, leaf) for leaf in range(1000, 3000)]
    random_edges = [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:5],
        (2**62, 2**62),
    ]
    components = defaultdict(set)
    for node, component_id in rows(
        connected_components(make_df(shuffling_spark, edges, "node long, other long"))
    ):
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == reference_components(edges)
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_build_edges_by_key_emits_one_edge_per_node_and_skips_null_keys(spark):
    nodes_df = make_df(
        spark,
        [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, None), (6, None)],
        "node long, key string",
    )
    assert sorted(rows(build_edges_by_key(nodes_df))) == [(2, 1), (3, 1)]


def test_page_rank_handles_hub_dangling_and_unreachable_nodes(split_spark):
    rng = Random(4)
    edges = [(0, target, 1 + target % 3) for target in range(1, 1500)]
    edges += [
        (rng.randrange(-20, 300), rng.randrange(300), rng.randrange(1, 9))
        for _ in range(900)
    ]
    scores = dict(
        rows(
            page_rank(
                make_df(split_spark, edges, "node long, target long, weight long"),
                7,
                0.85,
            )
        )
    )
    assert scores == pytest.approx(reference_page_rank(edges, 7), rel=1e-10)


def test_empty_graph_returns_no_rows(spark):
    edges_df = spark.range(0).selectExpr("id AS node", "id AS target", "id AS weight")
    assert page_rank(edges_df, 20, 0.85).isEmpty()
    assert connected_components(
        edges_df.select("node", "target").toDF("node", "other")
    ).isEmpty()


def test_sum_by_key_shuffles_by_block_and_is_correct_with_frequent_flushes(
    split_spark, monkeypatch
):
    monkeypatch.setattr(sums, "CHUNK_ROWS", 1)
    monkeypatch.setattr(sums, "HELD_KEYS", 1)
    keys = [-(2**63), 2**63 - 1, *range(-500, 500, 7)]
    df = make_df(
        split_spark,
        [(None, 1.0), (3, None), *((key, 0.25) for key in keys)],
        "node long, amount double",
    )
    totals_df = sums.sum_by_key(
        df.crossJoin(split_spark.range(200)).coalesce(2), "node", "amount", blocks=3
    )
    assert not any("node" in columns for _, columns in get_shuffles(totals_df))
    assert sorted(rows(totals_df)) == [(key, 50.0) for key in sorted(keys)]
