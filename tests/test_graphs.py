import random

import numpy as np
import pytest

from playhead.operators.graphs import connected_components, page_rank
from playhead.plans.audience import song_rank
from playhead.plans.sql import load_sql
from playhead.schemas import DOUBLE, LONG, make_struct
from tests.builders import make_df
from tests.comparison import connect_duckdb, collect_rows

TRANSITION_SCHEMA = make_struct(a=LONG, b=LONG, probability=DOUBLE)


def exact_pagerank(edges):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for src, dst, probability in edges:
        transition_matrix[node_index[src], node_index[dst]] = probability
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / num_nodes
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = list(range(50_000))
    star = list(range(-300, -10))
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], leaf) for leaf in star],
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    node_labels = collect_rows(
        connected_components(
            make_df(
                spark, [{"a": a, "b": b} for a, b in edges], TRANSITION_SCHEMA
            ).select("a", "b")
        )
    )
    component_ids = {label for _, label in node_labels}
    components = {
        frozenset(node for node, label in node_labels if label == component_id)
        for component_id in component_ids
    }
    assert components == {frozenset(chain), frozenset(star), frozenset({-1, -2})}
    assert len(node_labels) == len(chain) + len(star) + 2


def test_page_rank_handles_hub_spider_trap_and_dangling_node(spark):
    edges = [(leaf, 0, 1.0) for leaf in range(10, 60)] + [
        (0, 1, 0.5),
        (0, 3, 0.5),
        (1, 2, 1.0),
        (2, 1, 1.0),
    ]
    edges_df = make_df(
        spark,
        [dict(zip(TRANSITION_SCHEMA.names, edge, strict=True)) for edge in edges],
        TRANSITION_SCHEMA,
    )
    scores = dict(collect_rows(page_rank(edges_df)))
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_song_rank_matches_exact_pagerank(spark, sample_tables):
    data_dir = sample_tables("0.001")
    transitions = (
        connect_duckdb(data_dir).execute(load_sql("song_transitions")).fetchall()
    )
    expected = exact_pagerank([(row[:2], row[2:4], row[-1]) for row in transitions])
    actual = {
        (artist, title): score
        for artist, title, score in collect_rows(song_rank(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.001)
