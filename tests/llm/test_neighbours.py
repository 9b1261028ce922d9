import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from playhead.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from playhead.llm.neighbours import (
    IndexSettings,
    Shards,
    build_index,
    search,
    tune_ratio,
)
from playhead.llm.queries import nearest_neighbours, read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, query_ids, k=10):
    vectors = dict(rows)
    return [
        (query_id, rank, neighbour_id, distance)
        for query_id in query_ids
        for nearest in [
            sorted(
                (math.dist(vectors[query_id], v), vec_id)
                for vec_id, v in vectors.items()
                if vec_id != query_id
            )
        ]
        for rank, (distance, neighbour_id) in enumerate(nearest[:k], 1)
    ]


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = 3 * rng.normal(size=(30, 12))
    return (
        centres[rng.integers(30, size=count)] + rng.normal(size=(count, 12))
    ).astype("f4")


def test_bisection_balances_inverted_list_sizes():
    points = make_clustered_vectors(4000).astype(float)
    list_sizes = np.bincount(
        squared_distances(points, fit_balanced_centroids(points, 50)).argmin(axis=1)
    )
    assert len(list_sizes) == 50 and list_sizes.max() < 2.5 * list_sizes.mean()


def test_graph_search_finds_nearest_centroids():
    centroids = fit_balanced_centroids(make_clustered_vectors(6000).astype(float), 1500)
    vectors = make_clustered_vectors(6300)[6000:].astype(float)
    matches = CentroidGraph(centroids).search(vectors, beam=6, ratio=1.2)
    distances = squared_distances(vectors, centroids)
    expected_pairs = set(
        zip(*np.nonzero(distances <= 1.2**2 * distances.min(axis=1, keepdims=True)))
    )
    assert len(
        expected_pairs & set(zip(matches.vectors, matches.centroids))
    ) > 0.95 * len(expected_pairs)


def test_clustered_vectors_reach_target_recall_probing_few_lists(spark):
    rows = list(enumerate(make_clustered_vectors(3000).tolist()))
    vectors_df = table(spark, rows, EMBEDDING_SCHEMA)
    index = build_index(vectors_df, IndexSettings(list_size=40, max_sample=1000))
    ratio = tune_ratio(index)
    assert index.entries.count() == 3000 < index.sizes.sum() <= 3 * 3000
    assert (
        len(
            index.graph.search(
                make_clustered_vectors(3000)[:100].astype(float), 2, ratio
            ).centroids
        )
        < 100 * len(index.sizes) / 4
    )
    actual = collect_rows(search(index, vectors_df.filter("vec_id % 50 = 0"), ratio))
    assert (
        len(actual) == 600
        and recall(actual, brute_force_knn(rows, range(0, 3000, 50))) >= 0.9
    )
    small_shard_index = replace(index, settings=replace(index.settings, shard_size=70))
    assert sorted(
        collect_rows(
            search(small_shard_index, vectors_df.filter("vec_id % 50 = 0"), ratio)
        )
    ) == sorted(actual)


def test_query_is_routed_once_per_shard_and_shard_sizes_are_bounded():
    list_sizes = np.array([100] * 95 + [0, 5500] + [100] * 100)
    shards = Shards.packing(list_sizes, 1000)
    probe_mask = np.array([np.ones(len(list_sizes), bool), list_sizes == 5500])
    routes = shards.visits(pa.record_batch({"vec_id": [0, 1]}), probe_mask).to_pylist()
    all_list_routes, hot_list_routes = (
        [route for route in routes if route["vec_id"] == query_id]
        for query_id in (0, 1)
    )
    assert [route["shard"] for route in all_list_routes] == list(range(25))
    assert [(route["shard"], route["lists"]) for route in hot_list_routes] == [
        (shard, [96]) for shard in range(9, 15)
    ]
    shard_sizes = [
        (list_sizes / shards.spans)[route["lists"]].sum() for route in all_list_routes
    ]
    assert (
        sum(shard_sizes) == pytest.approx(list_sizes.sum()) and max(shard_sizes) < 3000
    )


def test_heavily_duplicated_vector_is_split_across_shards_and_ties_break_by_smallest_id(
    spark,
):
    rows = [
        (vec_id, [1.0] * 12 if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(make_clustered_vectors(900).tolist())
    ]
    vectors_df = table(spark, rows, EMBEDDING_SCHEMA)
    index = build_index(vectors_df, IndexSettings(list_size=30, shard_size=40))
    assert index.sizes.max() >= 300
    assert_same_rows(
        collect_rows(search(index, vectors_df.filter("vec_id IN (0, 300)"), 1.0)),
        brute_force_knn(rows, [0, 300]),
    )


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [2.0**100, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "lists", "list", "score", "rank"
    )
    index = build_index(vectors_df, IndexSettings(list_size=2))
    assert_same_rows(
        collect_rows(search(index, vectors_df, tune_ratio(index))),
        brute_force_knn(valid_rows, range(4)),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    index = build_index(vectors_df := table(spark, rows, EMBEDDING_SCHEMA))
    assert search(index, vectors_df, tune_ratio(index)).collect() == []


def test_query_reaches_target_recall(spark, sample_tables):
    rows = collect_rows(
        read_table(spark, sample_tables("0.1"), "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    actual = collect_rows(nearest_neighbours(spark, sample_tables("0.1")))
    vectors = dict(rows)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-12)
        for a, _, b, score in actual
    )
