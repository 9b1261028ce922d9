"""Approximate nearest neighbour search by Euclidean distance over balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid's posting list and, if it lies near a boundary, replicated
to the adjacent lists. A query probes the lists whose centroids are within a distance ratio of its nearest.
Neighbouring lists are packed into shards, and each query is shuffled once to every shard it probes.

Vectors that are null, all zero, or contain a null or non-finite component are excluded, as are rows
with a null id or a dimension other than the most common one.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    pmod,
    xxhash64,
)

from playhead.llm.arrays import (
    run_start_mask,
    flatten_lists,
    list_array,
    lists_to_matrix,
    lengths_to_offsets,
    parent_indices,
    positions_in_run,
)
from playhead.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    paired_distances,
    squared_distances,
)
from playhead.llm.examples import draw
from playhead.llm.tasks import Batches, make_array_udf, map_batches, cogroup_cells
from playhead.runtime import materialize_and_reset_stats

logger = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_CELLS_AT_ONCE, _QUERIES_AT_ONCE = 2**20, 2**11
# Approximate cap on vector components per shard, so high-dimensional shards hold fewer entries.
_SHARD_VALUES = 2**21
# Minimum number of nearest lists that a query probes, regardless of the distance ratio.
_MIN_LISTS = 2


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building and sharding a vector index.

    Centroids are fitted on at most ``max_sample`` vectors; every vector is then indexed.
    A vector is assigned to at most ``replicas`` lists, whose centroids are within ``closure`` times
    the distance to its nearest centroid. A shard holds about ``shard_size`` entries; longer
    lists are split across shards, and all parts are scanned.
    """

    list_size: int = 256
    max_lists: int = 16_384
    max_sample: int = 100_000
    replicas: int = 3
    closure: float = 1.1
    beam: int = 6
    shard_size: int = 16_384


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index of vectors.

    ``entries`` has ``vec_id``, ``embedding`` and the ids of its posting ``lists``.
    ``sizes`` holds the length of each posting list.
    """

    entries: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    sample: pa.Table
    settings: IndexSettings


class Shards(NamedTuple):
    """Shard layout: posting list ``i`` occupies ``spans[i]`` consecutive shards, starting at ``firsts[i]``."""

    firsts: np.ndarray
    spans: np.ndarray

    @classmethod
    def packing(cls, sizes: np.ndarray, capacity: int) -> "Shards":
        """Pack lists of the given sizes sequentially. No shard exceeds three times ``capacity``."""
        return cls(
            lengths_to_offsets(sizes)[:-1] // capacity,
            np.maximum(1, -(-sizes // capacity)),
        )

    def of_posting(self) -> Column:
        """Return the shard id expression for a row's ``list`` and ``vec_id``."""
        first_shard, n_shards = (
            get(from_json(lit(str(lookup.tolist())), "array<long>"), "list")
            for lookup in self
        )
        return first_shard + pmod(xxhash64("vec_id"), n_shards)

    def visits(self, queries: pa.RecordBatch, probe_mask: np.ndarray) -> pa.RecordBatch:
        """Return one row per query and ``shard``, with the ``lists`` in that shard selected by ``probe_mask``."""
        segment_list_ids = parent_indices(lengths_to_offsets(self.spans))
        query_idx, segment_idx = np.nonzero(probe_mask[:, segment_list_ids])
        shard_ids = (
            self.firsts[segment_list_ids] + positions_in_run(segment_list_ids)
        )[segment_idx]
        starts = np.flatnonzero(run_start_mask(query_idx) | run_start_mask(shard_ids))
        lists = list_array(
            segment_list_ids[segment_idx].astype(np.int32),
            np.append(starts, len(segment_idx)),
        )
        return (
            queries.take(query_idx[starts])
            .append_column("shard", pa.array(shard_ids[starts]))
            .append_column("lists", lists)
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def build_index(
    df: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Fit the centroids and materialize every valid vector with its posting list ids."""
    vectors = filter_valid_vectors(df)
    dim_counts = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dim, n_vectors = dim_counts.first() or (1, 1)
    vectors = vectors.filter(F.size("embedding") == dim)
    sample_key = draw("centroid", "vec_id")
    sample = (
        vectors.filter(sample_key < settings.max_sample / n_vectors)
        .orderBy(sample_key)
        .limit(settings.max_sample)
        .toArrow()
    )
    points = (
        np.unique(lists_to_matrix(sample["embedding"].combine_chunks()), axis=0)
        if len(sample)
        else np.zeros((1, 1))
    )
    graph = CentroidGraph(
        fit_balanced_centroids(
            points, min(settings.max_lists, math.ceil(n_vectors / settings.list_size))
        )
    )

    assign_lists_udf = make_array_udf(
        df.sparkSession, partial(_assign_posting_lists, graph, settings), "array<int>"
    )
    entries = materialize_and_reset_stats(
        vectors.withColumn("lists", assign_lists_udf("embedding"))
    )
    size_by_list = dict(
        entries.select(explode("lists").alias("list")).groupBy("list").count().collect()
    )
    sizes = np.array(
        [size_by_list.get(list_id, 0) for list_id in range(len(graph.centroids))]
    )
    return VectorIndex(entries, graph, sizes, sample, settings)


def tune_ratio(
    index: VectorIndex, k: int = 10, recall: float = 0.97, n_queries: int = 200
) -> float:
    """Return the smallest distance ratio that reaches the target ``recall`` of the true ``k`` nearest neighbours.

    Recall is measured on ``n_queries`` sampled vectors, with ground truth from a brute-force scan.
    """
    ground_truth = exact_neighbours(
        index, queries := index.sample.slice(0, n_queries), k
    )
    true_neighbours = (
        index.entries.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "vec_id", "lists")
        .distinct()
        .collect()
    )
    if not true_neighbours:
        return 1.0
    query_vectors = lists_to_matrix(queries["embedding"].combine_chunks())
    distances = np.sqrt(squared_distances(query_vectors, index.graph.centroids).clip(0))
    ratios = distances / np.maximum(
        distances.min(axis=1, keepdims=True), np.sqrt(np.finfo(float).tiny)
    )
    ratios_by_query = dict(zip(queries["vec_id"].to_pylist(), ratios, strict=True))
    required_ratios = [
        ratios_by_query[query_id][list_ids].min()
        for query_id, _, list_ids in true_neighbours
    ]
    ratio = float(np.quantile(required_ratios, recall, method="higher"))
    scanned_fraction = ((ratios <= ratio) @ index.sizes).mean() / index.sizes.sum()
    logger.info(
        "a ratio of %.4g reaches a recall of %.2f and scans %.1f%% of the lists",
        ratio,
        recall,
        100 * scanned_fraction,
    )
    return ratio


def search(
    index: VectorIndex, queries: DataFrame, ratio: float, k: int = 10
) -> DataFrame:
    """Return each valid query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance, and ties are broken by smaller id. A query never matches its own id,
    and gets fewer than ``k`` rows only if there are no more candidates. Repeated queries are deduplicated.
    """
    dim = index.graph.centroids.shape[1]
    shards = Shards.packing(
        index.sizes, min(index.settings.shard_size, math.ceil(_SHARD_VALUES / dim))
    )
    postings = index.entries.withColumn("list", explode("lists")).select(
        "vec_id",
        "embedding",
        shards.of_posting().alias("shard"),
        array("list").alias("lists"),
    )
    valid_queries = filter_valid_vectors(queries).filter(F.size("embedding") == dim)
    route_fn = partial(
        _route_queries, index.graph, shards, index.sizes > k, index.settings.beam, ratio
    )
    probes = map_batches(
        valid_queries,
        route_fn,
        f"{valid_queries.schema.toDDL()}, shard long, lists array<int>",
    )
    shard_rows = postings.withColumn("resident", lit(True)).union(
        probes.withColumn("resident", lit(False))
    )
    shard_rows = shard_rows.withColumn("visitor", ~col("resident"))
    return _rank_top_k(
        cogroup_cells(shard_rows, ["shard"], partial(_scan_shard, k), _HITS_SCHEMA), k
    )


def exact_neighbours(index: VectorIndex, queries: pa.Table, k: int = 10) -> DataFrame:
    """Compute the ground truth for :func:`search` on a small table of queries by brute-force scan."""
    # take() copies the rows; broadcasting a slice would serialize its entire parent table.
    broadcast_queries = index.entries.sparkSession.sparkContext.broadcast(
        queries.take(np.arange(len(queries)))
    )
    return _rank_top_k(
        map_batches(
            index.entries.drop("lists"),
            partial(_scan_brute_force, broadcast_queries, k),
            _HITS_SCHEMA,
        ),
        k,
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query.

    Duplicate hits from several lists share one dense rank, and Spark prunes by rank before the shuffle.
    """
    rank = (
        dense_rank()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return (
        hits.select("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _iter_slices(rows: pa.Array | pa.RecordBatch, size: int) -> Iterator:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _assign_posting_lists(
    graph: CentroidGraph, settings: IndexSettings, embeddings: pa.Array
) -> pa.Array:
    def assign_chunk(chunk: pa.Array) -> pa.Array:
        candidates = graph.search(lists_to_matrix(chunk), settings.beam)
        is_assigned = (candidates.ranks == 0) | (
            (candidates.ranks < settings.replicas)
            & (candidates.ratios <= settings.closure)
        )
        offsets = np.flatnonzero(
            np.append(run_start_mask(candidates.vectors[is_assigned]), True)
        )
        return list_array(candidates.centroids[is_assigned].astype(np.int32), offsets)

    return pa.concat_arrays(
        list(map(assign_chunk, _iter_slices(embeddings, graph.batch_size)))
    )


def _route_queries(
    graph: CentroidGraph,
    shards: Shards,
    ample: np.ndarray,
    beam: int,
    ratio: float,
    batches: Batches,
) -> Batches:
    """Route each query to the posting lists within the distance ratio.

    ``ample`` marks the lists large enough to fill a result. A query that selects none of them probes all lists.
    """
    for queries in (
        chunk for batch in batches for chunk in _iter_slices(batch, graph.batch_size)
    ):
        candidates = graph.search(lists_to_matrix(queries["embedding"]), beam, ratio)
        probe_mask = np.zeros((len(queries), len(ample)), bool)
        probe_mask[candidates.vectors, candidates.centroids] = (
            candidates.ranks < _MIN_LISTS
        ) | (candidates.ratios <= ratio)
        probe_mask[~(probe_mask & ample).any(axis=1)] = True
        yield shards.visits(queries, probe_mask)


def _group_rows_by_list(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    list_ids, offsets = flatten_lists(batch["lists"])
    order = np.argsort(list_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(list_ids[order]))
    return dict(
        zip(
            list_ids[order[starts]].tolist(),
            np.split(parent_indices(offsets)[order], starts[1:]),
            strict=True,
        )
    )


def _scan_shard(k: int, entries: pa.RecordBatch, queries: Batches) -> Batches:
    """Scan only the lists that each query probes, and yield its top ``k`` hits across the shard."""
    entries_by_list = {
        list_id: entries.take(rows)
        for list_id, rows in _group_rows_by_list(entries).items()
    }
    for chunk in (
        chunk for batch in queries for chunk in _iter_slices(batch, _QUERIES_AT_ONCE)
    ):
        query_rows_by_list, query_vectors = _group_rows_by_list(chunk), chunk.select(
            ["vec_id", "embedding"]
        )
        scans = (
            _scan_list(
                k,
                entries_by_list[list_id],
                [query_vectors.take(query_rows_by_list[list_id])],
            )
            for list_id in query_rows_by_list.keys() & entries_by_list
        )
        if hits := [hit_batch for scan in scans for hit_batch in scan]:
            yield _top_k_hits(k, pa.concat_batches(hits))


def _top_k_hits(k: int, hits: pa.RecordBatch) -> pa.RecordBatch:
    query_ids, vec_ids, scores = (
        hits[name].to_numpy() for name in ("query_id", "vec_id", "score")
    )
    order = np.lexsort([vec_ids, scores, query_ids])
    order = order[run_start_mask(query_ids[order]) | run_start_mask(vec_ids[order])]
    return hits.take(order[positions_in_run(query_ids[order]) < k])


def _scan_brute_force(queries: Broadcast, k: int, batches: Batches) -> Batches:
    for batch in batches:
        yield from _scan_list(k, batch, queries.value.to_batches())


def _scan_list(k: int, entries: pa.RecordBatch, queries: Batches) -> Batches:
    """Shortlist candidates with a matrix product, allowing for rounding error, then rerank by exact distance."""
    vec_ids, first_rows = np.unique(entries["vec_id"].to_numpy(), return_index=True)
    vectors = lists_to_matrix(entries["embedding"])[first_rows]
    chunk_size = max(1, _CELLS_AT_ONCE // len(vec_ids))
    max_sq_norm = (vectors**2).sum(axis=1).max()
    kth = min(k, len(vec_ids) - 1)
    for chunk in (
        chunk for batch in queries for chunk in _iter_slices(batch, chunk_size)
    ):
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = lists_to_matrix(chunk["embedding"])
        approx_sq_distances = squared_distances(query_vectors, vectors)
        thresholds = np.partition(approx_sq_distances, kth, axis=1)[:, kth] + 1e-12 * (
            max_sq_norm + (query_vectors**2).sum(axis=1)
        )
        query_idx, vec_idx = np.nonzero(
            ~(approx_sq_distances > thresholds[:, None])
            & (query_ids[:, None] != vec_ids)
        )
        exact_distances = paired_distances(query_vectors, query_idx, vectors, vec_idx)
        order = np.lexsort([exact_distances, query_idx])
        top_k = order[positions_in_run(query_idx[order]) < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": vec_ids[vec_idx[top_k]],
                "score": exact_distances[top_k],
            }
        )
