"""Iterative graph algorithms built on joins and aggregations, with periodic checkpointing."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from playhead.operators.keyed import join_on, scalar_aggregate
from playhead.runtime import (
    materialize_and_reset_stats,
    materialize,
    get_shuffle_partitions,
)

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 6


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` linked to another in the two-column ``edge_list``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest hash among itself and its neighbours, so the graph shrinks by a constant factor
    per level, even for path graphs. The label is one of the component's own nodes.
    """
    edges = _normalize_edges(edge_list.toDF("a", "b"))
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        symmetric_edges = edges.select(
            stack(lit(2), "a", "b", "b", "a").alias("node", "other")
        )
        hashed_endpoints = [
            struct(
                xxhash64(lit(len(levels)), endpoint).alias("draw"),
                col(endpoint).alias("node"),
            )
            for endpoint in symmetric_edges.columns
        ]
        representative = (
            F.min(least(*hashed_endpoints)).getField("node").alias("component")
        )
        node_mapping = materialize(symmetric_edges.groupBy("node").agg(representative))
        levels.append(node_mapping)
        for endpoint in ("a", "b"):
            edges = join_on(edges, node_mapping.toDF(endpoint, "merged"), [endpoint])
            edges = edges.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = _normalize_edges(edges)

    labels = levels.pop()
    for node_mapping in reversed(levels):
        labels = join_on(
            node_mapping, labels.toDF("component", "final"), ["component"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def page_rank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` to within a relative ``tolerance``.

    ``transitions`` has three columns: source, target and probability. Since dangling nodes and
    teleportation both distribute rank uniformly, scores are proportional to the solution of
    ``rank = 1 + inflow(rank)``. The largest change in one iteration bounds every node's relative
    error in that solution, which gives the convergence criterion.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(transitions.toDF("origin", "target", "probability"))
    nodes = transitions.select(
        explode(array("origin", "target")).alias("node")
    ).distinct()
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    edges = join_on(transitions, nodes.toDF("origin", "id"), ["origin"])
    edges = join_on(edges, nodes.toDF("target", "to"), ["target"])
    edges = materialize(
        edges.select("id", "to", (col("probability") * damping).alias("weight"))
    )

    inflows = nodes.select("id", lit(0.0).alias("inflow"))
    num_nodes = nodes.count()
    is_skewed = _has_skewed_node(edges)
    # Tighten the tolerance because normalization can double the relative error.
    threshold = tolerance / (2 + tolerance)
    while num_nodes:
        for _ in range(STEPS_PER_CHECKPOINT):
            prev_inflows = inflows
            inflows = _propagate_scores(edges, inflows, is_skewed)
        delta = (col("inflow") - col("previous")).alias("change")
        inflows = materialize_and_reset_stats(
            inflows.join(prev_inflows.toDF("id", "previous"), "id").select(
                "id", "inflow", delta
            )
        )
        max_delta, net_delta = inflows.agg(
            F.max(F.abs("change")), F.sum("change")
        ).first()
        logger.info(
            "ranks change by up to %.2g, where %.2g is allowed", max_delta, threshold
        )
        if max_delta <= threshold:
            break
        # Rescale so that total inflow and outflow balance, which removes the slowest-decaying error term.
        inflows = inflows.select(
            "id",
            (col("inflow") * (num_nodes / (num_nodes - net_delta))).alias("inflow"),
        )

    rank = 1 + zeroifnull("inflow")
    total_rank = num_nodes + scalar_aggregate(inflows, F.sum("inflow"))
    return nodes.join(inflows, "id", "left").select(
        "node", (rank / total_rank).alias("score")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_and_reset_stats(undirected_edges.filter("a <> b").distinct())


def _has_skewed_node(edges: DataFrame) -> bool:
    """Return whether any node's out-degree exceeds the average number of edges per shuffle partition."""
    (max_edge_share,) = (
        edges.groupBy("id").count().agg(F.max("count") / F.sum("count")).first()
    )
    return (
        max_edge_share is not None
        and max_edge_share * get_shuffle_partitions(edges.sparkSession) > 1
    )


def _propagate_scores(
    edges: DataFrame, inflows: DataFrame, is_skewed: bool
) -> DataFrame:
    """Run one PageRank iteration.

    The sort-merge join reuses the previous iteration's shuffle, but only ``join_on`` can split a skewed key.
    """
    if is_skewed:
        joined_df = join_on(edges, inflows, ["id"], "left")
    else:
        joined_df = edges.join(inflows.hint("merge"), "id", "left")
    return (
        joined_df.groupBy("to")
        .agg(expr("sum((1 + coalesce(inflow, 0)) * weight)"))
        .toDF("id", "inflow")
    )
