"""Gaps-and-islands grouping of time spans into runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playhead.functions.clock import minutes_interval, time_slot_index
from playhead.functions.columns import is_true


def assign_run_ids(
    spans: DataFrame, keys: Sequence[str], order_by: str, max_gaps: Mapping[str, Column]
) -> DataFrame:
    """Assign 1-based run IDs within ``keys``, adding one column per entry in ``max_gaps``.

    A span (``session_start`` to ``session_end``) starts a new run if it begins more than the maximum
    gap after all earlier spans have ended. Callers pre-aggregate to one span per time slot, so the
    size of a window partition is bounded by the time range rather than by event volume.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idle_time = col("session_start") - F.max("session_end").over(preceding_window)
    run_ids = {
        name: count_if(~is_true(col("_idle") <= max_gap)).over(cumulative_window)
        for name, max_gap in max_gaps.items()
    }
    return spans.withColumn("_idle", idle_time).withColumns(run_ids).drop("_idle")


def aggregate_session_runs(
    sessions: DataFrame,
    keys: Sequence[str],
    gap_minutes: int,
    detail: Sequence[str] = (),
) -> DataFrame:
    """Compute partial session aggregates, each labelled with its ``run`` ID within ``keys``.

    Sessions that start in the same ``gap_minutes`` time slot always belong to the same run, so they
    are pre-aggregated before sorting. ``detail`` lists additional grouping columns for the aggregates.
    """
    spans = sessions.groupBy(
        *keys, time_slot_index("session_start", gap_minutes).alias("slot"), *detail
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        count("*").alias("num_sessions"),
        F.sum("watch_time_seconds").alias("watch_time_seconds"),
    )
    return assign_run_ids(
        spans, keys, "session_start", {"run": minutes_interval(gap_minutes)}
    )
