"""Exact rate limiting per key.

An event is accepted if the last *accepted* event is at least one cooldown older. Each decision
depends on the previous one, so this cannot be expressed as a window function. However, at most one
event is accepted per cooldown period, and it is always the earliest eligible one. So only the first
events of each period are collected and scanned in order. If the scan needs an event that was not
collected, it stops, and the key resumes in another pass with its periods realigned to that point.

Events are processed in time blocks of a fixed number of periods, and only one timestamp per key is
carried between blocks. This bounds the data collected per key regardless of its event volume or
history length. Typical keys finish a block in one pass, and hot keys in a few.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from playhead.functions.clock import (
    min_timestamp,
    timestamp_ntz_literal,
    minutes_interval,
)
from playhead.operators.keyed import (
    broadcast_if_small,
    join_on,
    union_by_name,
    top_per_key,
)
from playhead.runtime import materialize_and_reset_stats, materialize

PERIODS_PER_BLOCK = 1000
# Up to this rank Spark applies a top-k limit before the shuffle, so no task receives all of a hot period.
MAX_LOOKAHEAD = 1000


def rate_limit(
    events: DataFrame,
    keys: Sequence[str],
    cooldown_minutes: int,
    last_accepted: DataFrame | None = None,
    lookahead: int = 500,
) -> DataFrame:
    """Return the ``seq`` of each accepted event, evaluating events per key in ``ts``, ``seq`` order.

    ``last_accepted`` holds, per key, the ``ts`` of the last event accepted in a previous run.
    ``lookahead`` is the initial number of events collected per period; it does not affect the result.
    """
    if cooldown_minutes <= 0:
        return events.select("seq")
    events = events.select(*keys, "ts", "seq")
    cooldown_end = (col("ts") + minutes_interval(cooldown_minutes)).alias(
        "allowed_from"
    )
    state_df = (
        None if last_accepted is None else last_accepted.select(*keys, cooldown_end)
    )
    accepted_dfs, pass_results = [], []
    for block in _split_into_time_blocks(
        events, timedelta(minutes=cooldown_minutes) * PERIODS_PER_BLOCK
    ):
        if pass_results:
            all_states = union_by_name(
                [
                    state_df,
                    *(result.select(*keys, "allowed_from") for result in pass_results),
                ]
            )
            state_df = materialize_and_reset_stats(
                all_states.groupBy(*keys).agg(
                    F.max("allowed_from").alias("allowed_from")
                )
            )
        if state_df is None:
            pending_df = block.withColumn("allowed_from", min_timestamp())
        else:
            pending_df = join_on(block, broadcast_if_small(state_df), keys, "left")
            pending_df = pending_df.withColumn(
                "allowed_from", coalesce("allowed_from", min_timestamp())
            )
        pass_results = list(
            _iter_rate_limit_passes(pending_df, keys, cooldown_minutes, lookahead)
        )
        accepted_dfs += [
            result.select(explode("passed").alias("seq")) for result in pass_results
        ]
    return union_by_name(accepted_dfs)


def _split_into_time_blocks(events: DataFrame, length: timedelta) -> list[DataFrame]:
    """Split events into consecutive time blocks. Multiple blocks are partitioned so that each is read once."""
    min_ts, max_ts = events.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is None or max_ts - min_ts < length:
        return [events]
    block_id = floor(
        (col("ts") - timestamp_ntz_literal(min_ts)).cast("bigint")
        / length.total_seconds()
    )
    partitioned_df = materialize_and_reset_stats(
        events.withColumn("block", block_id), partition_by="block"
    )
    (block_ids,) = partitioned_df.agg(collect_set("block")).first()
    return [
        partitioned_df.filter(col("block") == block_id).drop("block")
        for block_id in sorted(block_ids)
    ]


def _iter_rate_limit_passes(
    pending_df: DataFrame, keys: Sequence[str], cooldown_minutes: int, lookahead: int
) -> Iterator[DataFrame]:
    """Yield the result of each pass over one block. Each pass resumes the keys left unfinished by the last."""
    while True:
        result = materialize(
            _apply_cooldown(
                _first_events_per_period(pending_df, keys, cooldown_minutes, lookahead),
                keys,
                cooldown_minutes,
            )
        )
        yield result
        unfinished_keys = result.filter("stopped").select(*keys, "allowed_from")
        if unfinished_keys.isEmpty():
            return
        remaining_df = join_on(
            pending_df.drop("allowed_from"), broadcast_if_small(unfinished_keys), keys
        ).filter("ts >= allowed_from")
        # Deduplicate by key and timestamp, since only the event with the lowest seq can be accepted.
        pending_df = materialize_and_reset_stats(
            remaining_df.groupBy(*keys, "allowed_from", "ts").agg(
                F.min("seq").alias("seq")
            )
        )
        lookahead = min(4 * lookahead, MAX_LOOKAHEAD)


def _first_events_per_period(
    pending_df: DataFrame, keys: Sequence[str], cooldown_minutes: int, lookahead: int
) -> DataFrame:
    """Collect the first ``lookahead`` events per cooldown period from ``allowed_from``, flagging possible truncation."""
    origin = col("allowed_from")
    period_index = floor((col("ts") - origin).cast("bigint") / (60 * cooldown_minutes))
    period_end = origin + minutes_interval(cooldown_minutes) * (period_index + 1)
    eligible_df = pending_df.filter(col("ts") >= origin).withColumn(
        "period_end", period_end
    )
    return (
        top_per_key(eligible_df, [*keys, "period_end"], ["ts", "seq"], lookahead)
        .groupBy(*keys, "period_end")
        .agg(
            collect_list(struct("ts", "seq")).alias("events"),
            (count("*") == lookahead).alias("has_more"),
        )
    )


def _apply_cooldown(
    periods: DataFrame, keys: Sequence[str], cooldown_minutes: int
) -> DataFrame:
    """Scan each key's periods in order, returning the accepted events and whether and where the scan stopped early."""

    def update_state(state: Column, period: Column) -> Column:
        first_eligible = array_min(
            F.filter(
                period["events"], lambda event: event["ts"] >= state["allowed_from"]
            )
        )
        next_state = _cooldown_state(
            first_eligible["ts"] + minutes_interval(cooldown_minutes),
            array_append(state["passed"], first_eligible["seq"]),
        )
        needs_more_events = period["has_more"] & (
            state["allowed_from"] < period["period_end"]
        )
        return (
            when(state["stopped"], state)
            .when(first_eligible.isNotNull(), next_state)
            .when(needs_more_events, state.withField("stopped", lit(True)))
            .otherwise(state)
        )

    sorted_periods = sort_array(
        collect_list(struct("period_end", "has_more", "events"))
    )
    initial_state = _cooldown_state(min_timestamp(), array().cast("array<bigint>"))
    return (
        periods.groupBy(*keys)
        .agg(aggregate(sorted_periods, initial_state, update_state).alias("end"))
        .select(*keys, "end.*")
    )


def _cooldown_state(allowed_from: Column, accepted_seqs: Column) -> Column:
    return struct(
        allowed_from.alias("allowed_from"),
        accepted_seqs.alias("passed"),
        lit(False).alias("stopped"),
    )
