"""Device availability and error reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from playhead.functions.clock import calendar_date, minutes_interval, seconds_between
from playhead.functions.text import message_pattern
from playhead.operators.alerts import filter_conclusive_outcomes
from playhead.operators.keyed import union_by_name
from playhead.operators.timeline import with_window_measures, join_as_of, max_before


def device_availability(outcomes: DataFrame) -> DataFrame:
    """Compute each device's daily success rate and longest gap between consecutive outcomes."""
    group_keys = ["device_name", "date"]
    dated_outcomes = outcomes.select(
        "seq", "ts", "device_name", "ok", calendar_date("ts").alias("date")
    )
    lagged_df = with_window_measures(
        filter_conclusive_outcomes(dated_outcomes),
        group_keys,
        ["ts", "seq"],
        {"prev_ts": max_before("ts")},
        like=dated_outcomes,
    )
    return lagged_df.groupBy(*group_keys).agg(
        count("*").alias("num_outcomes"),
        count_if(~col("ok")).alias("num_failures"),
        (count_if("ok") / count("*")).alias("success_rate"),
        F.max(seconds_between("prev_ts", "ts")).alias("longest_gap_seconds"),
    )


def error_signatures(outcomes: DataFrame, script_errors: DataFrame) -> DataFrame:
    """Aggregate device and job errors by message pattern."""
    error_sources = (
        ("device", outcomes.filter(~col("ok")), "device_name"),
        ("script", script_errors, "script_name"),
    )
    errors = union_by_name(
        df.select(
            lit(source).alias("source"),
            "seq",
            "ts",
            col(origin_col).alias("origin"),
            message_pattern("error").alias("signature"),
        )
        for source, df, origin_col in error_sources
    )
    return (
        errors.distinct()
        .groupBy("source", "signature")
        .agg(
            count("*").alias("num_errors"),
            count_distinct("origin").alias("num_origins"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def interrupted_playback(
    failures: DataFrame, playing_polls: DataFrame, within_minutes: int
) -> DataFrame:
    """Return failures at most ``within_minutes`` after the device's last playing poll, joined to that poll."""
    poll_struct = struct(
        col("seq").alias("poll_seq"), col("ts").alias("poll_ts"), "title"
    )
    failure_events = failures.select("seq", "ts", "device_name", "error")
    return (
        join_as_of(
            failure_events, playing_polls, ["device_name"], poll_struct, "sighting"
        )
        .select(*failure_events.columns, "sighting.*")
        .filter(col("ts") - col("poll_ts") <= minutes_interval(within_minutes))
    )
