"""Compute failure streaks and derive alerts and outages from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from playhead.functions.clock import min_timestamp
from playhead.functions.columns import all_not_null
from playhead.functions.text import or_placeholder
from playhead.operators.cooldown import rate_limit
from playhead.operators.keyed import union_by_name
from playhead.operators.timeline import with_window_measures, count_before, max_before
from playhead.runtime import materialize


@dataclass(frozen=True)
class AlertRules:
    """Alert on ``threshold`` or more consecutive failures, at most once per device per cooldown period."""

    threshold: int = 3
    cooldown_minutes: int = 60


DEFAULT_ALERT_RULES = AlertRules()

DEVICE_ADVICE = "Its playback goes unlogged meanwhile. Check its power, its network and its pairing."
SCRIPT_ADVICE = "Its output is out of date until it has run again."


def filter_conclusive_outcomes(outcomes: DataFrame) -> DataFrame:
    """Drop outcomes with a null ``ok`` and deduplicate the rest."""
    return outcomes.filter(all_not_null("ok")).distinct()


def with_failure_streaks(
    outcomes: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Add the device's consecutive failure count to each outcome. Null device names form one group.

    ``consecutive_failures`` includes the current outcome and ``streak_before`` excludes it.
    ``streak_id`` is shared by the failures of one streak and the success that ends it. ``state``
    provides each device's initial ``failure_count``.
    """
    ok = col("ok")
    df = filter_conclusive_outcomes(outcomes).withColumn(
        "failures", (~ok).cast("bigint")
    )
    if state is not None:
        initial_counts = state.select(
            "device_name",
            min_timestamp().alias("ts"),
            lit(0).alias("seq"),
            col("failure_count").alias("failures"),
        )
        df = union_by_name([df, initial_counts])
    running_totals = with_window_measures(
        df,
        ["device_name"],
        ["ts", "seq"],
        {"total_before": count_before("failures")},
        {"total_at_success": max_before(when(ok, col("total_before")))},
        like=outcomes,
    )
    streak_id = coalesce("total_at_success", lit(0))
    streak_before = col("total_before") - streak_id
    return running_totals.filter(all_not_null("ok")).select(
        *outcomes.columns,
        when(ok, 0).otherwise(streak_before + 1).alias("consecutive_failures"),
        streak_before.alias("streak_before"),
        streak_id.alias("streak_id"),
    )


def build_incident_log(
    outcomes: DataFrame,
    state: DataFrame | None = None,
    rules: AlertRules = DEFAULT_ALERT_RULES,
) -> DataFrame:
    """Return every failure and recovery with its streak columns and an ``alerted`` flag.

    Alerts, alert state and outages are all derived from this log. ``state`` is the
    :func:`alert_state` output of a previous run.
    """
    streaks = with_failure_streaks(outcomes, state)
    incidents = materialize(streaks.filter(~col("ok") | (col("streak_before") > 0)))
    last_notified = (
        None
        if state is None
        else state.select("device_name", col("last_notified").alias("ts"))
    )
    alert_candidates = incidents.filter(
        ~col("ok") & (col("consecutive_failures") >= rules.threshold)
    )
    alerts = rate_limit(
        alert_candidates, ["device_name"], rules.cooldown_minutes, last_notified
    )
    return incidents.join(
        alerts.withColumn("alerted", lit(True)), "seq", "left"
    ).fillna(False, "alerted")


def device_alerts(incidents: DataFrame) -> DataFrame:
    """Select the alerted rows from :func:`build_incident_log` and format them for the outbox."""
    return incidents.filter("alerted").select(
        "seq",
        "device_name",
        "ts",
        "consecutive_failures",
        "error",
        _subject_line("Device Error: ", "device_name"),
    )


def alert_state(incidents: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Return the current failure count and last alert time per device, omitting devices with neither."""
    updates = incidents.select(
        "device_name",
        "ts",
        "seq",
        col("consecutive_failures").alias("failure_count"),
        when(col("alerted"), col("ts")).alias("last_notified"),
    )
    if state is not None:
        updates = union_by_name([updates, state.withColumn("ts", min_timestamp())])
    return (
        updates.groupBy("device_name")
        .agg(
            max_by("failure_count", struct("ts", "seq")).alias("failure_count"),
            F.max("last_notified").alias("last_notified"),
        )
        .filter((col("failure_count") > 0) | all_not_null("last_notified"))
    )


def device_outages(
    incidents: DataFrame, rules: AlertRules = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Return one row per streak that reached the alert threshold, with its recovery time and alert count."""
    is_failure = ~col("ok")
    return (
        incidents.groupBy("device_name", "streak_id")
        .agg(
            F.min(struct("ts", "seq")).alias("first"),
            F.max(when(is_failure, struct("ts", "seq", "error"))).alias("last"),
            F.max(when(~is_failure, col("ts"))).alias("recovered_at"),
            count_if(is_failure).alias("num_failures"),
            count_if("alerted").alias("num_alerts"),
        )
        .filter(col("num_failures") >= rules.threshold)
        .select(
            col("first.seq").alias("first_seq"),
            "device_name",
            col("first.ts").alias("outage_start"),
            col("last.ts").alias("last_failure"),
            "recovered_at",
            "num_failures",
            "num_alerts",
            col("last.error").alias("last_error"),
        )
    )


def script_alerts(errors: DataFrame) -> DataFrame:
    """Return one alert per distinct job failure. No threshold or cooldown applies."""
    return errors.distinct().select("*", _subject_line("Script Error: ", "script_name"))


def alert_messages(
    device_alerts_df: DataFrame, script_alerts_df: DataFrame
) -> DataFrame:
    """Format device and script alerts as messages with a subject and body for email or pager delivery."""
    time_text = concat(lit("At "), col("ts").cast("string"))
    error_text = concat(lit("Error: "), or_placeholder("error", "none given"))
    streak_text = concat(
        lit(" the device had failed "), "consecutive_failures", lit(" polls in a row.")
    )
    message_specs = (
        ("device", device_alerts_df, concat(time_text, streak_text), DEVICE_ADVICE),
        (
            "script",
            script_alerts_df,
            concat(time_text, lit(" the job stopped.")),
            SCRIPT_ADVICE,
        ),
    )
    return union_by_name(
        df.select(
            lit(source).alias("source"),
            "seq",
            "ts",
            "subject",
            concat_ws("\n", summary, error_text, lit(advice)).alias("body"),
        )
        for source, df, summary, advice in message_specs
    )


def _subject_line(prefix: str, name_col: str) -> Column:
    return concat(lit(prefix), coalesce(name_col, lit("None"))).alias("subject")
