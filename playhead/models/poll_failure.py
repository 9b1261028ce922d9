"""Predict whether a device's next poll will fail."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    zeroifnull,
)

from playhead.functions.clock import timestamp_ntz_literal
from playhead.functions.columns import all_not_null
from playhead.operators.alerts import with_failure_streaks
from playhead.operators.keyed import scalar_aggregate
from playhead.runtime import materialize

# Smoothing weight of the overall failure rate, as a pseudo-count of polls.
PRIOR_POLLS = 5


def predict_failures(
    outcomes: DataFrame, cutoff: date, max_streak: int = 6
) -> DataFrame:
    """Predict the failure probability of each poll on or after ``cutoff`` from its preceding failure streak.

    The model is a hazard table: the failure rate per streak length among polls before ``cutoff``,
    smoothed towards the overall rate where data is sparse. Streak lengths are capped at
    ``max_streak``, at which point the device is considered down.
    """
    named_outcomes = outcomes.filter(all_not_null("device_name")).select(
        "seq", "ts", "device_name", "ok"
    )
    polls = materialize(
        with_failure_streaks(named_outcomes).select(
            "seq",
            "ts",
            "device_name",
            (~col("ok")).alias("failed"),
            least("streak_before", lit(max_streak)).alias("streak"),
        )
    )
    is_train = col("ts") < timestamp_ntz_literal(cutoff)
    hazard_table = (
        polls.filter(is_train)
        .groupBy("streak")
        .agg(count("*").alias("polls"), count_if("failed").alias("failures"))
    )
    base_rate = coalesce(
        scalar_aggregate(hazard_table, F.sum("failures") / F.sum("polls")), lit(0.5)
    )
    smoothed_rate = (zeroifnull("failures") + PRIOR_POLLS * base_rate) / (
        zeroifnull("polls") + PRIOR_POLLS
    )
    # Safe to broadcast: the hazard table has at most max_streak + 1 rows.
    scored_df = polls.filter(~is_train).join(broadcast(hazard_table), "streak", "left")
    return scored_df.select(
        "seq", "ts", "device_name", "failed", smoothed_rate.alias("p_failure")
    )
