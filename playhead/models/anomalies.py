"""Anomaly detection on daily device usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    median,
    percentile_approx,
    when,
    zeroifnull,
)

from playhead.functions.clock import calendar_date, day_part
from playhead.operators.usage import busy_periods, split_by_hour
from playhead.runtime import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826
# Lower bound on the spread, so that a low-variance device is not flagged for a few extra minutes.
MIN_SPREAD_HOURS = 0.5


def daily_device_usage(sessions: DataFrame) -> DataFrame:
    """Return wall-clock hours of use per device and day, in total and from 0:00 to 6:00."""
    hours = col("seconds_in_hour") / 3600
    return (
        split_by_hour(busy_periods(sessions), "period_start", "period_end")
        .filter(hours > 0)
        .groupBy("device_name", calendar_date("hour_start").alias("date"))
        .agg(
            F.sum(hours).alias("hours"),
            F.sum(when(day_part("hour_start") == 0, hours).otherwise(0)).alias(
                "night_hours"
            ),
        )
    )


def detect_anomalous_days(
    sessions: DataFrame, min_score: float = 3.5, min_days: int = 7
) -> DataFrame:
    """Return the days with anomalous usage, with the device's typical usage, a ``score`` and a ``reason``.

    The score is a robust z-score against the median of the device's active days, so outliers do not
    skew the baseline. A device with fewer than ``min_days`` active days falls back to the global
    median, and its ``baseline`` is ``all_devices`` instead of ``own``. Reasons are ``overnight``,
    ``heavy_use`` and ``light_use``.
    """
    daily_usage = materialize(daily_device_usage(sessions))
    device_window = Window.partitionBy("device_name")
    metrics = ("hours", "night_hours")
    has_enough_history = col("days_used") >= min_days
    global_medians = _compute_medians(
        daily_usage, {name: col(name) for name in metrics}
    )
    global_mads = _compute_medians(
        daily_usage, {name: F.abs(col(name) - global_medians[name]) for name in metrics}
    )

    def device_median(value: Column, fallback: float) -> Column:
        return when(has_enough_history, median(value).over(device_window)).otherwise(
            fallback
        )

    def robust_z_score(name: str) -> Column:
        deviation = col(name) - col(f"typical_{name}")
        return deviation / greatest(
            MAD_TO_SIGMA * device_median(F.abs(deviation), global_mads[name]),
            lit(MIN_SPREAD_HOURS),
        )

    total_score = col("hours_score")
    night_score = col("night_hours_score")
    reason = (
        when(night_score >= min_score, "overnight")
        .when(total_score >= min_score, "heavy_use")
        .when(total_score <= -min_score, "light_use")
    )
    baseline_cols = {
        f"typical_{name}": device_median(col(name), global_medians[name])
        for name in metrics
    }
    return (
        daily_usage.withColumn("days_used", count("*").over(device_window))
        .withColumns(baseline_cols)
        .withColumns({f"{name}_score": robust_z_score(name) for name in metrics})
        .filter(reason.isNotNull())
        .select(
            "device_name",
            "date",
            *metrics,
            *baseline_cols,
            "days_used",
            when(has_enough_history, "own").otherwise("all_devices").alias("baseline"),
            greatest(F.abs(total_score), night_score).alias("score"),
            reason.alias("reason"),
        )
    )


def _compute_medians(
    daily_usage: DataFrame, values: dict[str, Column]
) -> dict[str, float]:
    medians = [
        zeroifnull(percentile_approx(value, 0.5)).alias(name)
        for name, value in values.items()
    ]
    return daily_usage.agg(*medians).first().asDict()
