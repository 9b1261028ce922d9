"""Usage analytics jobs covering playback patterns, watch time and audience reach."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import sketches, usage
from playhead.operators.sessions import sessionize
from playhead.plans._inputs import (
    load_current_plays,
    load_current_sessions,
    load_repaired_history,
)
from playhead.sources.landed import read_landed
from playhead.sources.warehouse import Warehouse


def user_weekly_usage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute week-over-week usage per user.

    Reads the repaired history so that legacy rows are also attributed to their users.
    """
    return usage.user_weekly_usage(
        sessionize(load_repaired_history(spark, data_dir, work_dir))
    )


def hours_by_home(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate usage per home network, treating same-named devices in different homes as distinct.

    Account samples are mapped to a home by user or device. Unmatched samples are grouped under a null network.
    """
    return usage.hours_by_home(
        load_current_plays(spark, data_dir, work_dir),
        read_landed(spark, data_dir, "homes"),
    )


def usage_cube(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Precompute dashboard totals for every combination of month, app and media type.

    The ``all_*`` flags distinguish subtotal rows from groups with a null dimension value.
    """
    return usage.usage_cube(load_current_sessions(spark, data_dir, work_dir))


def hour_of_week_usage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate usage by hour of week and media type.

    A session's watch time is allocated across the clock hours it spans.
    """
    return usage.hour_of_week_usage(load_current_sessions(spark, data_dir, work_dir))


def device_busy_periods(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the wall-clock intervals during which each device was in use.

    Unlike summed watch time, this does not double-count overlapping sessions.
    """
    return usage.busy_periods(load_current_sessions(spark, data_dir, work_dir))


def peak_concurrent_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each day's peak number of concurrent sessions and when it occurred.

    A session stays open for one poll interval after its last sample.
    """
    return usage.peak_concurrency(load_current_sessions(spark, data_dir, work_dir))


def rolling_active_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count active devices over rolling 1-, 7- and 28-day windows, along with new devices."""
    return usage.rolling_active_devices(
        load_current_sessions(spark, data_dir, work_dir)
    )


def approx_audience(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct device and title counts for each app per day, per week and overall.

    Longer periods merge the small daily sketches in ``audience_sketches`` instead of rescanning the log.
    """
    daily_sketches = sketches.build_audience_sketches(
        read_landed(spark, data_dir, "plays")
    )
    return sketches.estimate_audience(
        Warehouse(spark, work_dir).save("audience_sketches", daily_sketches)
    )


def approx_watch_time_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of session watch time per app and media type."""
    return sketches.watch_time_quantiles(
        load_current_sessions(spark, data_dir, work_dir)
    )


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find frequent titles that account for at least ``share`` of all samples (0.1% by default).

    Counts are estimated with a sketch to avoid counting the long tail exactly.
    """
    return sketches.frequent_titles(read_landed(spark, data_dir, "plays"), share)
