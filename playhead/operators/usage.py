"""Usage metrics: watch time, concurrency and active devices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    grouping,
    hour,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from playhead.functions.clock import (
    calendar_date,
    minutes_interval,
    seconds_between,
    time_slot_index,
    time_slot_start,
    week_start,
)
from playhead.functions.columns import all_not_null
from playhead.functions.numbers import watched_hours
from playhead.operators.homes import with_home
from playhead.operators.runs import aggregate_session_runs
from playhead.operators.sessions import SessionRules, sessionize

# Polling interval. Each sample covers the time until the next poll.
POLL_MINUTES = 3


def hours_by_home(plays: DataFrame, homes: DataFrame | None = None) -> DataFrame:
    """Aggregate sessions, hours and devices per home ``network``, which is null for unmatched samples.

    Plays are sessionized per network, so devices with the same name in different homes are not merged.
    """
    sessions = sessionize(
        with_home(plays, homes), SessionRules(scope=("network",)), like=plays
    )
    return sessions.groupBy("network").agg(*_usage_aggs())


def user_weekly_usage(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, hours and devices per user and week, with the previous week's hours."""
    prev_week_window = (
        Window.partitionBy("user_name").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return (
        sessions.filter(all_not_null("user_name"))
        .groupBy("user_name", week_start("session_start").alias("week"))
        .agg(*_usage_aggs())
        .withColumn(
            "prev_week_hours",
            coalesce(F.max("total_hours").over(prev_week_window), lit(0.0)),
        )
    )


def usage_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, hours and devices by month, app and media type, with all subtotals."""
    grouping_flags = {
        "month": "all_months",
        "app": "all_apps",
        "media_type": "all_media_types",
    }
    # Pre-aggregate per device so the cube's 8x row expansion does not apply to individual sessions.
    per_device = (
        sessions.withColumn("month", trunc(calendar_date("session_start"), "month"))
        .groupBy(*grouping_flags, "device_name")
        .agg(
            count("*").alias("sessions"),
            F.sum("watch_time_seconds").alias("watch_time_seconds"),
        )
    )
    return per_device.cube(*grouping_flags).agg(
        *[(grouping(name) == 1).alias(flag) for name, flag in grouping_flags.items()],
        F.sum("sessions").alias("num_sessions"),
        watched_hours().alias("total_hours"),
        count_distinct("device_name").alias("num_devices"),
    )


def split_by_hour(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each interval into one row per clock hour it touches, with ``hour_start`` and ``seconds_in_hour``."""
    hour_index = explode(
        sequence(time_slot_index(start_col, 60), time_slot_index(end_col, 60))
    )
    hour_start = time_slot_start("_hour", 60)
    overlap_seconds = seconds_between(
        greatest(start_col, hour_start),
        least(end_col, hour_start + minutes_interval(60)),
    )
    return (
        intervals.withColumn("_hour", hour_index)
        .withColumns({"hour_start": hour_start, "seconds_in_hour": overlap_seconds})
        .drop("_hour")
    )


def hour_of_week_usage(sessions: DataFrame) -> DataFrame:
    """Sum hours by weekday (1 is Monday), hour and media type, prorating each session over its duration."""
    session_seconds = seconds_between("session_start", "session_end")
    share = coalesce(try_divide("seconds_in_hour", session_seconds), lit(1.0))
    return (
        split_by_hour(sessions, "session_start", "session_end")
        .withColumn("share", share)
        .filter(col("share") > 0)
        .groupBy(
            (weekday(calendar_date("hour_start")) + 1).alias("weekday"),
            hour("hour_start").alias("hour"),
            "media_type",
        )
        .agg(
            (F.sum(col("watch_time_seconds") * col("share")) / 3600).alias(
                "total_hours"
            )
        )
    )


def busy_periods(sessions: DataFrame, poll_minutes: int = POLL_MINUTES) -> DataFrame:
    """Merge each device's sessions into periods of continuous use, counting overlapping time once."""
    return (
        aggregate_session_runs(
            sessions.filter(all_not_null("device_name")), ["device_name"], poll_minutes
        )
        .groupBy("device_name", "run")
        .agg(
            F.min("session_start").alias("period_start"),
            (F.max("session_end") + minutes_interval(poll_minutes)).alias("period_end"),
            F.sum("num_sessions").alias("num_sessions"),
        )
        .withColumn("busy_seconds", seconds_between("period_start", "period_end"))
        .drop("run")
    )


def peak_concurrency(
    sessions: DataFrame, poll_minutes: int = POLL_MINUTES
) -> DataFrame:
    """Return each day's peak number of concurrent sessions and the time it was first reached.

    The running sum is computed in two stages: within each minute, then across the minutes of a day.
    """
    minute_window = Window.partitionBy("date", "minute").orderBy("at")
    per_minute = (
        _concurrency_deltas(sessions, poll_minutes)
        .withColumns({"date": calendar_date("at"), "minute": time_slot_index("at", 1)})
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("date", "minute")
        .agg(
            F.sum("change").alias("net"),
            F.max("rise").alias("top"),
            min_by("at", struct(-col("rise"), "at")).alias("at"),
        )
    )
    open_at_minute_start = F.sum("net").over(
        Window.partitionBy("date").orderBy("minute")
    ) - col("net")
    return (
        per_minute.withColumn("open", open_at_minute_start + col("top"))
        .groupBy("date")
        .agg(
            F.max("open").alias("peak_sessions"),
            min_by("at", struct(-col("open"), "at")).alias("peak_at"),
        )
        .filter(col("peak_sessions") > 0)
    )


def rolling_active_devices(sessions: DataFrame) -> DataFrame:
    """Compute exact daily counts of new devices and of devices active in the last 1, 7 and 28 days.

    Each active day is forward-filled until the device's next one, so a device has at most one row
    per date and no distinct count is needed.
    """
    window_days = (1, 7, 28)
    device_window = Window.partitionBy("device_name").orderBy("active_on")
    days_to_next = datediff(lead("active_on").over(device_window), "active_on")
    days_since_active = col("age")
    return (
        sessions.filter(all_not_null("device_name"))
        .select("device_name", calendar_date("session_start").alias("active_on"))
        .distinct()
        .withColumns(
            {
                "is_first": lag("active_on").over(device_window).isNull(),
                "reach": least(days_to_next, lit(max(window_days))),
            }
        )
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("active_on", days_since_active).alias("date"))
        .agg(
            *[
                count_if(days_since_active < days).alias(f"devices_{days}d")
                for days in window_days
            ],
            count_if(col("is_first") & (days_since_active == 0)).alias("new_devices"),
        )
        .filter(col("devices_1d") > 0)
    )


def _usage_aggs() -> list[Column]:
    return [
        count("*").alias("num_sessions"),
        watched_hours().alias("total_hours"),
        count_distinct("device_name").alias("num_devices"),
    ]


def _concurrency_deltas(sessions: DataFrame, poll_minutes: int) -> DataFrame:
    """Return the net ``change`` in open sessions per timestamp. Each day starts at zero; sessions reopen at midnight."""
    close_ts = col("session_end") + minutes_interval(poll_minutes)
    open_ts = greatest("session_start", col("day").cast("timestamp_ntz"))
    same_day_close_ts = when(calendar_date(close_ts) == col("day"), close_ts)
    return (
        sessions.withColumn(
            "day",
            explode(sequence(calendar_date("session_start"), calendar_date(close_ts))),
        )
        .select(
            stack(lit(2), open_ts, lit(1), same_day_close_ts, lit(-1)).alias(
                "at", "change"
            )
        )
        .filter(all_not_null("at"))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
    )
