"""Series viewing metrics: binge runs, resume points and episode retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lead,
    struct,
    try_divide,
    when,
)

from playhead.functions.columns import all_not_null
from playhead.functions.numbers import watched_hours
from playhead.operators.runs import aggregate_session_runs

VIEWER_KEY = ("device_name", "series_name")
EPISODE_KEY = ("season", "episode")


def filter_episode_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null device name, series name, season and episode."""
    return sessions.filter(all_not_null(*VIEWER_KEY, *EPISODE_KEY))


def find_binge_runs(
    sessions: DataFrame, min_episodes: int = 3, gap_minutes: int = 30
) -> DataFrame:
    """Find runs of at least ``min_episodes`` episodes of one series watched back to back on one device."""
    return (
        aggregate_session_runs(
            filter_episode_sessions(sessions),
            VIEWER_KEY,
            gap_minutes,
            detail=EPISODE_KEY,
        )
        .groupBy(*VIEWER_KEY, "run")
        .agg(
            F.min("session_start").alias("run_start"),
            F.max("session_end").alias("run_end"),
            count_distinct(*EPISODE_KEY).alias("num_episodes"),
            F.sum("num_sessions").alias("num_sessions"),
            watched_hours().alias("total_hours"),
        )
        .filter(col("num_episodes") >= min_episodes)
        .drop("run")
    )


def continue_watching(sessions: DataFrame) -> DataFrame:
    """Return the resume point and number of distinct episodes watched per device and series."""
    progress = struct(
        col("session_end").alias("last_watched"),
        *EPISODE_KEY,
        "max_position_reached",
        "completion_pct"
    )
    return (
        filter_episode_sessions(sessions)
        .groupBy(*VIEWER_KEY)
        .agg(
            F.max(progress).alias("latest"),
            count_distinct(*EPISODE_KEY).alias("episodes_seen"),
        )
        .select(*VIEWER_KEY, "latest.*", "episodes_seen")
    )


def episode_retention(sessions: DataFrame) -> DataFrame:
    """Compute each episode's device count, mean completion and number of devices that continued to the next.

    If a device watched the series' next episode, that is also the next among the episodes it watched,
    so ``lead`` over a per-device window replaces a self-join.
    """
    episode = struct(*EPISODE_KEY)
    viewer_window = Window.partitionBy(*VIEWER_KEY).orderBy(*EPISODE_KEY)
    views = (
        filter_episode_sessions(sessions)
        .groupBy(*VIEWER_KEY, *EPISODE_KEY)
        .agg(
            F.min("session_start").alias("first_start"),
            F.max("session_start").alias("last_start"),
            F.max("completion_pct").alias("best_pct"),
        )
        .withColumns(
            {
                "saw_next": lead(episode).over(viewer_window),
                "went_on": lead("last_start").over(viewer_window) > col("first_start"),
            }
        )
    )
    transitions = views.groupBy("series_name", *EPISODE_KEY, "saw_next").agg(
        count("*").alias("devices"),
        F.sum("best_pct").alias("pct_total"),
        count("best_pct").alias("pct_count"),
        count_if("went_on").alias("went_on"),
    )
    episode_stats = transitions.groupBy("series_name", *EPISODE_KEY).agg(
        F.sum("devices").alias("num_devices"),
        try_divide(F.sum("pct_total"), F.sum("pct_count")).alias("avg_completion_pct"),
        F.min(when(all_not_null("saw_next"), struct("saw_next", "went_on"))).alias(
            "nearest"
        ),
    )
    next_episode = lead(episode).over(
        Window.partitionBy("series_name").orderBy(*EPISODE_KEY)
    )
    num_continued = when(
        col("nearest.saw_next") == next_episode, col("nearest.went_on")
    ).when(next_episode.isNotNull(), 0)
    return episode_stats.withColumn("num_continued", num_continued).drop("nearest")
