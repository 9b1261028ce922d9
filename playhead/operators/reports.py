"""Standard reports over the session table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    current_date,
    date_sub,
    desc,
    lit,
    when,
)

from playhead.functions.clock import calendar_date
from playhead.functions.columns import all_not_null
from playhead.functions.numbers import round_half_away, rounded_watch_time
from playhead.schemas import MEDIA_KEY


def display_title() -> Column:
    """Format the title as ``Series S1E2``, ``Artist - Title`` or ``Title``. Null if a required field is null."""
    episode_title = concat("series_name", lit(" S"), "season", lit("E"), "episode")
    song_title = concat("artist", lit(" - "), "title")
    return (
        when(all_not_null("series_name"), episode_title)
        .when(all_not_null("artist"), song_title)
        .otherwise(col("title"))
    )


def filter_music_sessions(sessions: DataFrame) -> DataFrame:
    """Return music sessions with a non-null artist."""
    return sessions.filter((col("media_type") == "Music") & all_not_null("artist"))


def recent_sessions(sessions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest sessions with a display title and the minutes watched."""
    tiebreakers = [asc_nulls_last(name) for name in (*MEDIA_KEY, "media_type")]
    return (
        sessions.orderBy(desc("session_start"), *tiebreakers)
        .limit(limit)
        .select(
            "session_start",
            "session_end",
            "device_name",
            display_title().alias("display_title"),
            "media_type",
            round_half_away(col("watch_time_seconds") / 60, 1).alias("watch_minutes"),
            "completion_pct",
            "num_entries",
        )
    )


def hours_by_device(sessions: DataFrame) -> DataFrame:
    """Aggregate hours and session counts per device, by descending hours. Null device names form one group."""
    return _aggregate_hours_by(sessions, "device_name")


def hours_by_media_type(sessions: DataFrame) -> DataFrame:
    """Aggregate hours and session counts per non-null media type, by descending hours."""
    return _aggregate_hours_by(
        sessions.filter(all_not_null("media_type")), "media_type"
    )


def top_series(sessions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most watched series by rounded hours, with distinct episode and session counts."""
    return (
        sessions.filter(all_not_null("series_name"))
        .groupBy("series_name")
        .agg(
            count_distinct("season", "episode").alias("num_episodes"),
            _total_hours(),
            count("*").alias("num_sessions"),
        )
        .orderBy(desc("total_hours"), "series_name")
        .limit(limit)
    )


def top_songs(sessions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the songs with the most sessions across all albums and devices."""
    return rank_song_totals(song_totals(sessions), limit)


def song_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate ``play_count`` and watch time per artist and title."""
    by_song = filter_music_sessions(sessions).groupBy("artist", "title")
    return by_song.agg(
        count("*").alias("play_count"),
        F.sum("watch_time_seconds").alias("watch_time_seconds"),
    )


def rank_song_totals(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most played songs in :func:`song_totals`, re-aggregating as a renamed song may have several rows."""
    return (
        totals.groupBy("artist", "title")
        .agg(
            F.sum("play_count").alias("play_count"),
            rounded_watch_time(60, 1).alias("total_minutes"),
        )
        .orderBy(desc("play_count"), "artist", asc_nulls_last("title"))
        .limit(limit)
    )


def daily_usage(
    sessions: DataFrame, days: int = 7, as_of: date | None = None
) -> DataFrame:
    """Aggregate sessions, hours and devices per start date, since ``days`` before ``as_of`` (default: today)."""
    reference_date = current_date() if as_of is None else lit(as_of)
    return (
        sessions.withColumn("date", calendar_date("session_start"))
        .filter(col("date") >= date_sub(reference_date, days))
        .groupBy("date")
        .agg(
            count("*").alias("num_sessions"),
            _total_hours(),
            count_distinct("device_name").alias("num_devices_used"),
        )
        .orderBy(desc("date"))
    )


def _total_hours() -> Column:
    return rounded_watch_time(3600, 2).alias("total_hours")


def _aggregate_hours_by(sessions: DataFrame, key: str) -> DataFrame:
    return (
        sessions.groupBy(key)
        .agg(_total_hours(), count("*").alias("num_sessions"))
        .orderBy(desc("total_hours"), asc_nulls_last(key))
    )
