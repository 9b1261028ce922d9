"""Music listening analytics: top artists, song transitions and device handoffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, equal_null, struct

from playhead.functions.clock import minutes_interval, seconds_between
from playhead.functions.columns import all_not_null
from playhead.functions.numbers import watched_minutes
from playhead.operators.graphs import page_rank
from playhead.operators.keyed import join_on, top_per_key
from playhead.operators.reports import filter_music_sessions
from playhead.operators.samples import filter_active_plays, log_sort_columns
from playhead.operators.timeline import with_window_measures, last_before
from playhead.runtime import materialize

SONG_KEY = ("artist", "title")


def filter_listens(plays: DataFrame) -> DataFrame:
    """Return active samples with a non-null user and artist."""
    return filter_active_plays(plays).filter(all_not_null("user_name", "artist"))


def top_artists_per_user(sessions: DataFrame, limit: int = 5) -> DataFrame:
    """Return each user's most played artists and their share of that user's plays."""
    totals = (
        filter_music_sessions(sessions)
        .filter(all_not_null("user_name"))
        .groupingSets([["user_name", "artist"], ["user_name"]], "user_name", "artist")
        .agg(count("*").alias("play_count"), watched_minutes().alias("total_minutes"))
    )
    # The per-user subtotal row (null artist) ranks first, so the top-N filter always keeps it.
    top_artists = top_per_key(
        totals, ["user_name"], [desc("play_count"), "artist"], limit + 1
    )
    share = col("play_count") / F.max("play_count").over(
        Window.partitionBy("user_name")
    )
    return (
        top_artists.withColumns({"share": share, "rank": col("rank") - 1})
        .filter(all_not_null("artist"))
        .select("user_name", "rank", "artist", "play_count", "total_minutes", "share")
    )


def song_transitions(sessions: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Compute the count and probability of transitions between consecutive songs on a device."""
    order_by = ["session_start", "session_end", *SONG_KEY]
    songs = filter_music_sessions(sessions).filter(all_not_null("device_name", "title"))
    with_previous = with_window_measures(
        materialize(songs.select("device_name", *order_by)),
        ["device_name"],
        order_by,
        {
            "previous": last_before(
                struct("session_end", struct(*SONG_KEY).alias("song"))
            )
        },
    )
    is_within_gap = col("session_start") - col(
        "previous.session_end"
    ) <= minutes_interval(gap_minutes)
    transition_counts = (
        with_previous.filter(
            is_within_gap & (col("previous.song") != struct(*SONG_KEY))
        )
        .select(
            "previous.song.*", *[col(name).alias(f"next_{name}") for name in SONG_KEY]
        )
        .groupBy(*SONG_KEY, "next_artist", "next_title")
        .agg(count("*").alias("num_transitions"))
    )
    outgoing_totals = transition_counts.groupBy(*SONG_KEY).agg(
        F.sum("num_transitions").alias("leaving")
    )
    probability = col("num_transitions") / col("leaving")
    return (
        join_on(transition_counts, outgoing_totals, SONG_KEY)
        .withColumn("probability", probability)
        .drop("leaving")
    )


def song_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each song's PageRank score, using transition probabilities as edge weights."""
    edges = transitions.select(
        struct(*SONG_KEY),
        struct(*[col(f"next_{name}").alias(name) for name in SONG_KEY]),
        "probability",
    )
    return page_rank(edges, damping).select("node.*", "score")


def device_handoffs(plays: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Return samples where a user switched devices within ``within_minutes`` of their previous sample."""
    track = struct("title", "artist", "album")
    samples = with_window_measures(
        filter_active_plays(plays).filter(all_not_null("user_name", "device_name")),
        ["user_name"],
        log_sort_columns(plays),
        {"previous": last_before(struct("ts", "device_name", track.alias("track")))},
    )
    device_changed = col("device_name") != col("previous.device_name")
    is_within_gap = col("ts") - col("previous.ts") <= minutes_interval(within_minutes)
    return samples.filter(device_changed & is_within_gap).select(
        "seq",
        "ts",
        "user_name",
        col("previous.device_name").alias("from_device"),
        col("device_name").alias("to_device"),
        seconds_between("previous.ts", "ts").alias("gap_seconds"),
        equal_null("previous.track", track).alias("same_track"),
    )
