"""Audience analytics jobs for viewing and listening behaviour."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import (
    listening,
    reports,
    series_overlap,
    taste_overlap,
    titles,
    viewing,
)
from playhead.operators.repairs import qualify_generic_devices
from playhead.plans._inputs import load_current_plays, load_current_sessions
from playhead.sources.landed import read_landed


def binge_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_episodes: int = 3,
) -> DataFrame:
    """Detect runs in which a device played several episodes of one series back to back.

    A gap of more than 30 minutes ends a run.
    """
    return viewing.find_binge_runs(
        load_current_sessions(spark, data_dir, work_dir), min_episodes
    )


def continue_watching(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each device's resume point in every series it has started.

    The resume point is the most recently watched episode, even if a later episode was watched before it.
    """
    return viewing.continue_watching(load_current_sessions(spark, data_dir, work_dir))


def episode_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute episode-to-episode audience retention for each series.

    Each row has the episode's device count, mean completion and number of devices that continued to the next.
    """
    return viewing.episode_retention(load_current_sessions(spark, data_dir, work_dir))


def related_series(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """For each series, return the other series with the highest audience overlap.

    Audiences are sets of devices, compared by exact Jaccard similarity.
    """
    return series_overlap.related_series(
        load_current_sessions(spark, data_dir, work_dir), limit
    )


def top_artists_per_user(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Return each user's top artists and their share of that user's listening."""
    return listening.top_artists_per_user(
        load_current_sessions(spark, data_dir, work_dir), limit
    )


def song_transitions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute song-to-song transitions from consecutive sessions on each device.

    A gap of more than 10 minutes breaks the sequence.
    """
    return listening.song_transitions(load_current_sessions(spark, data_dir, work_dir))


def song_rank(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    damping: float = 0.85,
) -> DataFrame:
    """Score songs by PageRank over the song transition graph.

    A song scores highly if it often follows high-scoring songs, regardless of how often it is started manually.
    """
    return listening.song_rank(song_transitions(spark, data_dir, work_dir), damping)


def device_handoffs(
    spark: SparkSession, data_dir: str, within_minutes: int = 10
) -> DataFrame:
    """Detect users switching devices while listening, such as from phone to speaker.

    ``same_track`` indicates whether the same track continued on the new device.
    """
    plays = qualify_generic_devices(read_landed(spark, data_dir, "plays"))
    return listening.device_handoffs(plays, within_minutes)


def similar_listeners(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.4
) -> DataFrame:
    """Find pairs of users whose artist sets have a Jaccard similarity of at least ``min_jaccard``.

    Users with fewer than five artists have too little data and are excluded. There are no false negatives.
    """
    return taste_overlap.find_similar_listeners(
        read_landed(spark, data_dir, "plays"), min_jaccard
    )


def resolve_title_variants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a lookup table that maps the spellings and editions of each song or series to a canonical name.

    Single-character typos match even in short names, provided the artist or episode and the duration agree.
    """
    return titles.resolve_title_variants(load_current_plays(spark, data_dir, work_dir))


def top_songs_across_editions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Rank songs like ``top_songs``, but merge all spellings and editions of each song."""
    variants = resolve_title_variants(spark, data_dir, work_dir)
    totals = reports.song_totals(load_current_sessions(spark, data_dir, work_dir))
    return reports.rank_song_totals(
        titles.with_canonical_songs(totals, variants), limit
    )
