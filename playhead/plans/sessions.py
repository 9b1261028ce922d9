"""Jobs that build the session table and analyze sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import sessions
from playhead.operators.sessions import DEFAULT_RULES, SessionRules
from playhead.plans.collection import collection_run
from playhead.sources.landed import read_landed
from playhead.sources.live_sessions import LiveSessions
from playhead.sources.loads import LandedTable
from playhead.sources.session_table import SessionTable
from playhead.sources.warehouse import Warehouse


def rebuild_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize the full play log and overwrite ``viewing_sessions``.

    As a full rebuild, this is the source of truth after late-arriving rows or repairs.
    """
    return SessionTable(Warehouse(spark, work_dir), data_dir).rebuild(rules)


def polls_to_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the raw feeds, then rebuild the session table.

    The job is safe to restart at any point.
    """
    work_dir = Warehouse(spark, work_dir).work_dir
    collection_run(spark, data_dir, work_dir)
    return rebuild_sessions(spark, data_dir, work_dir)


def refresh_sessions_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally merge newly landed log rows into a stored session table, one load at a time.

    The result matches a full rebuild, but only the sessions and dates that the new rows can affect are recomputed.
    """
    warehouse = Warehouse(spark, work_dir)
    live_sessions = LiveSessions(warehouse)
    for load in LandedTable(warehouse, data_dir, "plays").loads(loads):
        live_sessions.apply(load)
    return live_sessions.read()


def tag_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each sample with its session boundary details.

    Each row includes the gap since the previous sample, the gap threshold applied and the assigned session ID.
    """
    return sessions.tag_sessions(read_landed(spark, data_dir, "plays")).select(
        "seq",
        "ts",
        "device_name",
        "title",
        "prev_ts",
        "gap_minutes",
        "threshold_minutes",
        "is_new_session",
        "session_id",
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = (5, 10, 15, 30, 60)
) -> DataFrame:
    """Compute the session count and total hours for each candidate default gap threshold.

    Run this before changing the default gap. The thresholds for video and live TV are held constant.
    """
    return sessions.sweep_session_gaps(read_landed(spark, data_dir, "plays"), gaps)


def pauses_and_seeks_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pauses, rewinds and forward skips per app and media type.

    A step is a pair of consecutive samples in a session. A skip is a step in which the playback position advances
    over 30 seconds more than the elapsed time.
    """
    return sessions.count_pauses_and_seeks(read_landed(spark, data_dir, "plays"))
