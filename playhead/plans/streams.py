"""Streaming jobs, replayed over the landed tables with a restart after every batch.

When rerun with the same ``work_dir``, each job processes the files that have landed since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from playhead.sources.warehouse import Warehouse
from playhead.streaming.activity import HourlyActivityStream, LatestPlayStream
from playhead.streaming.collection import IngestStream, PauseSuppressingStream
from playhead.streaming.health import AlertStream, InterruptionStream
from playhead.streaming.replay import replay
from playhead.streaming.sessions import SessionStream

_POLL_FEEDS = ("device_polls", "account_polls")


def stream_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream both feeds into the play log, writing each active poll exactly once.

    Repeated pauses are retained, so the result does not depend on arrival order.
    """
    return replay(
        IngestStream, Warehouse(spark, work_dir), data_dir, _POLL_FEEDS, "seq", batches
    )


def stream_suppress_pauses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream both feeds into the play log, dropping repeated pauses.

    When batches arrive in event-time order, the log matches the output of the batch collectors. Polls that those
    collectors have already ingested are not appended again.
    """
    warehouse = Warehouse(spark, work_dir)
    return replay(
        PauseSuppressingStream, warehouse, data_dir, _POLL_FEEDS, "ts", batches
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the log into closed sessions, matching ``rebuild_sessions`` without ``session_id``.

    A session is updated only if late samples for it arrive after it has been emitted.
    """
    return replay(
        SessionStream, Warehouse(spark, work_dir), data_dir, ["plays"], "ts", batches
    )


def stream_latest_play(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the log into a table of the latest row per device."""
    return replay(
        LatestPlayStream,
        Warehouse(spark, work_dir),
        data_dir,
        ["plays"],
        "seq",
        batches,
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the log into exact hourly counts of samples and devices per app.

    A late-arriving row updates the counts for its hour, with no limit on lateness.
    """
    warehouse = Warehouse(spark, work_dir)
    return replay(HourlyActivityStream, warehouse, data_dir, ["plays"], "seq", batches)


def stream_device_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream poll outcomes into the alert outbox.

    When batches arrive in event-time order, the alerts match ``device_alerts``.
    """
    warehouse = Warehouse(spark, work_dir)
    return replay(AlertStream, warehouse, data_dir, ["poll_outcomes"], "ts", batches)


def stream_interrupted_playback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream poll failures that likely interrupted playback.

    A failure qualifies if it occurs within ten minutes after the device was seen playing.
    """
    feeds = ("device_polls", "poll_outcomes")
    return replay(
        InterruptionStream, Warehouse(spark, work_dir), data_dir, feeds, "ts", batches
    )
