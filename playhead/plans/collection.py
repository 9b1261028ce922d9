"""Jobs that ingest the landed device and account feeds into the play log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import pauses, polls, samples
from playhead.operators.keyed import union_by_name
from playhead.runtime import materialize
from playhead.schemas import PLAY_COLUMNS, PLAYS_V1
from playhead.sources.collector import (
    FEED_SOURCES,
    collect_feeds,
    collect_first_generation,
    set_aside_malformed,
)
from playhead.sources.exports import write_freshness_marker
from playhead.sources.landed import read_landed
from playhead.sources.loads import LandedTable
from playhead.sources.play_log import PlayLog
from playhead.sources.warehouse import Warehouse


def parse_device_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device feed into the play log schema, one row per poll.

    Idle polls are kept and nothing is inferred, so use this to inspect what devices actually report.
    """
    return polls.parse_device_polls(read_landed(spark, data_dir, "device_polls"))


def parse_account_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the account feed into the play log schema, one row per response that contains an item.

    Device names are left as the service returned them. A time of zero is treated as unknown.
    """
    return polls.parse_account_polls(read_landed(spark, data_dir, "account_polls"))


def account_payload_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count usable, idle and malformed payloads per user and day.

    Malformed payloads are quarantined in ``malformed_polls``. An increase suggests a broken account or gateway.
    """
    warehouse = Warehouse(spark, work_dir)
    landed_polls = LandedTable(warehouse, data_dir, "account_polls")
    classified = materialize(polls.classify_payloads(landed_polls.rows))
    set_aside_malformed(
        warehouse.table("malformed_polls"), classified, landed_polls.load().mark
    )
    return polls.payload_audit(classified)


def latest_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest play log row for each named device.

    Rows are ordered by event time, not arrival order.
    """
    return samples.latest_play(read_landed(spark, data_dir, "plays"))


def attach_last_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new poll to the last logged play for its device.

    Account polls only match rows for the same user. Useful for debugging why a pause was kept or dropped.
    """
    history = read_landed(spark, data_dir, "plays")
    rules_by_feed = {
        "device_polls": pauses.DEVICE_RULE,
        "account_polls": pauses.ACCOUNT_RULE,
    }
    return union_by_name(
        polls.get_candidate_plays(
            polls.normalize_feeds(**{feed: read_landed(spark, data_dir, feed)})
        )
        .select("source", "seq", "ts", "device_name", "user_name")
        .transform(samples.attach_last_play, history, rule.keys)
        for feed, rule in rules_by_feed.items()
    )


def collect_device_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest plays from TV boxes and speakers, and return the play log.

    Idle polls and repeated pauses are dropped, and a missing media type is inferred from the device model.
    """
    return _collect_single_feed(Warehouse(spark, work_dir), data_dir, "device_polls")


def collect_account_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest plays from all music accounts, and return the play log.

    Phone and tablet names are suffixed with the user name, repeated pauses are dropped, and malformed payloads
    are quarantined in ``malformed_polls``.
    """
    return _collect_single_feed(Warehouse(spark, work_dir), data_dir, "account_polls")


def collect_single_device(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    device: str = "Living Room",
) -> DataFrame:
    """Ingest plays from a single device into a log with the first-generation schema.

    This supports deployments still on that schema, so it stores no device model and infers no media type.
    """
    warehouse = Warehouse(spark, work_dir)
    log_table = warehouse.table("single_device_log", partition_by="play_date")
    batch = replace(
        LandedTable(warehouse, data_dir, "device_polls").load(),
        name=f"device_polls of {device}",
    )
    collect_first_generation(log_table, batch, device)
    return log_table.read().select(*PLAYS_V1.names)


def collection_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run both collectors against the stored play log, and return the full log.

    No row is added for a device that is still paused as in its last stored row. The run writes
    ``heartbeat/latest.json`` so monitoring can confirm that it finished.
    """
    warehouse = Warehouse(spark, work_dir)
    play_log = PlayLog.over(warehouse, data_dir)
    collect_feeds(
        warehouse,
        play_log,
        *[LandedTable(warehouse, data_dir, feed).load() for feed in FEED_SOURCES],
    )
    write_freshness_marker(spark, warehouse.path("heartbeat"))
    return play_log.read().drop("generation")


def _collect_single_feed(warehouse: Warehouse, data_dir: str, feed: str) -> DataFrame:
    play_log = PlayLog(warehouse)
    collect_feeds(warehouse, play_log, LandedTable(warehouse, data_dir, feed).load())
    return play_log.read().select(*PLAY_COLUMNS)
