"""Data quality and cleanup jobs for the play log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from playhead.operators import quality
from playhead.operators.samples import row_key_columns
from playhead.operators.sessions import compare_sessions, sessionize
from playhead.plans._inputs import load_current_plays
from playhead.schemas import PLAY_COLUMNS
from playhead.sources.landed import read_landed
from playhead.sources.play_log import PlayLog
from playhead.sources.tables import expect_row_count
from playhead.sources.warehouse import Warehouse


def validate_play_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the log into ``clean_plays`` and ``quarantined_plays``, and return one row per validation failure.

    Checks for inactive states, missing devices, invalid positions and durations, and duplicate inserts.
    """
    warehouse = Warehouse(spark, work_dir)
    plays = load_current_plays(spark, data_dir, work_dir)
    quarantined = warehouse.save("quarantined_plays", quality.find_invalid_plays(plays))
    check_row_count = partial(expect_row_count, plays.count() - quarantined.count())
    warehouse.table("clean_plays").replace(
        plays.join(quarantined, row_key_columns(plays), "left_anti"),
        check=check_row_count,
    )
    return quarantined.select(
        *row_key_columns(plays),
        explode("problems").alias("problem"),
        "ts",
        "device_name"
    )


def compact_play_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the log by removing rows that the collectors should have filtered out.

    Drops inactive samples, duplicate inserts and repeated pauses. The job is idempotent.
    """
    log = PlayLog.over(Warehouse(spark, work_dir), data_dir)
    return log.rewrite(
        quality.compact_plays(log.read()), same_row_count=False, gather=True
    ).select(*PLAY_COLUMNS)


def late_play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event-time lag of rows relative to those that arrived before them.

    Use the results to tune ``lateness_minutes`` for the session stream.
    """
    return quality.late_arrivals(read_landed(spark, data_dir, "plays"))


def cross_feed_duplicates(
    spark: SparkSession, data_dir: str, within_seconds: float = 180
) -> DataFrame:
    """Match account samples to their device feed duplicates within ``within_seconds``.

    Music streamed to a speaker is recorded by both collectors, so it appears in the log twice.
    """
    return quality.cross_feed_duplicates(
        read_landed(spark, data_dir, "plays"), within_seconds
    )


def double_logging_impact(
    spark: SparkSession, data_dir: str, within_seconds: float = 180
) -> DataFrame:
    """Compare sessions and hours per media type before and after cross-feed deduplication.

    Deduplication drops the speaker's copy of each sample.
    """
    plays = read_landed(spark, data_dir, "plays")
    deduplicated = quality.drop_cross_feed_duplicates(plays, within_seconds)
    return compare_sessions(sessionize(plays), sessionize(deduplicated, like=plays))
