"""Loaders for derived inputs shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators.repairs import repair_history
from playhead.operators.sessions import sessionize
from playhead.sources.landed import read_landed
from playhead.sources.play_log import GENERATION_TABLES, PlayLog, read_generations
from playhead.sources.session_table import SessionTable
from playhead.sources.warehouse import Warehouse


def load_current_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    """Load the landed play log or, given ``work_dir``, the warehouse log including collected and repaired rows."""
    if work_dir is None:
        return read_landed(spark, data_dir, "plays")
    return PlayLog.over(Warehouse(spark, work_dir), data_dir).samples()


def load_current_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    """Load sessions for :func:`load_current_plays` from the stored table if up to date, else compute them lazily."""
    if work_dir is None:
        return sessionize(read_landed(spark, data_dir, "plays"))
    return SessionTable(Warehouse(spark, work_dir), data_dir).current()


def load_repaired_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all generations of the play log and apply every repair, without writing the result."""
    if work_dir is None:
        history = read_generations(spark, data_dir)
    else:
        history = PlayLog.over(
            Warehouse(spark, work_dir), data_dir, tuple(GENERATION_TABLES)
        ).read()
    return repair_history(history, read_landed(spark, data_dir, "model_overrides"))
