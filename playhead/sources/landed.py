"""Batch and streaming readers for the landed input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from playhead.functions.clock import calendar_date, timestamp_ntz_literal
from playhead.schemas import LANDED_SCHEMAS
from playhead.sources.tables import Table

MAX_BATCH_BYTES = 2**34


def read_landed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return read_feed(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_feed(
    spark: SparkSession, path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files with the schema of ``table_name``, in any format that resolves columns by name."""
    return (
        spark.read.format(file_format)
        .schema(LANDED_SCHEMAS[table_name])
        .load(str(path))
    )


def stream_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream files with the schema of ``table_name`` as they land anywhere under ``path``.

    A backlog is processed oldest file first, in micro-batches of at most ``max_batch_bytes`` if set.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return spark.readStream.load(
        str(path),
        file_format,
        LANDED_SCHEMAS[table_name],
        recursiveFileLookup=True,
        **rate_limit_options,
    )


def drop_seen_rows(
    df: DataFrame, target_table: Table, dedup_keys: Sequence[str] = ("seq",)
) -> DataFrame:
    """Drop rows that already exist in ``target_table``, which may be partitioned by the date of ``ts``.

    Duplicates share the same ``seq`` and ``ts``, so the scan is pruned to the input's dates and ``seq``
    range. The anti join is skipped when all input rows are newer than the table.
    """
    if not target_table.exists:
        return df
    bounds_df = df.agg(
        F.min("seq"), F.max("seq"), F.min("ts"), collect_set(calendar_date("ts"))
    )
    min_seq, max_seq, min_ts, dates = bounds_df.first()
    if not dates:
        return df
    in_range = col("seq").between(min_seq, max_seq) & (
        col("ts") >= timestamp_ntz_literal(min_ts)
    )
    existing_df = target_table.read(
        dates if target_table.partition_by else None
    ).filter(in_range)
    if existing_df.isEmpty():
        return df
    return (
        df.distinct()
        .join(existing_df, list(dedup_keys), "left_anti")
        .select(*df.columns)
    )
