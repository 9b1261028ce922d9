"""Replay stored tables through a streaming job, for backfills or for testing on historical data."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from playhead.operators.keyed import union_by_name
from playhead.runtime import run_concurrently
from playhead.sources.folders import Folder
from playhead.sources.landed import stream_feed
from playhead.sources.loads import LandedTable
from playhead.sources.warehouse import Warehouse
from playhead.streaming.base import StreamJob


def replay(
    job_factory: Callable[[Warehouse], StreamJob],
    warehouse: Warehouse,
    data_dir: str,
    table_names: Sequence[str],
    split_col: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream landed tables through a job, unmodified, in batches covering consecutive ranges of ``split_col``.

    The query stops after each batch and a new one resumes from the checkpoint. An interrupted
    replay resumes where it left off, and later replays process only newly landed data.
    """
    spark = warehouse.spark
    root = Folder(spark, warehouse.path(f"replay/{job_factory(warehouse).name}"))

    def process_available() -> None:
        # A size limit would split a batch by file, delivering its rows out of order.
        streams = [
            stream_feed(spark, root / f"landed/{name}", name, max_batch_bytes=None)
            for name in table_names
        ]
        job_factory(warehouse).start(*streams).awaitTermination()

    def replay_staged_batches(staging_id: str) -> None:
        pending = {
            name: root.names_in(f"waiting/{staging_id}/{name}") for name in table_names
        }
        batch_ids = {
            int(entry.removeprefix("batch="))
            for entries in pending.values()
            for entry in entries
            if "=" in entry
        }
        for batch_id in sorted(batch_ids):
            for name in (
                name for name in table_names if f"batch={batch_id}" in pending[name]
            ):
                root.move(
                    f"waiting/{staging_id}/{name}/batch={batch_id}",
                    f"landed/{name}/{staging_id}-{batch_id}",
                )
            process_available()
        if not batch_ids:
            process_available()

    for name in table_names:
        root.make(f"landed/{name}")
    # A staging directory is named after the latest load number it contains for each table.
    staged_offsets = [0] * len(table_names)
    for staging_id in root.names_in("waiting")[-1:]:
        replay_staged_batches(staging_id)
        staged_offsets = list(map(int, staging_id.split("-")))
    loads = [LandedTable(warehouse, data_dir, name).load() for name in table_names]
    staging_id = "-".join(f"{load.number:08d}" for load in loads)
    if not root.has(f"waiting/{staging_id}"):
        _stage_batches(
            root,
            staging_id,
            {
                load.name: load.after(offset)
                for load, offset in zip(loads, staged_offsets)
            },
            split_col,
            num_batches,
        )
        replay_staged_batches(staging_id)
    return job_factory(warehouse).finish()


def _stage_batches(
    root: Folder,
    staging_id: str,
    tables: Mapping[str, DataFrame],
    split_col: str,
    num_batches: int,
) -> None:
    """Write each table's batches under ``waiting``.

    Timestamps are comparable across tables and share batch boundaries; ``seq`` is split per table.
    """
    split_values = union_by_name(df.select(split_col) for df in tables.values())
    shared_batch_id = (
        None
        if split_col == "seq"
        else _batch_number(split_values, split_col, num_batches)
    )
    temp_dir = f"draft-{uuid.uuid4().hex}"

    def write_batches(name: str, df: DataFrame) -> None:
        batch_id = (
            _batch_number(df, split_col, num_batches)
            if shared_batch_id is None
            else shared_batch_id
        )
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            root / f"{temp_dir}/{name}"
        )
        if not root.has(f"{temp_dir}/{name}/batch=0"):
            # Write an empty file so that the job creates its tables even when there are no rows.
            df.limit(0).write.parquet(root / f"{temp_dir}/{name}/batch=0")

    run_concurrently(
        split_values.sparkSession,
        *[partial(write_batches, *table) for table in tables.items()],
    )
    root.make("waiting")
    root.move(temp_dir, f"waiting/{staging_id}")


def _batch_number(df: DataFrame, split_col: str, num_batches: int) -> Column:
    quantiles = percentile_approx(
        split_col, [(i + 1) / num_batches for i in range(num_batches)], accuracy=100
    )
    bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    exceeds_bounds = [
        col(split_col) > lit(bound).cast(df.schema[split_col].dataType)
        for bound in bounds[:-1]
    ]
    return sum((condition.cast("int") for condition in exceeds_bounds), lit(0))
