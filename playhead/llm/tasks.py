"""Helpers for running NumPy code in Spark tasks: Arrow UDFs, batch mapping, tree aggregation and cogrouping."""

import ctypes
import io
import math
import sys
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit
from pyspark.sql.types import StructType

from playhead.functions.columns import ColumnOrName, to_column
from playhead.llm.arrays import slice_by_size, run_start_mask
from playhead.runtime import get_shared_dir, get_shuffle_partitions
from playhead.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays computed for one block of text fit in the CPU cache.
BLOCK_BYTES = 2**18
SUMS_PER_TASK = 16

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 2**10
_shipped_targets = weakref.WeakSet()
_shipping_lock = threading.Lock()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    context = spark.sparkContext
    with _shipping_lock:
        if context in _shipped_targets:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        get_shared_dir(spark)
        folder = Folder(spark, context.getCheckpointDir())
        zip_name = f"playhead-{uuid.uuid4().hex}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        context.addPyFile(folder / zip_name)
        _shipped_targets.add(context)


def utf8(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(to_column(text).cast("binary"), lit(b""))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` that are bounded in both byte size and row count."""
    return slice_by_size(
        np.maximum(pc.binary_length(texts).to_numpy(), _ROW_OVERHEAD_BYTES), block_bytes
    )


def make_array_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``compute``, which is broadcast along with any model it is bound to."""
    prepare(spark)
    broadcast_fn = spark.sparkContext.broadcast(compute)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_worker_memory():
            for columns in batches:
                yield (
                    broadcast_fn.value(*columns)
                    if isinstance(columns, tuple)
                    else broadcast_fn.value(columns)
                )

    # Mark as nondeterministic so that a filter on the result is not pushed down, which would evaluate the UDF twice.
    return arrow_udf(apply, returns).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    returns: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create a UDF like :func:`make_array_udf`, passing ``compute`` blocks of non-null UTF-8 texts."""
    array_udf = make_array_udf(
        spark, partial(_apply_in_blocks, compute, block_bytes), returns
    )
    return lambda *texts: array_udf(*map(utf8, texts))


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``rows`` as a top-level column."""
    temp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow`` after making this package importable on the executors."""

    def apply(batches: Batches) -> Batches:
        with _release_worker_memory():
            yield from transform(batches)

    prepare(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def tree_sum(
    rows: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], tasks: int
) -> np.ndarray:
    """Sum ``term(batch)`` over non-empty ``rows``, first within ``tasks`` partitions, then by tree aggregation."""
    sums = map_batches(
        rows.repartition(tasks), partial(_sum_batches, term), "sum binary"
    )
    while tasks > SUMS_PER_TASK:
        tasks = math.ceil(tasks / SUMS_PER_TASK)
        sums = map_batches(
            sums.repartition(tasks),
            partial(_sum_batches, _sum_serialized_arrays),
            "sum binary",
        )
    return _sum_serialized_arrays(sums.toArrow())


def cogroup_cells(
    rows: DataFrame,
    cell: Sequence[str],
    meet: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
    combine: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Group ``rows`` by the integer key columns ``cell`` and call ``meet(build_batch, probe_batches)`` per group.

    Every row is flagged as ``resident`` (build side), ``visitor`` (probe side), or both. Only the build
    side is held in memory, so the caller must bound its size; the probe side is streamed and can be any size.
    ``combine`` optionally pre-aggregates the results of several cells within a task.
    """
    spark = rows.sparkSession
    # An explicit partition count stops AQE from coalescing these compute-heavy tasks, whose input is small.
    sorted_df = rows.repartition(
        get_shuffle_partitions(spark), *cell
    ).sortWithinPartitions(*cell, desc("resident"))
    return map_batches(
        sorted_df, partial(_cogroup_partition, cell, meet, combine), schema
    )


@contextmanager
def _release_worker_memory() -> Iterator[None]:
    """Return freed memory to the OS before and after a task, so a reused worker does not stay at peak usage."""

    def release() -> None:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    release()
    yield
    release()


def _apply_in_blocks(
    compute: Callable[..., pa.Array], block_bytes: int, *columns: pa.Array
) -> pa.Array:
    blocks = iter_text_blocks(columns[0], block_bytes)
    return pa.concat_arrays(
        [compute(*(texts[block] for texts in columns)) for block in blocks]
    )


def _sum_batches(
    term: Callable[[pa.RecordBatch], np.ndarray], batches: Batches
) -> Batches:
    total = sum(term(batch) for batch in batches if batch.num_rows)
    if isinstance(total, np.ndarray):
        np.save(buffer := io.BytesIO(), total)
        yield pa.record_batch({"sum": [buffer.getvalue()]})


def _sum_serialized_arrays(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.load(io.BytesIO(serialized.as_py())) for serialized in sums["sum"])


def _split_batches_by_cell(
    cell: Sequence[str], batches: Batches
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name].to_numpy() for name in cell]
        starts = np.flatnonzero(np.any([run_start_mask(key) for key in keys], axis=0))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield [key[start] for key in keys], batch[start:end]


def _cogroup_partition(
    cell: Sequence[str], meet: Callable, combine: Callable | None, batches: Batches
) -> Batches:
    results = _apply_per_cell(cell, meet, batches)
    for first in results:
        buffer, buffered_bytes = [], 0
        for result in chain([first], results):
            buffer.append(result)
            buffered_bytes += result.nbytes + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                break
        yield (
            combine(pa.concat_batches(buffer)) if combine else pa.concat_batches(buffer)
        )


def _apply_per_cell(cell: Sequence[str], meet: Callable, batches: Batches) -> Batches:
    for _, keyed_batches in groupby(
        _split_batches_by_cell(cell, batches), itemgetter(0)
    ):
        cell_batches = map(itemgetter(1), keyed_batches)
        leading_batches = []
        for batch in cell_batches:
            leading_batches.append(batch)
            if batch["resident"].false_count:
                break
        buffered = pa.concat_batches(leading_batches)
        if buffered["resident"].true_count:
            probe_batches = filter(
                len, chain([buffered.filter(buffered["visitor"])], cell_batches)
            )
            yield from meet(buffered[: buffered["resident"].true_count], probe_batches)
