"""Exact, skew-resistant window scans that split hot keys across tasks.

A plain window sorts all rows of a key in one task. Here a bounded sample first finds the hot keys,
those larger than an average shuffle partition, and range-partitions each at its own quantiles into
slices. Windows run per slice, and one summary row per slice carries state across slice boundaries.
The sample only determines the boundaries: any boundaries give the same result. When there are no
hot keys, the scan is a plain window.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playhead.functions.columns import ColumnOrName, to_column
from playhead.operators.keyed import cluster_by_key, union_by_name
from playhead.runtime import materialize, get_shuffle_partitions

logger = logging.getLogger(__name__)

# Regardless of data size, this allows one hot key and four slice boundaries per shuffle partition.
SAMPLES_PER_PARTITION = 64
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """An associative aggregate of ``value`` over the rows preceding or following the current row.

    ``fold`` computes it over an ordered window frame, ``summarize`` over a whole slice given each
    row's sort key, and ``combine`` merges the result from the row's own slice with that from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def last_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` in the preceding rows."""
    return WindowMeasure(
        to_column(value),
        fold=_last_non_null,
        summarize=lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        combine=coalesce,
    )


def first_after(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the first non-null ``value`` in the following rows."""
    return WindowMeasure(
        to_column(value),
        fold=_last_non_null,
        summarize=lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        combine=coalesce,
        ahead=True,
    )


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum ``value`` in the preceding rows."""
    return WindowMeasure(
        to_column(value), fold=F.max, summarize=lambda v, _: F.max(v), combine=greatest
    )


def count_before(amount: ColumnOrName) -> WindowMeasure:
    """Return a measure that sums an integer or boolean over the preceding rows, or 0 if there are none."""
    return WindowMeasure(
        to_column(amount).cast("bigint"),
        fold=F.sum,
        summarize=lambda v, _: F.sum(v),
        combine=lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *passes: Mapping[str, WindowMeasure],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Null keys form a group; the sort columns must not be null. A pass may use the columns of earlier
    passes; without a hot key all passes share one shuffle. Eagerly runs a sampling job, on
    ``like`` if given: a DataFrame with similar keys and sort values that is cheaper to compute.

    >>> with_window_measures(plays, ["device_name"], ["ts", "seq"], {"last_title": last_before("title")})
    """
    # Without keys all rows share one hash. Avoid a literal, which would turn joins on it into nested loop joins.
    window_columns = {"_key": xxhash64(*keys or [isnull(order_by[0])])}
    window_columns |= {
        f"_order{i}": to_column(column) for i, column in enumerate(order_by)
    }
    boundaries = _compute_slice_boundaries(
        (df if like is None else like)
        .withColumns(window_columns)
        .select(*window_columns)
    )
    boundary_counts = dict(boundaries.select("_key", size("_cuts")).collect())

    scanned = df.withColumns(window_columns)
    sort_columns = list(window_columns)[1:]
    if boundary_counts:
        logger.info(
            "cutting %d busy values of %s at %d points",
            len(boundary_counts),
            keys,
            sum(boundary_counts.values()),
        )
        scanned = _with_slice_id(
            scanned, sort_columns, boundaries, max(boundary_counts.values())
        )
        for pass_index, measures in enumerate(passes):
            # Each pass reads its input twice, so materialize it to keep every further pass from doubling the work.
            scanned = materialize(scanned) if pass_index else scanned
            scanned = _scan_sliced(
                scanned, keys, sort_columns, measures, busy_keys=sorted(boundary_counts)
            )
    else:
        scanned = cluster_by_key(scanned, ["_key"])
        for measures in passes:
            scanned = _scan_unsliced(scanned, keys, sort_columns, measures)
    return scanned.drop("_slice", *window_columns)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, the 1-based row number within ``keys``."""
    counted = with_window_measures(df, keys, order_by, {"place": count_before(lit(1))})
    return counted.withColumn("place", col("place") + 1)


def join_as_of(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    fact: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` to each event: the ``fact`` from its key's latest row at or before the event.

    Both sides need ``ts`` and ``seq``; ties between facts are broken by the highest ``seq``. Null keys
    match nothing. The two sides are unioned and forward-filled, so no row pairs are generated.
    """
    valid_facts = facts.dropna(subset=list(keys)).select(
        *keys, "ts", "seq", fact.alias(output_column)
    )
    unioned = union_by_name(
        [
            events.withColumn("_is_event", lit(True)),
            valid_facts.withColumn("_is_event", lit(False)),
        ]
    )
    matched = with_window_measures(
        unioned,
        keys,
        ["ts", "_is_event", "seq"],
        {output_column: last_before(output_column)},
    )
    return matched.filter("_is_event").drop("_is_event")


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys larger than an average shuffle partition of ``df``. Eagerly runs a sampling job."""
    key_hash = xxhash64(*keys)
    sample = _sample_sort_keys(
        df.select(key_hash.alias("_key"), monotonically_increasing_id().alias("_row"))
    )
    hot_keys = (
        sample.groupBy("_key").count().filter(col("count") >= SAMPLES_PER_PARTITION)
    )
    return key_hash.isin(sorted(value for value, _ in hot_keys.collect()))


def _sample_sort_keys(sort_keys: DataFrame) -> DataFrame:
    sample_size = SAMPLES_PER_PARTITION * get_shuffle_partitions(sort_keys.sparkSession)
    # Keep the row with the minimum hash in each of `sample_size` buckets: a uniform sample in a single pass.
    row_hash = xxhash64(*sort_keys.columns)
    return sort_keys.groupBy(pmod(row_hash, lit(sample_size))).agg(
        *[min_by(name, row_hash).alias(name) for name in sort_keys.columns]
    )


def _compute_slice_boundaries(sort_keys: DataFrame) -> DataFrame:
    """Return each hot ``_key`` with ``_cuts``, a sorted array of slice boundaries at evenly spaced quantiles."""
    key_column, *sort_columns = sort_keys.columns
    sample = _sample_sort_keys(sort_keys)
    boundaries = F.filter(
        "_sample", lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    return materialize(
        sample.groupBy(key_column)
        .agg(sort_array(collect_list(struct(*sort_columns))).alias("_sample"))
        .filter(size("_sample") >= SAMPLES_PER_PARTITION)
        .select(key_column, boundaries.alias("_cuts"))
    )


def _with_slice_id(
    df: DataFrame,
    sort_columns: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add ``_slice``, the number of the key's boundaries at or before each row, using an unrolled binary search."""
    sort_key = struct(*sort_columns)
    slice_index = col("_slice")
    # The boundaries come from a fixed-size sample, which bounds this broadcast.
    df = df.join(broadcast(boundaries), "_key", "left").withColumn("_slice", lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        step = 1 << power
        reached_boundary = get("_cuts", slice_index + (step - 1)) <= sort_key
        df = df.withColumn(
            "_slice", slice_index + when(reached_boundary, step).otherwise(0)
        )
    return df.drop("_cuts")


def _one_sided_window(
    partition_by: Sequence[str], order_by: Sequence[str], ahead: bool
) -> WindowSpec:
    """Return a window over the preceding or following rows, always as a growing frame so it runs in linear time."""
    direction = desc if ahead else asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    key_columns = ["_key", *keys]
    return df.withColumns(
        {
            name: m.combine(
                m.fold(m.value).over(
                    _one_sided_window(key_columns, sort_columns, m.ahead)
                ),
                lit(None),
            )
            for name, m in measures.items()
        }
    )


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    busy_keys: Sequence[int],
) -> DataFrame:
    key_columns = ["_key", *keys]
    slice_columns = ["_key", "_slice", *keys]
    slice_aggs = []
    carry_exprs = {}
    local_exprs = {}
    combined_exprs = {}
    for name, m in measures.items():
        carry_name = f"_far_{name}"
        local_name = f"_near_{name}"
        slice_aggs.append(m.summarize(m.value, struct(*sort_columns)).alias(carry_name))
        carry_exprs[carry_name] = m.fold(col(carry_name)).over(
            _one_sided_window(key_columns, ["_slice"], m.ahead)
        )
        local_exprs[local_name] = m.fold(m.value).over(
            _one_sided_window(slice_columns, sort_columns, m.ahead)
        )
        combined_exprs[name] = m.combine(col(local_name), col(carry_name))

    hot_rows = df.filter(col("_key").isin(busy_keys))
    slice_id = struct(*slice_columns)
    carry_by_slice = (
        hot_rows.groupBy(*slice_columns)
        .agg(*slice_aggs)
        .withColumns(carry_exprs)
        .select(slice_id.alias("_id"), *carry_exprs)
    )
    scanned = cluster_by_key(df, ["_key"]).withColumns(local_exprs)
    # One row per slice of a hot key, so the sample size bounds this broadcast.
    joined = scanned.join(broadcast(carry_by_slice), slice_id == col("_id"), "left")
    return joined.withColumns(combined_exprs).drop("_id", *carry_exprs, *local_exprs)
