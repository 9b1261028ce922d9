"""Skew-resistant helpers for joining, deduplicating and aggregating by key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from playhead.functions.columns import ColumnOrName, all_of
from playhead.runtime import materialize, get_shuffle_partitions

# Estimated per-row overhead in a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 32


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` entries and filling missing columns with null."""
    present_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )


def cluster_by_key(
    rows: DataFrame, keys: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Sort within partitions so that rows with the same key are adjacent.

    Shuffle data is compressed in small blocks, so placing similar rows together improves compression.
    """
    sorted_df = rows.sortWithinPartitions(xxhash64(*keys), *then_by)
    # The no-op explode stops Spark from eliminating the sort before a later join, sort or partitioned write.
    return sorted_df.withColumn("_once", explode(array(lit(0)))).drop("_once")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of ``left``.

    Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly
    from a shuffle, which is not the case after an aggregation on the join key. Null-safe keys always
    get their own shuffle, so skew handling still applies when joining to a per-key aggregate.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, right_key) for key, right_key in right_key_names.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def broadcast_if_small(
    rows: DataFrame, max_rows: int = 2_000_000, max_bytes: int = 2**26
) -> DataFrame:
    """Add a broadcast hint if the row count and estimated size are within the limits, else return ``rows`` as is."""
    column_sizes = [
        (
            lit(8)
            if isinstance(field.dataType, NumericType)
            else 8 + zeroifnull(octet_length(column.cast("string")))
        )
        for index, field in enumerate(rows.schema)
        for column in [rows[index]]
    ]
    row_count, total_bytes = rows.agg(
        count("*"), zeroifnull(F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES))))
    ).first()
    return (
        broadcast(rows) if row_count <= max_rows and total_bytes <= max_bytes else rows
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 500
) -> DataFrame:
    """Perform an inner join, salting the hot keys of ``left`` and replicating ``right`` for each salt.

    Use this for joins with a high fan-out, where AQE detects no skew in the input.
    """
    salt_count = ceil(count("*") / rows_per_salt).alias("_salts")
    hot_keys = broadcast_if_small(
        materialize(left.groupBy(*keys).agg(salt_count).filter("_salts > 1"))
    )
    num_buckets = coalesce("_salts", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on(rows, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_left = add_salt(left, pmod(xxhash64(*left.columns), num_buckets))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_buckets - 1)))
    # An explicit partition count stops AQE from coalescing the small input partitions.
    salted_left = salted_left.repartition(
        get_shuffle_partitions(left.sparkSession), *keys, "_salt"
    )
    return salted_left.join(replicated_right, [*keys, "_salt"]).drop("_salt")


def merge_duplicates(
    rows: DataFrame,
    dedup_keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate ``rows`` with ``merge_fn``, which must only combine rows with equal ``dedup_keys``.

    Duplicates are rare, so a preliminary job over the key hashes finds the candidates and only those are
    shuffled. If there are too many duplicate hashes to broadcast, ``merge_fn`` is applied to all rows.
    """
    key_hash = xxhash64(*dedup_keys)
    duplicate_hashes = materialize(
        rows.groupBy(key_hash.alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    if duplicate_hashes.isEmpty():
        return rows
    if (broadcast_hashes := broadcast_if_small(duplicate_hashes)) is duplicate_hashes:
        return merge_fn(rows).select(*rows.columns)
    unique_rows, candidates = (
        rows.join(broadcast_hashes, key_hash == col("_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(merge_fn(candidates))


def last_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, using map-side aggregation to reduce the shuffle."""
    last_row = max_by(struct(*rows.columns), struct(*order_by))
    return rows.groupBy(*keys).agg(last_row.alias("_last")).select("_last.*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``rank``. Spark prunes the rest on the map side."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``rows`` as a scalar subquery for use in another DataFrame."""
    return rows.agg(aggregate).scalar()
