"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from playhead.functions.clock import calendar_date, week_start
from playhead.functions.columns import all_not_null
from playhead.operators.samples import filter_active_plays
from playhead.runtime import get_shuffle_partitions

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
SKETCH_BITS = 15
_DISTINCT_COUNT_COLUMNS = {"devices": "device_name", "titles": "title"}


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct devices and titles per app and day."""
    # Values are hashed first because the sketch would skip empty strings.
    sketches = [
        hll_sketch_agg(
            when(all_not_null(source_column), xxhash64(source_column)), SKETCH_BITS
        ).alias(name)
        for name, source_column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        filter_active_plays(plays)
        .groupBy("app", calendar_date("ts").alias("date"))
        .agg(*sketches)
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and all-time estimates of distinct devices and titles per app."""
    period_starts = {
        "day": col("date"),
        "week": week_start("date"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("app", "period", "period_start")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(n)).alias(f"approx_{n}")
                for n in _DISTINCT_COUNT_COLUMNS
            ]
        )
    )


def watch_time_quantiles(sessions: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of watch time per app and media type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "watch_time_seconds", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return sessions.groupBy("app", "media_type").agg(
        count("*").alias("num_sessions"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def frequent_titles(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every title with at least ``min_share`` of the active samples, and none with under half that.

    The long tail is never shuffled: each task keeps a frequent-items sketch, whose count error is at most
    ``3.5 / sketch_size`` of all samples. The sketch is sized to keep that under a quarter of ``min_share``.
    """
    item_columns = ("series_name", "artist", "title")
    sketch_size = math.ceil(14 / min_share)
    titled_plays = (
        filter_active_plays(plays).filter(all_not_null("title")).select(*item_columns)
    )
    # Merge in two stages so that no single task has to read every partition's sketch.
    merge_bucket = spark_partition_id() % math.isqrt(
        get_shuffle_partitions(plays.sparkSession)
    )
    merged = (
        titled_plays.select(
            to_json(struct(*item_columns)).alias("item"), merge_bucket.alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(item, {sketch_size}) AS sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows. A global combine would fail on it.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        merged.select("total", inline(top_items))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(
            from_json("item", titled_plays.schema).alias("item"),
            col("count").alias("approx_samples"),
        )
        .select("item.*", "approx_samples")
    )
