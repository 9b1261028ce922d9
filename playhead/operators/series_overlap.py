"""Exact top-k similar series by Jaccard similarity of their audiences.

An *ordinary* device watches a bounded number of series, so its co-occurrences are counted
directly. A *broad* device, such as a name that thousands of homes share, has watched much of the
catalogue and would produce a near cross join. Its series are never expanded into pairs. Instead:

- Ordinary devices give each series a threshold (``floor``): a lower bound on its k-th best score.
  Broad devices are looked up only for the pairs that they could raise to that threshold.
- Only a series with a small audience can reach its threshold through broad devices alone. For those,
  series are assigned to *device groups* (``circle``) by their exact set of broad devices. All series
  in a group have the same broad overlap, so only those with the smallest audiences are candidates.
- The long tail of a catalogue has *narrow* groups, with few devices. These avoid pairwise comparison:
  each is indexed by every subset of its devices, and each subset keeps its smallest-audience series.
- Only a *wide* group is compared with other groups, and only with those whose audience size could
  still beat the threshold, which by then includes the matches from the narrow groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playhead.functions.columns import ColumnOrName, all_not_null
from playhead.operators.keyed import join_on, salted_join, union_by_name, top_per_key
from playhead.runtime import materialize

_PAIR_COLUMNS = ("series", "related_series", "audience", "related_audience")
_AUDIENCE_SORT_COLUMNS = ("related_audience", "related_series")


def related_series(
    sessions: DataFrame, limit: int = 5, broad_above: int = 100, wide_above: int = 7
) -> DataFrame:
    """Return the top ``limit`` related series for each series, by Jaccard similarity of their devices.

    A device is broad if it has watched more than ``broad_above`` series, and a device group is wide if it
    has more than ``wide_above`` devices. Both settings affect only performance, not the result.
    """
    views = _distinct_device_series(sessions, broad_above)
    series_stats = materialize(_build_series_stats(views))
    broad_views = views.filter("is_broad").select("device", "series")

    ordinary_pairs = materialize(
        _count_ordinary_overlap(views.filter("NOT is_broad"), series_stats)
    )
    thresholds = _top_k_thresholds(
        ordinary_pairs.withColumn("jaccard", _jaccard(col("ordinary"))), limit
    )
    candidate_pairs = _prune_below_threshold(
        thresholds,
        ordinary_pairs,
        _jaccard(col("ordinary") + least("num_broad", "related_num_broad")),
    )
    upper_bound = col("num_broad") / col("audience")
    device_groups = materialize(
        _build_device_groups(series_stats, broad_views, wide_above)
    )
    group_candidates = materialize(
        top_per_key(
            _add_related_prefix(series_stats),
            ["related_circle"],
            _AUDIENCE_SORT_COLUMNS,
            limit + 1,
        ).drop("rank")
    )
    overlap_counts = [
        candidate_pairs.select(*_PAIR_COLUMNS, "ordinary"),
        _count_shared_broad_devices(candidate_pairs, broad_views),
        _pairs_through_subsets(
            _prune_below_threshold(thresholds, series_stats, upper_bound),
            device_groups,
            group_candidates,
            limit + 1,
        ),
    ]
    overlap_counts = materialize(union_by_name(overlap_counts))
    pending_series = materialize(
        _prune_below_threshold(
            _top_k_thresholds(_score_pairs(overlap_counts), limit),
            series_stats,
            upper_bound,
        )
    )
    wide_matches = join_on(
        _wide_overlaps(pending_series, device_groups),
        group_candidates,
        ["related_circle"],
    )
    top_matches = top_per_key(
        wide_matches, ["circle", "broad"], _AUDIENCE_SORT_COLUMNS, limit + 1
    )
    scored = _score_pairs(
        union_by_name(
            [
                overlap_counts,
                join_on(pending_series, top_matches, ["circle"]).select(
                    *_PAIR_COLUMNS, "broad"
                ),
            ]
        )
    )
    ranked = top_per_key(scored, ["series"], [desc("jaccard"), "related_series"], limit)
    return ranked.select(
        col("series").alias("series_name"),
        "rank",
        "related_series",
        "shared_devices",
        "jaccard",
    )


def _jaccard(num_shared: Column) -> Column:
    return num_shared / (col("audience") + col("related_audience") - num_shared)


def _score_pairs(overlap_counts: DataFrame) -> DataFrame:
    num_shared = zeroifnull(F.max("ordinary")) + zeroifnull(F.max("broad"))
    pairs = (
        overlap_counts.filter("series <> related_series")
        .groupBy(*_PAIR_COLUMNS)
        .agg(num_shared.alias("shared_devices"))
    )
    return pairs.withColumn("jaccard", _jaccard(col("shared_devices")))


def _top_k_thresholds(scored: DataFrame, limit: int) -> DataFrame:
    """Return the k-th best score as ``floor`` for each series with at least ``limit`` scored pairs."""
    ranked = top_per_key(
        scored.select("series", col("jaccard").alias("floor")),
        ["series"],
        [desc("floor")],
        limit,
    )
    return ranked.filter(col("rank") == limit).drop("rank")


def _prune_below_threshold(
    thresholds: DataFrame, rows: DataFrame, upper_bound: Column
) -> DataFrame:
    return (
        join_on(rows, thresholds, ["series"], "left")
        .fillna(0, "floor")
        .filter(upper_bound >= col("floor"))
    )


def _add_related_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"related_{name}" for name in rows.columns])


def _distinct_device_series(sessions: DataFrame, broad_above: int) -> DataFrame:
    """Return distinct ``device`` and ``series`` pairs, with an ``is_broad`` flag for the device."""
    valid_sessions = sessions.filter(all_not_null("device_name", "series_name"))
    views = materialize(
        valid_sessions.select("device_name", "series_name")
        .toDF("device", "series")
        .distinct()
    )
    broad_devices = views.groupBy("device").count().filter(col("count") > broad_above)
    return join_on(views, broad_devices, ["device"], "left").select(
        *views.columns, all_not_null("count").alias("is_broad")
    )


def _build_series_stats(views: DataFrame) -> DataFrame:
    """Compute each series' audience size, broad device count and ``circle``, a 128-bit hash of its broad devices."""
    hash_parts = [
        bit_xor(when(col("is_broad"), xxhash64(lit(seed), "device")))
        for seed in range(2)
    ]
    return views.groupBy("series").agg(
        count("*").alias("audience"),
        count_if("is_broad").alias("num_broad"),
        concat_ws(":", *hash_parts).alias("circle"),
    )


def _count_ordinary_overlap(
    ordinary_views: DataFrame, series_stats: DataFrame
) -> DataFrame:
    """Count the ``ordinary`` devices shared by each pair of series. ``broad_above`` bounds the collected lists."""
    return (
        ordinary_views.groupBy("device")
        .agg(collect_list("series").alias("watched"))
        .select(explode("watched").alias("series"), "watched")
        .select("series", explode("watched").alias("related_series"))
        .filter("series <> related_series")
        .groupBy("series", "related_series")
        .agg(count("*").alias("ordinary"))
        .transform(join_on, series_stats, ["series"])
        .transform(join_on, _add_related_prefix(series_stats), ["related_series"])
    )


def _count_shared_broad_devices(pairs: DataFrame, broad_views: DataFrame) -> DataFrame:
    return (
        join_on(pairs, broad_views, ["series"])
        .transform(
            join_on,
            broad_views.toDF("device", "related_series"),
            ["device", "related_series"],
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("broad"))
    )


def _build_device_groups(
    series_stats: DataFrame, broad_views: DataFrame, wide_above: int
) -> DataFrame:
    """Return one row per device group and ``device``, with the group's ``smallest`` audience and ``is_wide`` flag."""
    members = join_on(broad_views, series_stats, ["series"]).withColumn(
        "is_wide", col("num_broad") > wide_above
    )
    return members.groupBy("circle", "device", "num_broad", "is_wide").agg(
        F.min("audience").alias("smallest")
    )


def _pairs_through_subsets(
    pending_series: DataFrame,
    device_groups: DataFrame,
    group_candidates: DataFrame,
    limit: int,
) -> DataFrame:
    """Pair each pending series with the ``limit`` smallest-audience series per device subset, for narrow groups only."""

    def extend_power_set(acc: Column, device: Column) -> Column:
        return concat(acc, transform(acc, lambda subset: array_append(subset, device)))

    initial_subsets = array(array()).cast("array<array<string>>")
    power_set = aggregate(
        sort_array(collect_list("device")), initial_subsets, extend_power_set
    )
    subsets = (
        device_groups.filter("NOT is_wide")
        .groupBy("circle")
        .agg(power_set.alias("subsets"))
    )
    subsets = subsets.select("circle", explode("subsets").alias("subset")).filter(
        size("subset") > 0
    )
    subset_candidates = join_on(
        subsets.toDF("related_circle", "subset"), group_candidates, ["related_circle"]
    )
    top_candidates = top_per_key(
        subset_candidates, ["subset"], _AUDIENCE_SORT_COLUMNS, limit
    )
    pending_subsets = join_on(pending_series, subsets, ["circle"])
    return (
        join_on(pending_subsets, top_candidates, ["subset"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max(size("subset")).cast("bigint").alias("broad"))
    )


def _wide_overlaps(pending_series: DataFrame, device_groups: DataFrame) -> DataFrame:
    """Count the ``broad`` devices that pending groups share with other groups, where at least one is wide.

    To reach a series' threshold, a candidate must share ``floor * audience`` of its broad devices and have
    an audience of at most ``num_broad / floor``. The join probes only the size buckets within those bounds.
    """
    (max_audience,) = device_groups.agg(coalesce(F.max("smallest"), lit(1))).first()
    group_bounds = pending_series.groupBy("circle").agg(
        F.min(floor(col("floor") * col("audience"))).alias("fewest_devices"),
        F.max(least(ceil(try_divide("num_broad", "floor")), lit(max_audience))).alias(
            "largest_audience"
        ),
    )
    wide_flags = when(col("is_wide"), lit([True, False])).otherwise(lit([True]))
    size_buckets = sequence(
        _size_bucket(greatest("fewest_devices", lit(1))),
        _size_bucket("largest_audience"),
    )
    query_groups = (
        join_on(device_groups, group_bounds, ["circle"])
        .select(
            "circle",
            "device",
            "fewest_devices",
            "largest_audience",
            explode(wide_flags).alias("is_wide"),
        )
        .withColumn("size_class", explode(size_buckets))
    )
    related_groups = device_groups.withColumnRenamed(
        "circle", "related_circle"
    ).withColumn("size_class", _size_bucket("smallest"))
    return (
        salted_join(related_groups, query_groups, ["device", "is_wide", "size_class"])
        .filter("smallest <= largest_audience AND num_broad >= fewest_devices")
        .groupBy("circle", "related_circle")
        .agg(count("*").alias("broad"))
    )


def _size_bucket(audience: ColumnOrName) -> Column:
    return floor(2 * log2(audience))
