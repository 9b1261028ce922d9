"""Sessionization of viewing and listening samples.

A session is a run of samples of one piece of media on one device. It ends where the gap before a
sample exceeds that sample's own threshold. Spark's ``session_window`` does not fit because it
takes the gap threshold from the earlier row.

Sessions are built from *fragments* (partial aggregates), sorted within their media key. For most
keys each sample is a fragment, and the log is shuffled once. The samples of a hot key are
pre-aggregated into one fragment per media type and time slot. A slot is as wide as the smallest
threshold, so no session boundary can fall inside it. However many samples a hot key has, its task
receives at most one fragment per slot and media type.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playhead.functions.clock import minutes_interval, seconds_between, time_slot_index
from playhead.functions.columns import is_true
from playhead.functions.numbers import round_half_away, watched_hours
from playhead.operators.keyed import cluster_by_key, union_by_name
from playhead.operators.runs import assign_run_ids
from playhead.operators.samples import filter_active_plays, log_sort_columns
from playhead.operators.timeline import (
    with_window_measures,
    count_before,
    is_hot_key,
    last_before,
    max_before,
)
from playhead.schemas import MEDIA_KEY, SESSIONS

# Columns that may change within a session. The session reports the last non-null value of each.
ATTRIBUTE_COLUMNS = ("app", "user_name", "address", "device_model")


@dataclass(frozen=True)
class SessionRules:
    """Gap thresholds in minutes, and the minimum watch time required to keep a session.

    Thresholds take precedence in this order: app, media type, ``gap_minutes``. ``scope`` lists extra
    key columns, such as a household id, that distinguish devices with the same name.
    """

    gap_minutes: int = 10
    app_gaps: Mapping[str, int] = field(default_factory=lambda: {"YouTube TV": 45})
    media_gaps: Mapping[str, int] = field(default_factory=lambda: {"Video": 30})
    min_watch_seconds: float = 30
    scope: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if min(self.gaps) < 1:
            raise ValueError("session gaps must be at least one minute")

    @property
    def key(self) -> tuple[str, ...]:
        """The partition key within which sessions are split and numbered."""
        return (*self.scope, *MEDIA_KEY)

    @property
    def gaps(self) -> tuple[int, ...]:
        """All configured gap thresholds."""
        return (self.gap_minutes, *self.app_gaps.values(), *self.media_gaps.values())

    def special_gap(self) -> Column:
        """Return the threshold override for a sample's app or media type, or null if there is none."""
        overrides = [
            when(col(name) == value, gap)
            for name, gaps in (("app", self.app_gaps), ("media_type", self.media_gaps))
            for value, gap in gaps.items()
        ]
        return coalesce(*overrides, lit(None).cast("int"))

    def threshold(self) -> Column:
        """Return the maximum gap, in minutes, after which a sample still continues a session."""
        return coalesce(self.special_gap(), lit(self.gap_minutes))


DEFAULT_RULES = SessionRules()


def sessionize(
    plays: DataFrame, rules: SessionRules = DEFAULT_RULES, like: DataFrame | None = None
) -> DataFrame:
    """Return one row per session and media type, with bounds, watch time and completion.

    Eagerly samples for hot media keys, using ``like`` if given: a similar log that is cheaper to compute.
    """
    is_hot = is_hot_key(filter_active_plays(plays if like is None else like), MEDIA_KEY)
    # Gaps are undefined for null timestamps, so those samples stay together only by sharing a slot.
    fragments = _shuffle_fragments_by_key(
        plays, rules, aggregated=is_hot | isnull("ts")
    )
    # These fragments never overlap within a media type, so their opening samples can order the attributes.
    sort_key = col("opening").dropFields("special_gap")
    attribute_aggs = [
        _last_non_null(name, [sort_key]).getField(name).alias(name)
        for name in ATTRIBUTE_COLUMNS
    ]
    return _merge_fragments(assign_session_ids(fragments, rules), rules, attribute_aggs)


def _shuffle_fragments_by_key(
    plays: DataFrame, rules: SessionRules, aggregated: Column
) -> DataFrame:
    """Build fragments with scalar attributes, partitioned by key. Derived columns are added after the shuffle."""
    sample_fragments = filter_active_plays(plays.filter(~aggregated)).select(
        *rules.key,
        "media_type",
        *ATTRIBUTE_COLUMNS,
        _opening_sample_struct(plays, rules).alias("opening"),
        col("duration").alias("media_duration"),
        col("position").alias("min_position"),
    )
    slot_fragments = session_fragments(plays.filter(aggregated), rules)
    slot_fragments = slot_fragments.withColumns(
        {name: col(name).getField(name) for name in ATTRIBUTE_COLUMNS}
    )
    derived_columns = {
        "session_start": col("opening.ts"),
        "session_end": coalesce("session_end", "opening.ts"),
        "max_position_reached": coalesce("max_position_reached", "min_position"),
        "num_entries": coalesce("num_entries", lit(1)),
    }
    return (
        cluster_by_key(union_by_name([sample_fragments, slot_fragments]), rules.key)
        .repartition(*rules.key)
        .withColumns(derived_columns)
    )


def session_fragments(
    plays: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Pre-aggregate active samples into mergeable fragments per media key, time slot and media type."""
    sort_columns = log_sort_columns(plays)
    slot = time_slot_index("ts", min(rules.gaps)).alias("slot")
    attribute_aggs = [
        _last_non_null(name, sort_columns).alias(name) for name in ATTRIBUTE_COLUMNS
    ]
    return (
        filter_active_plays(plays)
        .groupBy(slot, *rules.key, "media_type")
        .agg(
            F.min(_opening_sample_struct(plays, rules)).alias("opening"),
            F.max("ts").alias("session_end"),
            F.min("position").alias("min_position"),
            F.max("position").alias("max_position_reached"),
            F.max("duration").alias("media_duration"),
            count("*").alias("num_entries"),
            *attribute_aggs,
        )
        .withColumn("session_start", col("opening.ts"))
        .drop("slot")
    )


def assign_session_ids(
    fragments: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each fragment a ``session_id``, numbered from 1 within the media key."""
    gap = _opening_gap_threshold(rules.gap_minutes)
    return assign_run_ids(fragments, rules.key, "opening", {"session_id": gap})


def summarize_sessions(
    numbered_fragments: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Merge numbered fragments into sessions and drop the short ones, so ids may not be consecutive."""
    return _merge_fragments(numbered_fragments, rules, session_attribute_aggs())


def _merge_fragments(
    numbered_fragments: DataFrame, rules: SessionRules, attribute_aggs: Sequence[Column]
) -> DataFrame:
    return (
        numbered_fragments.groupBy(*rules.key, "session_id", "media_type")
        .agg(*session_bounds_aggs(), *attribute_aggs)
        .withColumns(
            {
                "watch_time_seconds": session_watch_time(),
                "completion_pct": session_completion(),
            }
        )
        .filter(col("watch_time_seconds") >= rules.min_watch_seconds)
        .select(*rules.scope, *SESSIONS.names)
    )


def session_bounds_aggs() -> list[Column]:
    """Return fragment aggregates for a session's time and position bounds, media duration and sample count."""
    return [
        *[F.min(name).alias(name) for name in ("session_start", "min_position")],
        *[
            F.max(name).alias(name)
            for name in ("session_end", "max_position_reached", "media_duration")
        ],
        F.sum("num_entries").alias("num_entries"),
    ]


def session_attribute_aggs() -> list[Column]:
    """Return fragment aggregates that take the last non-null value of each attribute independently."""
    return [F.max(name).getField(name).alias(name) for name in ATTRIBUTE_COLUMNS]


def session_watch_time() -> Column:
    """Return seconds watched: the media duration for a single sample, else the position range, else elapsed time."""
    return coalesce(
        when(col("num_entries") == 1, col("media_duration")),
        col("max_position_reached") - col("min_position"),
        seconds_between("session_start", "session_end"),
    )


def session_completion() -> Column:
    """Return the maximum position as a percentage of the duration, not capped at 100."""
    duration = col("media_duration")
    return when(
        duration > 0, round_half_away(col("max_position_reached") / duration * 100, 1)
    )


def _opening_sample_struct(plays: DataFrame, rules: SessionRules) -> Column:
    return struct(*log_sort_columns(plays), rules.special_gap().alias("special_gap"))


def _last_non_null(name: str, order_by: Sequence[Column]) -> Column:
    return F.max(when(isnotnull(name), struct(*order_by, name)))


def _opening_gap_threshold(default_minutes: int) -> Column:
    return minutes_interval(coalesce("opening.special_gap", lit(default_minutes)))


def sweep_session_gaps(
    plays: DataFrame, gaps: Sequence[int], rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute kept sessions, dropped sessions and total hours for each default gap in a single pass."""
    id_columns = {gap: f"session_id_{gap}" for gap in gaps}
    fragments = session_fragments(plays, replace(rules, gap_minutes=min(gaps)))
    numbered_fragments = assign_run_ids(
        fragments,
        rules.key,
        "opening",
        {name: _opening_gap_threshold(gap) for gap, name in id_columns.items()},
    )
    gap_structs = [
        struct(lit(gap).alias("gap_minutes"), col(name).alias("session_id"))
        for gap, name in id_columns.items()
    ]
    sessions = (
        numbered_fragments.select("*", inline(array(*gap_structs)))
        .groupBy(*rules.key, "gap_minutes", "session_id", "media_type")
        .agg(*session_bounds_aggs())
        .select("gap_minutes", session_watch_time().alias("seconds"))
    )
    all_gaps = plays.sparkSession.range(1).select(
        explode(lit(list(id_columns))).alias("gap_minutes")
    )
    meets_minimum = col("seconds") >= rules.min_watch_seconds
    return (
        union_by_name([sessions, all_gaps])
        .groupBy("gap_minutes")
        .agg(
            count_if(meets_minimum).alias("num_sessions"),
            count_if(~meets_minimum).alias("num_dropped"),
            (F.sum(when(meets_minimum, col("seconds")).otherwise(0)) / 3600).alias(
                "total_hours"
            ),
        )
    )


def compare_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare session counts and hours per media type between two session tables."""
    totals = [
        sessions.groupBy("media_type").agg(
            count("*").alias(f"sessions_{side}"), watched_hours().alias(f"hours_{side}")
        )
        for side, sessions in (("before", before), ("after", after))
    ]
    measures = ("sessions_before", "sessions_after", "hours_before", "hours_after")
    return (
        union_by_name(totals)
        .groupBy("media_type")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .fillna(0)
    )


def diff_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` changes that turn ``before`` into ``after``."""
    sides = {"old": before, "new": after}
    key_columns = (*MEDIA_KEY, "media_type", "session_id")
    payload = struct(*[name for name in SESSIONS.names if name not in key_columns])
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        union_by_name(
            df.select(lit(side).alias("side"), *SESSIONS.names)
            for side, df in sides.items()
        )
        # Shuffle first: map-side aggregation would merge nothing, and raw rows are smaller than partial aggregates.
        .repartition(*MEDIA_KEY)
        .groupBy(*key_columns)
        .agg(*[F.max(when(col("side") == side, payload)).alias(side) for side in sides])
        .filter(~equal_null("old", "new"))
        .select(
            change_type.alias("change"),
            *key_columns,
            coalesce("new", "old").alias("details"),
        )
        .select("*", "details.*")
        .select("change", *SESSIONS.names)
    )


def tag_sessions(plays: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return the active samples with ``prev_ts``, their gap and threshold, ``is_new_session`` and ``session_id``."""
    samples = filter_active_plays(plays).withColumn(
        "threshold_minutes", rules.threshold()
    )
    is_new_session = ~is_true(
        col("ts") - col("prev_ts") <= minutes_interval(col("threshold_minutes"))
    )
    tagged = with_window_measures(
        samples,
        rules.key,
        log_sort_columns(plays),
        {"prev_ts": max_before("ts")},
        {"earlier_sessions": count_before(is_new_session)},
    )
    return tagged.withColumns(
        {
            "gap_minutes": seconds_between("prev_ts", "ts") / 60,
            "is_new_session": is_new_session.cast("int"),
            "session_id": col("earlier_sessions") + is_new_session.cast("int"),
        }
    ).drop("earlier_sessions")


def count_pauses_and_seeks(
    plays: DataFrame, rules: SessionRules = DEFAULT_RULES, skip_seconds: float = 30
) -> DataFrame:
    """Count pauses, rewinds and skips between consecutive samples of a session, per app and media type.

    A skip is a position change that exceeds the elapsed time by more than ``skip_seconds``.
    """
    transitions = with_window_measures(
        filter_active_plays(plays),
        rules.key,
        log_sort_columns(plays),
        {"previous": last_before(struct("ts", "state", "position"))},
    ).filter(col("ts") - col("previous.ts") <= minutes_interval(rules.threshold()))
    elapsed = seconds_between("previous.ts", "ts")
    position_delta = col("position") - col("previous.position")
    was_paused = col("previous.state") == "Paused"
    return transitions.groupBy("app", "media_type").agg(
        count("*").alias("num_steps"),
        count_if(~was_paused & (col("state") == "Paused")).alias("num_pauses"),
        F.sum(when(was_paused, elapsed).otherwise(0)).alias("paused_seconds"),
        count_if(position_delta < 0).alias("num_rewinds"),
        count_if(position_delta > elapsed + skip_seconds).alias("num_skips"),
    )
