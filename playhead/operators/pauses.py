"""Deduplication of consecutive pause samples.

A paused device returns the same response to every poll, and only the first one needs to be
kept. A dropped pause matches the last retained row in all compared columns, so comparing each
row with its immediate predecessor is equivalent to tracking the last retained row.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    isnull,
    max_by,
    struct,
    when,
)

from playhead.functions.clock import calendar_date
from playhead.functions.columns import is_true, all_not_null
from playhead.operators.keyed import join_on, last_per_key, union_by_name
from playhead.operators.samples import log_sort_columns, row_key_columns
from playhead.operators.timeline import with_window_measures, last_before


@dataclass(frozen=True)
class PauseDedupRule:
    """Partition keys and comparison columns used to detect a repeated pause."""

    keys: tuple[str, ...]
    compared: tuple[str, ...]


DEVICE_RULE = PauseDedupRule(
    keys=("device_name",),
    compared=("app", "title", "series_name", "season", "episode", "media_type"),
)
ACCOUNT_RULE = PauseDedupRule(
    keys=("device_name", "user_name"), compared=("title", "artist", "album")
)

# Log columns that neither rule uses.
_IGNORED_COLUMNS = ("address", "device_model", "position", "duration")


def suppress_device_pauses(
    plays: DataFrame, is_eligible: Column | None = None
) -> DataFrame:
    """Per device, drop each pause that follows a pause on the same programme in the same app.

    If ``is_eligible`` is given, only matching rows can be dropped. Other rows are still used for comparison.
    """
    return _drop_repeated_pauses(plays, DEVICE_RULE, is_eligible)


def suppress_account_pauses(
    plays: DataFrame, is_eligible: Column | None = None
) -> DataFrame:
    """Per device and user, drop each pause that follows a pause on the same track.

    If ``is_eligible`` is given, only matching rows can be dropped. Other rows are still used for comparison.
    """
    user_plays = _drop_repeated_pauses(
        plays.filter(all_not_null("user_name")), ACCOUNT_RULE, is_eligible
    )
    return user_plays.unionByName(plays.filter(isnull("user_name")))


def suppress_pauses(
    plays: DataFrame, account: Column | None = None, device: Column | None = None
) -> DataFrame:
    """Apply the account rule to rows matching ``account``, then the device rule to rows matching ``device``.

    The order matters: a device pause is compared with the last retained row for its device, which may
    be an account row, while an account pause is only compared with rows for the same user.

    Only pauses are shuffled in full. Other rows are never dropped, so only their partition and sort keys are shuffled.
    """
    is_pause = is_true(col("state") == "Paused")
    key_columns = {*ACCOUNT_RULE.keys, "ts", *row_key_columns(plays)}
    masked = plays.withColumns(
        {
            name: when(is_pause, col(name))
            for name in plays.columns
            if name not in key_columns
        }
    )
    deduplicated = (
        masked if account is None else suppress_account_pauses(masked, account)
    )
    deduplicated = (
        deduplicated
        if device is None
        else _drop_repeated_pauses(deduplicated, DEVICE_RULE, device, like=plays)
    )
    return plays.filter(~is_pause).unionByName(deduplicated.filter(is_pause))


def merge_sources(
    candidates: DataFrame,
    history: DataFrame | None = None,
    sources: Iterable[str] = ("device", "account"),
) -> DataFrame:
    """Return the candidates to append after deduplicating pauses from ``sources``, taking ``history`` into account."""
    combined = union_by_name(
        [candidates.withColumn("offered_by", col("source")), history]
    )
    deduplicated = suppress_pauses(
        combined, **{source: col("offered_by") == source for source in sources}
    )
    return deduplicated.filter(all_not_null("offered_by")).select(*candidates.columns)


def pause_spans(candidates: DataFrame) -> DataFrame:
    """Return the first (``since``) and last (``until``) pause timestamp for each device with a pause."""
    pauses = candidates.filter((col("state") == "Paused") & all_not_null("device_name"))
    return pauses.groupBy("device_name").agg(
        F.min("ts").alias("since"), F.max("ts").alias("until")
    )


def pause_history(stored_plays: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the stored rows needed to deduplicate pauses within :func:`pause_spans`.

    For each device and user, these are the last row before the span and all rows within it.
    """
    history = join_on(
        stored_plays.drop(*_IGNORED_COLUMNS), spans, ["device_name"]
    ).filter("ts <= until")
    order_by = log_sort_columns(history)
    in_span_key = when(col("ts") >= col("since"), struct(*order_by))
    return last_per_key(history, [*ACCOUNT_RULE.keys, in_span_key], order_by).drop(
        "since", "until"
    )


def get_latest_rows(stored_plays: DataFrame) -> DataFrame:
    """Per device and user, return the ``last`` row, its sort key (``place``) and the distinct ``dates`` of all rows."""
    plays_with_device = stored_plays.filter(all_not_null("device_name")).drop(
        *_IGNORED_COLUMNS
    )
    sort_key = struct(*log_sort_columns(plays_with_device))
    return plays_with_device.groupBy(*ACCOUNT_RULE.keys).agg(
        max_by(struct(*plays_with_device.columns), sort_key).alias("last"),
        F.max(sort_key).alias("place"),
        collect_set(calendar_date("ts")).alias("dates"),
    )


def merge_last_rows(summaries: DataFrame) -> DataFrame:
    """Merge partial :func:`get_latest_rows` results into one row per device and user."""
    return summaries.groupBy(*ACCOUNT_RULE.keys).agg(
        max_by("last", "place").alias("last"),
        F.max("place").alias("place"),
        array_distinct(flatten(collect_list("dates"))).alias("dates"),
    )


def _drop_repeated_pauses(
    plays: DataFrame,
    rule: PauseDedupRule,
    is_eligible: Column | None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Drop pauses that duplicate the previous row under ``rule``. Rows with a null key are always kept."""
    # Only pauses can be duplicates. Other rows get a null inside a non-null struct, so they still count as the previous row.
    paused_media = when(col("state") == "Paused", struct(*rule.compared))
    previous = last_before(struct(paused_media.alias("paused_on")))
    is_duplicate = all_not_null(*rule.keys) & (
        col("previous.paused_on") == paused_media
    )
    if is_eligible is not None:
        is_duplicate &= is_eligible
    with_previous = with_window_measures(
        plays, rule.keys, log_sort_columns(plays), {"previous": previous}, like=like
    )
    return with_previous.filter(~is_true(is_duplicate)).drop("previous")
