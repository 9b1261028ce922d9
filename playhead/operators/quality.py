"""Data quality checks and cleanup for the stored play log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from playhead.functions.clock import calendar_date, seconds_between
from playhead.functions.columns import any_of, is_true, all_not_null
from playhead.operators.keyed import merge_duplicates, union_by_name
from playhead.operators.pauses import suppress_pauses
from playhead.operators.samples import filter_active_plays, is_active
from playhead.operators.sessions import DEFAULT_RULES, SessionRules
from playhead.operators.timeline import (
    with_window_measures,
    first_after,
    last_before,
    max_before,
)
from playhead.runtime import materialize

_SONG_MATCH_KEY = ("device_name", "title", "artist")


def find_invalid_plays(plays: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the names of the failed checks in ``problems``."""
    with_previous_seq = with_window_measures(
        plays, _content_columns(plays), ["seq"], {"earlier_copy": max_before("seq")}
    )
    position = col("position")
    duration = col("duration")
    checks = {
        "bad_state": ~is_true(is_active()),
        "no_device": ~is_true(col("device_name") != ""),
        "negative_position": position < 0,
        "bad_duration": duration <= 0,
        "past_end": (duration > 0) & (position > duration),
        "repeated": all_not_null("earlier_copy"),
    }
    failed_checks = array_compact(
        array(*[when(is_invalid, name) for name, is_invalid in checks.items()])
    )
    return with_previous_seq.filter(any_of(checks.values())).select(
        *plays.columns, failed_checks.alias("problems")
    )


def compact_plays(plays: DataFrame) -> DataFrame:
    """Remove inactive samples, duplicate inserts and repeated pauses from the log."""
    dedup_keys = _content_columns(plays)
    deduplicated = merge_duplicates(
        filter_active_plays(plays),
        dedup_keys,
        lambda df: df.groupBy(dedup_keys).agg(F.min("seq").alias("seq")),
    )
    has_user = all_not_null("user_name")
    return suppress_pauses(materialize(deduplicated), has_user, ~has_user).select(
        *plays.columns
    )


def late_arrivals(plays: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Summarize late-arriving rows per day, measuring lateness against the maximum event time seen so far.

    A row is very late if its lateness exceeds the longest session gap.
    """
    arrivals = with_window_measures(
        plays.select("seq", "ts"), [], ["seq"], {"newest": max_before("ts")}
    )
    lateness = col("lateness")
    return (
        arrivals.withColumn(
            "lateness", greatest(seconds_between("ts", "newest"), lit(0.0))
        )
        .groupBy(calendar_date("ts").alias("date"))
        .agg(
            count("*").alias("num_rows"),
            count_if(lateness > 0).alias("num_late"),
            count_if(lateness > 60 * max(rules.gaps)).alias("num_very_late"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )


def cross_feed_duplicates(plays: DataFrame, within_seconds: float = 180) -> DataFrame:
    """Match account samples to the nearest device sample of the same song on the same speaker.

    The nearest sample is always the previous or the next one, so this uses a window over the union
    of both feeds instead of a range join.
    """
    samples = plays.filter(_is_song_sample())
    account_samples = samples.filter(all_not_null("user_name")).select(
        *_SONG_MATCH_KEY, "ts", "seq", "user_name"
    )
    device_samples = (
        samples.filter(isnull("user_name") & all_not_null("address"))
        .groupBy(*_SONG_MATCH_KEY, "ts")
        .agg(F.min("seq").alias("seq"))
    )
    device_sample_key = when(isnull("user_name"), struct("ts", "seq"))
    with_adjacent = with_window_measures(
        union_by_name([account_samples, device_samples]),
        _SONG_MATCH_KEY,
        ["ts", "seq"],
        {
            "before": last_before(device_sample_key),
            "after": first_after(device_sample_key),
        },
        like=samples,
    )
    nearest_match = least(
        _match_within_tolerance("before", within_seconds),
        _match_within_tolerance("after", within_seconds),
    )
    return (
        with_adjacent.withColumn("nearest", nearest_match)
        .filter(all_not_null("user_name", "nearest"))
        .select(
            "seq",
            "ts",
            "device_name",
            "user_name",
            "title",
            "nearest.device_seq",
            "nearest.offset_seconds",
        )
    )


def drop_cross_feed_duplicates(
    plays: DataFrame, within_seconds: float = 180
) -> DataFrame:
    """Drop device samples that duplicate an account sample within ``within_seconds``.

    The account sample is kept because it identifies the user.
    """
    is_comparable = _is_song_sample() & (
        all_not_null("user_name") | all_not_null("address")
    )
    samples = plays.filter(is_comparable)
    other_plays = plays.filter(~is_true(is_comparable))
    account_sample_key = when(all_not_null("user_name"), struct("ts", "seq"))
    with_adjacent = with_window_measures(
        samples,
        _SONG_MATCH_KEY,
        ["ts", "seq"],
        {
            "before": last_before(account_sample_key),
            "after": first_after(account_sample_key),
        },
    )
    account_match = coalesce(
        _match_within_tolerance("before", within_seconds),
        _match_within_tolerance("after", within_seconds),
    )
    return (
        with_adjacent.filter(all_not_null("user_name") | isnull(account_match))
        .select(*plays.columns)
        .unionByName(other_plays)
    )


def _is_song_sample() -> Column:
    return is_active() & all_not_null("device_name", "title")


def _content_columns(plays: DataFrame) -> list[str]:
    return [name for name in plays.columns if name != "seq"]


def _match_within_tolerance(adjacent_column: str, within_seconds: float) -> Column:
    offset = seconds_between("ts", f"{adjacent_column}.ts")
    match = struct(
        F.abs(offset).alias("distance"),
        col(f"{adjacent_column}.seq").alias("device_seq"),
        offset.alias("offset_seconds"),
    )
    return when(F.abs(offset) <= within_seconds, match)
