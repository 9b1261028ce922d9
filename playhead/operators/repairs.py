"""Migrations and backfills for the play log. None of them adds, drops or reorders rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

from playhead.functions.columns import any_of, is_true, all_not_null
from playhead.operators.keyed import broadcast_if_small
from playhead.operators.samples import align_plays_schema

ACCOUNT_APP = "Spotify"
GENERIC_DEVICE_NAMES = ("iPhone", "iPad")

# Substrings that identify a speaker or TV box in a device name or model, and the default speaker model.
SPEAKER_KEYWORD = "HomePod"
TV_BOX_KEYWORD = "AppleTV"
SPEAKER_MODEL = "HomePodMini"

# Before the log had a user column, account rows used the device name "Spotify (<user>): <device>"
# and the model "Spotify-<type>".
LEGACY_NAME_PREFIX = "Spotify ("
LEGACY_USER_SUFFIX = "):"
LEGACY_USER_PATTERN = r"Spotify \(([^)]+)\):"
LEGACY_MODEL_PREFIX = "Spotify-"

REPAIRED_COLUMNS = ("user_name", "device_name", "device_model", "media_type")


def is_missing_account_user() -> Column:
    """True for rows from the account app with a null ``user_name``."""
    return (col("app") == ACCOUNT_APP) & isnull("user_name")


def has_legacy_name() -> Column:
    """True if the device name has the legacy user prefix, even a malformed one."""
    device_name = col("device_name")
    return device_name.startswith(LEGACY_NAME_PREFIX) & device_name.contains(
        LEGACY_USER_SUFFIX
    )


def has_legacy_model() -> Column:
    """True if the device model has the legacy prefix."""
    return col("device_model").startswith(LEGACY_MODEL_PREFIX)


def has_generic_name(names: Sequence[str] = GENERIC_DEVICE_NAMES) -> Column:
    """True if the device name is one of the generic ``names`` and the user is not null."""
    return col("device_name").isin(*names) & all_not_null("user_name")


def belongs_to_users(users: Sequence[str]) -> Column:
    """True if ``user_name`` is in ``users``, falling back to the legacy device name when it is null."""
    legacy_matches = (
        col("device_name").startswith(f"{LEGACY_NAME_PREFIX}{user}{LEGACY_USER_SUFFIX}")
        for user in users
    )
    matches_user_name = col("user_name").isin(*users)
    return is_true(
        when(all_not_null("user_name"), matches_user_name).otherwise(
            any_of([lit(False), *legacy_matches])
        )
    )


def is_speaker(column_name: str) -> Column:
    """True if the given column contains the speaker keyword."""
    return col(column_name).contains(SPEAKER_KEYWORD)


def extract_legacy_user(plays: DataFrame) -> DataFrame:
    """Backfill missing account users from the legacy device name. A malformed name yields an empty string."""
    legacy_user = regexp_extract("device_name", LEGACY_USER_PATTERN, 1)
    return _update_column_where(
        plays,
        "user_name",
        legacy_user,
        where=is_missing_account_user() & has_legacy_name(),
    )


def strip_device_prefix(plays: DataFrame) -> DataFrame:
    """Remove one well-formed legacy user prefix from the device name."""
    stripped = regexp_replace("device_name", f"^{LEGACY_USER_PATTERN} ", "")
    return _update_column_where(plays, "device_name", stripped, where=has_legacy_name())


def strip_model_prefix(plays: DataFrame) -> DataFrame:
    """Remove one legacy prefix from the device model."""
    stripped = substr("device_model", lit(len(LEGACY_MODEL_PREFIX) + 1))
    return _update_column_where(
        plays, "device_model", stripped, where=has_legacy_model()
    )


def migrate_user_names(plays: DataFrame) -> DataFrame:
    """Add ``user_name`` if missing, backfill it from the legacy device name, then strip the legacy prefixes."""
    return strip_model_prefix(
        strip_device_prefix(extract_legacy_user(align_plays_schema(plays)))
    )


def qualify_generic_devices(
    plays: DataFrame, names: Sequence[str] = GENERIC_DEVICE_NAMES
) -> DataFrame:
    """Disambiguate generic device names by appending the user, e.g. ``iPhone`` becomes ``iPhone (<user>)``."""
    qualified_name = concat("device_name", lit(" ("), "user_name", lit(")"))
    return _update_column_where(
        plays, "device_name", qualified_name, where=has_generic_name(names)
    )


def backfill_device_models(plays: DataFrame, overrides: DataFrame) -> DataFrame:
    """Backfill null device models from the device name for speakers, and from ``overrides`` otherwise."""
    model_lookup = overrides.select(
        "device_name", col("device_model").alias("listed_model")
    )
    inferred_model = when(is_speaker("device_name"), SPEAKER_MODEL)
    return (
        plays.join(broadcast_if_small(model_lookup), "device_name", "left")
        .withColumn(
            "device_model", coalesce("device_model", inferred_model, "listed_model")
        )
        .select(*plays.columns)
    )


def repair_media_type(plays: DataFrame) -> DataFrame:
    """Infer ``Unknown`` media types: music for speakers or rows with an artist, else video for rows with a series."""
    inferred_type = (
        when(is_speaker("device_model") | all_not_null("artist"), "Music")
        .when(all_not_null("series_name"), "Video")
        .otherwise("Unknown")
    )
    return _update_column_where(
        plays, "media_type", inferred_type, where=col("media_type") == "Unknown"
    )


def backfill_models_and_types(plays: DataFrame, overrides: DataFrame) -> DataFrame:
    """Backfill device models, then repair media types, which depend on the models."""
    return repair_media_type(backfill_device_models(plays, overrides))


def repair_history(plays: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply all repairs in dependency order and flag modified rows in a ``changed`` column."""
    tracked_values = struct(*REPAIRED_COLUMNS)
    return (
        align_plays_schema(plays)
        .withColumn("original", tracked_values)
        .transform(migrate_user_names)
        .transform(qualify_generic_devices)
        .transform(backfill_models_and_types, overrides)
        .withColumn("changed", ~equal_null("original", tracked_values))
        .drop("original")
    )


def _update_column_where(
    plays: DataFrame, column_name: str, value: Column, where: Column
) -> DataFrame:
    return plays.withColumn(column_name, when(where, value).otherwise(col(column_name)))
