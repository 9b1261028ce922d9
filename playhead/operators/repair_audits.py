"""Audit queries for previewing and verifying play log repairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit

from playhead.functions.columns import any_of, all_not_null
from playhead.functions.numbers import round_half_away
from playhead.operators import repairs
from playhead.operators.keyed import scalar_aggregate
from playhead.operators.samples import log_sort_columns


def legacy_migration_audit(unmigrated: DataFrame) -> DataFrame:
    """Count the rows matched by each step of the user migration. The counts may overlap."""
    return unmigrated.agg(
        count_if(repairs.is_missing_account_user()).alias("user_rows"),
        count_if(repairs.has_legacy_name()).alias("device_name_rows"),
        count_if(repairs.has_legacy_model()).alias("device_model_rows"),
    )


def recent_app_plays(
    plays: DataFrame, app: str = repairs.ACCOUNT_APP, limit: int = 5
) -> DataFrame:
    """Return the latest samples for an app, including the columns that the user migration rewrites."""
    output_columns = (
        "generation",
        "seq",
        "ts",
        "user_name",
        "device_name",
        "device_model",
        "app",
        "title",
    )
    return (
        plays.filter(col("app") == app)
        .orderBy(*[column.desc() for column in log_sort_columns(plays)])
        .limit(limit)
        .select(*[name for name in output_columns if name in plays.columns])
    )


def audit_generic_devices_before(
    unmigrated: DataFrame, names: Sequence[str] = repairs.GENERIC_DEVICE_NAMES
) -> DataFrame:
    """Count the rows that the generic-name migration would rename, per device name and user."""
    return _count_by_device_and_user(unmigrated.filter(repairs.has_generic_name(names)))


def audit_generic_devices_after(
    migrated: DataFrame, names: Sequence[str] = repairs.GENERIC_DEVICE_NAMES
) -> DataFrame:
    """Count the rows whose device name starts with a generic name, per device name and user."""
    has_generic_prefix = any_of(col("device_name").startswith(name) for name in names)
    return _count_by_device_and_user(migrated.filter(has_generic_prefix))


def build_device_model_map(plays: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build the backfill's name-to-model mapping. Speakers in the log take precedence over overrides."""
    speakers = (
        plays.filter(repairs.is_speaker("device_name"))
        .select("device_name", lit(repairs.SPEAKER_MODEL).alias("device_model"))
        .distinct()
    )
    return speakers.unionByName(overrides.join(speakers, "device_name", "left_anti"))


def audit_model_backfill(backfilled: DataFrame, overrides: DataFrame) -> DataFrame:
    """Count the rows that match each entry in the device model mapping."""
    join_keys = ["device_name", "device_model"]
    row_counts = backfilled.groupBy(*join_keys).agg(count("*").alias("num_rows"))
    return (
        build_device_model_map(backfilled, overrides)
        .join(row_counts, join_keys, "left")
        .fillna(0)
    )


def media_repair_audit(backfilled: DataFrame) -> DataFrame:
    """Count the rows that satisfy each media type rule, including those that needed no repair."""
    is_music = col("media_type") == "Music"
    is_video = col("media_type") == "Video"
    return backfilled.agg(
        count_if(is_music & repairs.is_speaker("device_model")).alias(
            "music_on_homepod"
        ),
        count_if(is_music & all_not_null("artist")).alias("music_with_artist"),
        count_if(is_video & all_not_null("series_name")).alias("video_with_series"),
    )


def media_by_device(plays: DataFrame) -> DataFrame:
    """Count samples per device, model and media type."""
    return (
        plays.groupBy("device_name", "device_model", "media_type")
        .count()
        .orderBy(*map(asc_nulls_last, ("device_name", "media_type", "device_model")))
    )


def media_type_share(plays: DataFrame) -> DataFrame:
    """Return the sample count and percentage for each media type, most frequent first."""
    counts = plays.groupBy("media_type").count()
    percentage = col("count") * 100.0 / scalar_aggregate(counts, F.sum("count"))
    return counts.withColumn("percentage", round_half_away(percentage, 2)).orderBy(
        desc("count"), asc_nulls_last("media_type")
    )


def _count_by_device_and_user(plays: DataFrame) -> DataFrame:
    return plays.groupBy("device_name", "user_name").agg(count("*").alias("cnt"))
