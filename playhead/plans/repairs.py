"""Migration, repair and audit jobs for the play log.

A repair job writes a full new version of the log and saves its audits under ``reports/``. The
audit jobs are dry runs: they return the same metrics without writing anything.
"""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import repair_audits as audits
from playhead.operators import repairs
from playhead.operators.sessions import compare_sessions, sessionize
from playhead.plans._inputs import load_repaired_history
from playhead.schemas import PLAY_COLUMNS
from playhead.sources.landed import read_landed
from playhead.sources.play_log import GENERATION_TABLES, PlayLog, read_generations
from playhead.sources.warehouse import Warehouse

# Schema generations that contain account rows and can therefore have legacy device names.
ACCOUNT_GENERATIONS = (2, 3)


def read_log_generations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Union the three schema generations into one log with the current schema.

    Columns missing from a generation are filled with null. Existing values are unchanged.
    """
    log = PlayLog.over(Warehouse(spark, work_dir), data_dir, tuple(GENERATION_TABLES))
    return log.rewrite(log.read()).drop("source")


def migrate_user_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract account users from legacy device names into ``user_name``.

    For example, ``Spotify (Ada): Kitchen`` becomes device ``Kitchen`` and user ``Ada``, matching newer rows.
    """
    warehouse = Warehouse(spark, work_dir)
    log = PlayLog.over(warehouse, data_dir, ACCOUNT_GENERATIONS)
    before = log.read()
    after = log.rewrite(repairs.migrate_user_names(before))
    warehouse.save_reports(
        legacy_migration_audit=audits.legacy_migration_audit(before),
        recent_app_plays=audits.recent_app_plays(after),
    )
    return after.drop("source")


def migrate_generic_device_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Qualify generic ``iPhone`` and ``iPad`` device names with the user name throughout the log.

    Otherwise all users' phones count as one device. The rewrite is skipped if there is nothing to rename.
    """
    warehouse = Warehouse(spark, work_dir)
    log = PlayLog.over(warehouse, data_dir)
    plays = log.read()
    to_rename = warehouse.save(
        "reports/generic_devices_before", audits.audit_generic_devices_before(plays)
    )
    if not to_rename.isEmpty():
        plays = log.rewrite(repairs.qualify_generic_devices(plays))
    warehouse.save_reports(
        generic_devices_after=audits.audit_generic_devices_after(plays)
    )
    return plays.select(*PLAY_COLUMNS)


def backfill_models_and_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing device models and media types in historical rows.

    Models come from the device name or the overrides table. Known values are never overwritten.
    """
    warehouse = Warehouse(spark, work_dir)
    log = PlayLog.over(warehouse, data_dir)
    overrides = _read_model_overrides(spark, data_dir)
    after = log.rewrite(repairs.backfill_models_and_types(log.read(), overrides))
    warehouse.save_reports(
        model_backfill_audit=audits.audit_model_backfill(after, overrides),
        media_repair_audit=audits.media_repair_audit(after),
        media_by_device=audits.media_by_device(after),
        media_type_share=audits.media_type_share(after),
    )
    return after.select(*PLAY_COLUMNS)


def repair_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply every migration and backfill to all schema generations in a single rewrite.

    Readers see the new version only after the row count is validated. ``changed`` flags modified rows.
    """
    log = PlayLog.over(Warehouse(spark, work_dir), data_dir, tuple(GENERATION_TABLES))
    return log.rewrite(
        repairs.repair_history(log.read(), _read_model_overrides(spark, data_dir))
    ).drop("source")


def repair_session_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of ``repair_history`` on sessions and hours per media type.

    Renaming devices and resolving media types regroups sessions, so totals can increase or decrease.
    """
    before = read_generations(spark, data_dir)
    after = load_repaired_history(spark, data_dir)
    return compare_sessions(sessionize(before), sessionize(after))


def legacy_migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the three steps of the user name migration."""
    return audits.legacy_migration_audit(
        read_generations(spark, data_dir, ACCOUNT_GENERATIONS)
    )


def recent_app_plays(
    spark: SparkSession, data_dir: str, app: str = repairs.ACCOUNT_APP, limit: int = 5
) -> DataFrame:
    """Return an app's latest samples after the user name migration, as a spot check."""
    migrated = repairs.migrate_user_names(
        read_generations(spark, data_dir, ACCOUNT_GENERATIONS)
    )
    return audits.recent_app_plays(migrated, app, limit)


def generic_devices_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phones and tablets that the generic device name migration would rename, by user."""
    return audits.audit_generic_devices_before(read_landed(spark, data_dir, "plays"))


def generic_devices_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all phone and tablet names after the generic device name migration, by user."""
    migrated = repairs.qualify_generic_devices(read_landed(spark, data_dir, "plays"))
    return audits.audit_generic_devices_after(migrated)


def model_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device name's inferred model and the number of rows with that model after the backfill."""
    return audits.audit_model_backfill(
        _load_backfilled_plays(spark, data_dir), _read_model_overrides(spark, data_dir)
    )


def media_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that match each rule's expected result after the media type repair."""
    return audits.media_repair_audit(_load_backfilled_plays(spark, data_dir))


def media_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count backfilled rows by device, model and media type to reveal unexpected combinations."""
    return audits.media_by_device(_load_backfilled_plays(spark, data_dir))


def media_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media type distribution after the backfill, showing how much is still unknown."""
    return audits.media_type_share(_load_backfilled_plays(spark, data_dir))


def _read_model_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "model_overrides")


def _load_backfilled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = read_landed(spark, data_dir, "plays")
    return repairs.backfill_models_and_types(
        plays, _read_model_overrides(spark, data_dir)
    )
