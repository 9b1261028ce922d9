"""Device discovery jobs based on network scans."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators import discovery
from playhead.sources.keyed_table import BucketedTable
from playhead.sources.landed import read_landed
from playhead.sources.loads import LandedTable
from playhead.sources.warehouse import Warehouse


def known_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the network scans to TV boxes and speakers.

    Printers, laptops and other hosts are excluded because they do not report a known model.
    """
    return discovery.known_devices(_read_device_scans(spark, data_dir))


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every scanned host with its self-reported attributes.

    Useful for debugging why a device is not in ``known_devices``. Missing values are filled with placeholders.
    """
    return discovery.device_inventory(_read_device_scans(spark, data_dir))


def upsert_device_registry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert new scans into ``device_registry``, keyed by device name.

    The address and model come from the latest scan, even if scans arrive out of order.
    """
    warehouse = Warehouse(spark, work_dir)
    registry = BucketedTable(warehouse, "device_registry", ["name"])
    for batch in LandedTable(warehouse, data_dir, "device_scans").loads(loads):
        updates = discovery.registry_entries(batch.unseen_by(registry.table))
        if not (registry.table.exists and updates.isEmpty()):
            registry.upsert(updates, discovery.merge_registry, batch.mark)
    return registry.read().drop("last_seq")


def plays_with_scanned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to its device's latest scan as of the sample time.

    Use this to cross-check the logged model. A scan that was at least a day old is marked ``stale``.
    """
    plays = read_landed(spark, data_dir, "plays").select(
        "seq", "ts", "device_name", "device_model"
    )
    return discovery.with_scanned_model(plays, _read_device_scans(spark, data_dir))


def polling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every scanned device is polled and that every polled device still appears in scans.

    Only the period covered by poll outcomes is checked; a device scanned only outside it is ``retired`` or ``too_new``.
    """
    return discovery.polling_coverage(
        _read_device_scans(spark, data_dir),
        read_landed(spark, data_dir, "poll_outcomes"),
    )


def address_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the history of devices at each network address, with validity intervals.

    Addresses are reassigned between devices, so old samples must be resolved against this history.
    """
    history = discovery.address_history(_read_device_scans(spark, data_dir))
    return Warehouse(spark, work_dir).save("address_history", history)


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group device names that may belong to the same renamed device.

    Groups are the connected components of names linked by shared addresses.
    """
    return discovery.identity_groups(_read_device_scans(spark, data_dir))


def _read_device_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "device_scans")
