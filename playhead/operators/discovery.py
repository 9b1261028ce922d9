"""Derive device inventory, models and address history from network scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    equal_null,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from playhead.functions.clock import minutes_interval
from playhead.functions.columns import all_not_null
from playhead.functions.text import enum_name, or_placeholder
from playhead.operators.graphs import connected_components
from playhead.operators.keyed import join_on, scalar_aggregate, union_by_name
from playhead.operators.timeline import (
    with_window_measures,
    count_before,
    join_as_of,
    last_before,
)
from playhead.runtime import materialize

# Age at which a scan result is considered stale.
SCAN_VALID_HOURS = 24


def known_devices(scans: DataFrame) -> DataFrame:
    """Return deduplicated scan records of known media devices, with normalized model names."""
    return _filter_known_models(scans).distinct()


def device_inventory(scans: DataFrame) -> DataFrame:
    """Return the name and model of every discovered host, with placeholders for missing values."""
    return scans.select(
        "seq",
        "scan_ts",
        or_placeholder("name", "Unknown").alias("name"),
        or_placeholder("model", "None").alias("model"),
    ).distinct()


def registry_entries(scans: DataFrame) -> DataFrame:
    """Convert each scan record of a named media device to a registry entry for :func:`merge_registry`."""
    return (
        known_devices(scans)
        .filter(all_not_null("name"))
        .select(
            "name",
            "address",
            "model",
            col("scan_ts").alias("first_seen"),
            col("scan_ts").alias("last_seen"),
            lit(1).cast("bigint").alias("num_records"),
            col("seq").alias("last_seq"),
        )
    )


def merge_registry(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per name. The result is independent of merge order."""
    return (
        entries.groupBy("name")
        .agg(
            F.max(struct("last_seen", "last_seq", "address", "model")).alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("num_records").alias("num_records"),
        )
        .select("*", "newest.*")
        .select(*entries.columns)
    )


def with_scanned_model(
    plays: DataFrame, scans: DataFrame, valid_hours: int = SCAN_VALID_HOURS
) -> DataFrame:
    """Add the device's most recently scanned model as of each row, and a ``stale`` flag."""
    scan_records = _filter_known_models(scans).withColumnsRenamed(
        {"name": "device_name", "scan_ts": "ts"}
    )
    scan_struct = struct(
        col("ts").alias("scan_ts"), col("model").alias("scanned_model")
    )
    return (
        join_as_of(
            plays,
            scan_records.drop("address").distinct(),
            ["device_name"],
            scan_struct,
            "report",
        )
        .select(*plays.columns, "report.*")
        .withColumn(
            "stale", col("ts") - col("scan_ts") >= minutes_interval(60 * valid_hours)
        )
    )


def polling_coverage(
    scans: DataFrame, outcomes: DataFrame, valid_hours: int = SCAN_VALID_HOURS
) -> DataFrame:
    """Return each named device's last discovery, poll and response times, with a coverage ``status``.

    Coverage can only be evaluated for the time range of ``outcomes``. A device without outcomes is
    ``retired`` if it was last discovered before that range, ``too_new`` if it was first discovered
    after it, and ``never_polled`` otherwise. Other devices get the first matching status of
    ``never_answered``, ``not_polled`` (discovered at least ``valid_hours`` after its last poll),
    ``not_found`` (polled at least ``valid_hours`` after it was last discovered) and ``ok``.
    """
    discoveries = _filter_known_models(scans).select(
        col("name").alias("device_name"), "scan_ts"
    )
    polls = outcomes.filter(all_not_null("ok")).select("device_name", "ts", "ok")
    valid_interval = minutes_interval(60 * valid_hours)
    poll_range = scalar_aggregate(
        polls, struct(F.min("ts").alias("start"), F.max("ts").alias("end"))
    )
    unpolled_status = (
        when(col("last_found") < poll_range["start"], "retired")
        .when(col("first_found") <= poll_range["end"], "never_polled")
        .otherwise("too_new")
    )
    poll_deadline = col("last_polled") + valid_interval
    status = (
        when(isnull("last_polled"), unpolled_status)
        .when(isnull("last_answered"), "never_answered")
        .when(
            (col("last_found") >= poll_deadline) & (poll_range["end"] >= poll_deadline),
            "not_polled",
        )
        .when(col("last_polled") - col("last_found") < valid_interval, "ok")
        .otherwise("not_found")
    )
    return (
        union_by_name([discoveries, polls])
        .filter(all_not_null("device_name"))
        .groupBy("device_name")
        .agg(
            F.min("scan_ts").alias("first_found"),
            F.max("scan_ts").alias("last_found"),
            F.max("ts").alias("last_polled"),
            F.max(when(col("ok"), col("ts"))).alias("last_answered"),
        )
        .withColumn("status", status)
        .drop("first_found")
    )


def address_history(scans: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the device name and model at each address."""
    scans_with_address = scans.filter(all_not_null("address"))
    device = struct("name", "model")
    is_new_version = ~equal_null("previous_holder", device)
    versioned_df = with_window_measures(
        known_devices(scans_with_address),
        ["address"],
        ["scan_ts", "seq"],
        {"previous_holder": last_before(device)},
        {"previous_version": count_before(is_new_version)},
        like=_filter_known_models(scans_with_address),
    ).withColumn("own_version", col("previous_version") + is_new_version.cast("int"))

    # A record that starts a new version is also emitted for the previous version, to set its valid_to.
    affected_versions = explode(
        sequence(greatest("previous_version", lit(1)), "own_version")
    )
    is_own_version = col("version") == col("own_version")
    return (
        versioned_df.withColumn("version", affected_versions)
        .groupBy("address", "version")
        .agg(
            F.max(when(is_own_version, device)).alias("holder"),
            F.min("scan_ts").alias("valid_from"),
            F.min(when(~is_own_version, col("scan_ts"))).alias("valid_to"),
            count_if(is_own_version).alias("num_records"),
        )
        .select(
            "address", "version", "holder.*", "valid_from", "valid_to", "num_records"
        )
    )


def identity_groups(scans: DataFrame) -> DataFrame:
    """Group names that are transitively connected by shared addresses and so may be the same device."""
    named_scans = _filter_known_models(scans).filter(col("name") != "")
    name_addresses = materialize(named_scans.select("name", "address").distinct())

    # Linking each name to one representative per address gives the same components as linking all pairs.
    names_with_address = name_addresses.filter(all_not_null("address"))
    representatives = names_with_address.groupBy("address").agg(
        F.min("name").alias("hub")
    )
    edges = join_on(names_with_address, representatives, ["address"]).select(
        "name", "hub"
    )
    components = connected_components(edges).toDF("name", "component")

    labelled_df = join_on(name_addresses, components, ["name"], "left")
    labelled_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "name"))
    )
    group_stats = labelled_df.groupBy("component").agg(
        F.min("name").alias("group_name"),
        count_distinct("name").alias("group_size"),
        count_distinct("address").alias("num_addresses"),
    )
    members = labelled_df.select("name", "component").distinct()
    return join_on(members, group_stats, ["component"]).drop("component")


def _filter_known_models(scans: DataFrame) -> DataFrame:
    return scans.withColumn("model", enum_name("model")).filter(
        ~col("model").isin("", "Unknown")
    )
