"""Streaming aggregations over the play log. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    from_json,
    lit,
)

from playhead.functions.clock import calendar_date, hour_start, time_slot_index
from playhead.operators.keyed import union_by_name
from playhead.operators.samples import filter_active_plays, latest_play
from playhead.sources.keyed_table import BucketedTable
from playhead.sources.tables import CommitMarkers
from playhead.sources.warehouse import Warehouse
from playhead.streaming.base import StreamJob


class LatestPlayStream(StreamJob):
    """Upserts the latest record for each device into ``latest_play``."""

    name = "latest_play"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.latest = BucketedTable(warehouse, "latest_play")
        self.output = self.latest.table

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays

    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        self.latest.upsert(batch_df, latest_play, markers)

    def result(self) -> DataFrame:
        return self.latest.read()


class HourlyActivityStream(StreamJob):
    """Maintains exact sample and device counts per hour and app in ``hourly_activity``.

    Distinct counts are not additive, so each batch appends its per-device counts to
    ``device_hours``. The totals for the affected hours are then recomputed from that table.
    """

    name = "hourly_activity"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.device_hours = warehouse.table("device_hours", partition_by="date")
        self.output = warehouse.table("hourly_activity", partition_by="date")

    def prepare(self, plays: DataFrame) -> DataFrame:
        return filter_active_plays(plays).select(
            calendar_date("ts").alias("date"),
            hour_start("ts").alias("hour_start"),
            "app",
            "device_name",
            "state",
        )

    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        if self.output.has(markers):
            return
        group_cols = ["date", "hour_start", "app"]
        device_counts = batch_df.groupBy(*group_cols, "device_name").agg(
            count("*").alias("num_samples"),
            count_if(col("state") == "Playing").alias("num_playing"),
        )
        self.device_hours.append(device_counts, markers)

        hour_index = time_slot_index("hour_start", 60)
        dates, hours = (
            self.device_hours.read_last_write()
            .agg(collect_set("date"), collect_set(hour_index))
            .first()
        )
        is_affected = array_contains(
            from_json(lit(str(hours)), "array<long>"), hour_index
        )
        totals = (
            self.device_hours.read(dates)
            .filter(is_affected)
            .groupBy(*group_cols)
            .agg(
                F.sum("num_samples").alias("num_samples"),
                F.sum("num_playing").alias("num_playing"),
                count_distinct("device_name").alias("num_devices"),
            )
        )
        unchanged = (
            self.output.read(dates).filter(~is_affected) if self.output.exists else None
        )
        self.output.replace_partitions(
            union_by_name([totals, unchanged]), dates, markers
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("date")
