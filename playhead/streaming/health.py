"""Continuous alerting on the stream of poll outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playhead.functions.clock import (
    calendar_date,
    timestamp_ntz_literal,
    minutes_interval,
)
from playhead.functions.columns import all_not_null
from playhead.operators.alerts import DEFAULT_ALERT_RULES, AlertRules
from playhead.operators.health import interrupted_playback
from playhead.operators.keyed import union_by_name
from playhead.operators.polls import flatten_snapshots
from playhead.sources.landed import drop_seen_rows
from playhead.sources.outbox import AlertOutbox
from playhead.sources.tables import CommitMarkers
from playhead.sources.warehouse import Warehouse
from playhead.streaming.base import StreamJob, serialize_watermarks, advance_watermark


class AlertStream(StreamJob):
    """Appends device alerts to the outbox, maintaining streak and cooldown state across batches.

    Late outcomes are counted on arrival. ``seen_outcomes`` is used to deduplicate outcomes that
    are redelivered in a later batch.
    """

    name = "device_alerts"

    def __init__(
        self, warehouse: Warehouse, rules: AlertRules = DEFAULT_ALERT_RULES
    ) -> None:
        super().__init__(warehouse)
        self.outbox = AlertOutbox(warehouse, rules)
        self.output = self.outbox.alerts
        self.seen = warehouse.table("seen_outcomes", partition_by="date")

    def prepare(self, outcomes: DataFrame) -> DataFrame:
        return outcomes.filter(all_not_null("ok"))

    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        self.outbox.apply(drop_seen_rows(batch_df, self.seen), markers)
        self.seen.append(
            batch_df.select("seq", "ts", calendar_date("ts").alias("date")).distinct(),
            markers,
        )


class InterruptionStream(StreamJob):
    """Appends failures that occurred while a device was playing to ``interruptions``.

    Either stream may run ahead of the other. A failure is buffered until the poll watermark reaches
    its timestamp, and a poll is retained while a future failure could still match it.
    ``lateness_minutes`` extends both periods.
    """

    name = "interruptions"

    def __init__(
        self, warehouse: Warehouse, within_minutes: int = 10, lateness_minutes: int = 0
    ) -> None:
        super().__init__(warehouse)
        self.output = warehouse.table("interruptions")
        self.waiting = warehouse.table("interruption_candidates")
        self.within_minutes = within_minutes
        self.lateness_minutes = lateness_minutes

    def prepare(self, device_polls: DataFrame, outcomes: DataFrame) -> DataFrame:
        common_cols = ("seq", "ts", "device_name")
        poll_events = flatten_snapshots(device_polls).select(
            *common_cols,
            "title",
            lit(True).alias("is_poll"),
            (col("state") == "Playing").alias("matters"),
        )
        outcome_events = outcomes.select(
            *common_cols,
            "error",
            lit(False).alias("is_poll"),
            (~col("ok")).alias("matters"),
        )
        return union_by_name([poll_events, outcome_events])

    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        if self.waiting.has(markers):
            return
        ts, is_poll = col("ts"), col("is_poll")
        max_times = batch_df.agg(
            F.max(when(is_poll, ts)).alias("poll_time"),
            F.max(when(~is_poll, ts)).alias("outcome_time"),
        ).first()
        watermarks = {
            name: advance_watermark(self.waiting, name, max_ts)
            for name, max_ts in max_times.asDict().items()
        }
        lateness = minutes_interval(self.lateness_minutes)
        is_ready = ts <= timestamp_ntz_literal(watermarks["poll_time"]) - lateness
        can_match = ts >= timestamp_ntz_literal(
            min(watermarks.values())
        ) - lateness - minutes_interval(self.within_minutes)

        new_events = batch_df.filter(col("matters") & all_not_null("device_name")).drop(
            "matters"
        )
        events = union_by_name([new_events, self.waiting.read_if_exists()]).distinct()
        self._flag(events.filter(is_poll | is_ready), markers)
        pending_events = events.filter(when(is_poll, can_match).otherwise(~is_ready))
        self.waiting.replace(
            pending_events, {**markers, **serialize_watermarks(**watermarks)}
        )

    def finish(self) -> DataFrame:
        markers = {f"{self.name}_finished": self.waiting.marks[self.name]}
        events = self.waiting.read()
        if not events.filter("NOT is_poll").isEmpty():
            self._flag(events, markers)
            self.waiting.replace(events.filter("is_poll"), markers)
        return self.result()

    def _flag(self, events: DataFrame, markers: CommitMarkers) -> None:
        failures = drop_seen_rows(events.filter("NOT is_poll"), self.output)
        interruptions = interrupted_playback(
            failures, events.filter("is_poll"), self.within_minutes
        )
        self.output.append(interruptions, markers)
