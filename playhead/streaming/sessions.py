"""Streaming sessionization of the play log. Each session is emitted once it is closed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from playhead.functions.clock import (
    calendar_date,
    timestamp_ntz_literal,
    minutes_interval,
)
from playhead.functions.columns import is_true
from playhead.operators.keyed import broadcast_if_small, join_on, union_by_name
from playhead.operators.samples import filter_active_plays
from playhead.operators.sessions import (
    DEFAULT_RULES,
    SessionRules,
    assign_session_ids,
    session_fragments,
    summarize_sessions,
)
from playhead.runtime import materialize
from playhead.sources.tables import CommitMarkers
from playhead.sources.warehouse import Warehouse
from playhead.streaming.base import StreamJob, serialize_watermarks, advance_watermark

OPEN, CLOSED = "open", "closed"


class SessionStream(StreamJob):
    """Stores the fragments of open and closed sessions, and appends closed sessions to ``closed_sessions``.

    Sessions are closed by a watermark that lags the batch's event time by ``lateness_minutes``. That
    event time is the median of the devices' latest timestamps, and a single-device batch closes only
    that device's sessions, so clock skew on one device does not affect the others.

    A sample is late only if it could change a closed session with the same media key. Late samples are
    buffered in ``late_plays`` until :meth:`settle` is called. The output has no ``session_id`` column.
    """

    name = "sessions"

    def __init__(
        self,
        warehouse: Warehouse,
        rules: SessionRules = DEFAULT_RULES,
        lateness_minutes: int = 0,
    ) -> None:
        super().__init__(warehouse)
        self.output = warehouse.table("closed_sessions")
        self.fragments = warehouse.table(
            "session_fragments", partition_by="status", gather=False
        )
        self.late = warehouse.table("late_plays")
        self.rules = rules
        self.lateness = timedelta(minutes=lateness_minutes)
        self.longest_gap = timedelta(minutes=max(rules.gaps))

    def prepare(self, plays: DataFrame) -> DataFrame:
        return filter_active_plays(plays)

    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        self._emit()
        if self.fragments.has(markers):
            return
        device_ranges = batch_df.groupBy("device_name").agg(
            F.min("ts").alias("oldest"), F.max("ts").alias("newest")
        )
        min_ts, median_ts, max_ts, num_devices, device_name = device_ranges.agg(
            F.min("oldest"),
            percentile_approx("newest", 0.5),
            F.max("newest"),
            count("*"),
            F.max("device_name"),
        ).first()
        if min_ts and min_ts < advance_watermark(self.fragments, "closed_before"):
            batch_df = self._without_late(batch_df, min_ts, markers)

        watermark = median_ts - self.lateness if median_ts else datetime.min
        is_closed = self._is_over(watermark) & (
            lit(num_devices > 1) | col("device_name").eqNullSafe(device_name)
        )
        event_times = {"closed_before": watermark, "newest": max_ts}
        watermarks = serialize_watermarks(
            **{
                name: advance_watermark(self.fragments, name, ts)
                for name, ts in event_times.items()
            }
        )
        open_fragments = self.fragments.read([OPEN]) if self.fragments.exists else None
        fragments = self._sorted_out(
            union_by_name([session_fragments(batch_df, self.rules), open_fragments]),
            is_closed,
        )
        self.fragments.replace_partitions(fragments, [OPEN], {**markers, **watermarks})
        self._emit()

    def settle(self) -> None:
        """Merge the buffered late samples and recompute the affected sessions.

        This rewrites the fragments and output tables, so run it periodically while the query is stopped.
        """
        self._emit()
        merged_batch_id = self.fragments.marks.get("settled", -1)
        latest_batch_id = self.fragments.marks.get(self.name, -1)
        if (
            self.late.marks.get(self.name, -1) <= merged_batch_id
            or latest_batch_id <= merged_batch_id
        ):
            return
        late_plays = self.late.read().filter(
            col("batch").between(merged_batch_id + 1, latest_batch_id)
        )
        session_window = Window.partitionBy(*self.rules.key, "session_id")
        is_closed = count_if(col("status") == OPEN).over(session_window) == 0
        fragments = self._sorted_out(
            union_by_name(
                [session_fragments(late_plays, self.rules), self.fragments.read()]
            ),
            is_closed,
        )
        self.fragments.replace(
            fragments,
            {"settled": latest_batch_id, "settled_as": self.fragments.version + 1},
        )
        self._emit()

    def finish(self) -> DataFrame:
        self._emit()
        final_watermark = (
            advance_watermark(self.fragments, "newest")
            + self.longest_gap
            + timedelta.resolution
        )
        markers = {
            "finished": self.fragments.marks[self.name],
            **serialize_watermarks(closed_before=final_watermark),
        }
        self.fragments.replace_partitions(
            self.fragments.read([OPEN]).withColumn("status", lit(CLOSED)),
            [OPEN],
            markers,
        )
        self.settle()
        return self.result()

    def _without_late(
        self, batch_df: DataFrame, min_ts: datetime, markers: CommitMarkers
    ) -> DataFrame:
        """Buffer late samples and return the rest. Reads fragments only from the days the batch could affect."""
        key_cols = self.rules.key
        is_before_watermark = col("ts") < timestamp_ntz_literal(
            advance_watermark(self.fragments, "closed_before")
        )
        candidate_keys = broadcast_if_small(
            materialize(
                batch_df.filter(is_before_watermark).select(*key_cols).distinct()
            )
        )
        recent_fragments = self.fragments.read([CLOSED]).filter(
            col("day") >= (min_ts - self.longest_gap).date()
        )
        session_ends = (
            join_on(recent_fragments, candidate_keys, key_cols, "left_semi")
            .groupBy(*key_cols)
            .agg(F.max("session_end").alias("closed_at"))
        )
        is_late = is_true(
            is_before_watermark & (col("ts") <= col("closed_at") + self.longest_gap)
        )
        flagged = materialize(
            join_on(batch_df, session_ends, key_cols, "left").select(
                *batch_df.columns, is_late.alias("is_late")
            )
        )
        if not (late_plays := flagged.filter("is_late")).isEmpty():
            self.late.append(
                late_plays.select(
                    *batch_df.columns, lit(markers[self.name]).alias("batch")
                ),
                markers,
            )
        return flagged.filter("NOT is_late")

    def _is_over(self, watermark: datetime) -> Column:
        """Return whether the watermark has passed the next session's start, or the session's end plus the longest gap."""
        key_window = Window.partitionBy(*self.rules.key)
        last_started_id = F.max(
            when(
                col("session_start") < timestamp_ntz_literal(watermark),
                col("session_id"),
            )
        )
        open_until = F.max("session_end").over(key_window) + minutes_interval(
            max(self.rules.gaps)
        )
        return is_true(col("session_id") < last_started_id.over(key_window)) | (
            open_until < timestamp_ntz_literal(watermark)
        )

    def _sorted_out(self, fragments: DataFrame, is_closed: Column) -> DataFrame:
        status = when(is_closed, CLOSED).otherwise(OPEN)
        return assign_session_ids(fragments, self.rules).withColumns(
            {"day": calendar_date("session_end"), "status": status}
        )

    def _emit(self) -> None:
        """Sync the output with the latest fragments commit. Also recovers from a crash between the two writes."""
        markers = {**self.fragments.marks, "fragments": self.fragments.version}
        if self.fragments.exists and not self.output.has(markers):
            sessions = summarize_sessions(
                self.fragments.read_last_write().filter(col("status") == CLOSED),
                self.rules,
            )
            write = (
                self.output.replace
                if markers.get("settled_as") == self.fragments.version
                else self.output.append
            )
            write(sessions.drop("session_id"), markers)
