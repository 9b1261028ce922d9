"""A session table maintained incrementally by merging each load."""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    sequence,
)

from playhead.functions.clock import calendar_date, minutes_interval
from playhead.functions.columns import digest, is_true
from playhead.operators.keyed import (
    broadcast_if_small,
    cluster_by_key,
    join_on,
    last_per_key,
    union_by_name,
)
from playhead.operators.samples import filter_active_plays
from playhead.operators.sessions import DEFAULT_RULES, SessionRules, sessionize
from playhead.runtime import materialize
from playhead.schemas import SESSIONS
from playhead.sources.keyed_table import BucketedTable
from playhead.sources.loads import Load
from playhead.sources.play_log import append_plays
from playhead.sources.warehouse import Warehouse


class LiveSessions:
    """A persisted play log and its sessions, both partitioned by date.

    A late-arriving sample can extend, merge, split or renumber sessions, but only those with the same
    media key that end no more than one session gap before it. Each load recomputes only those sessions,
    reads only their dates, and continues numbering from the preceding session. To support this, ``heads``
    stores the latest session per key. This state is keyed by a hash of the media key, so the raw key
    strings appear only in samples and sessions.

    Sessions below the minimum watch time are also stored, because they consume session IDs. A session
    has one row per media type, all with the same ``run_start`` and ``run_end``.
    """

    def __init__(
        self, warehouse: Warehouse, rules: SessionRules = DEFAULT_RULES
    ) -> None:
        self.log = warehouse.table("live_sessions/log", partition_by="play_date")
        self.sessions = warehouse.table(
            "live_sessions/sessions", partition_by="end_date"
        )
        self.heads = BucketedTable(
            warehouse, "live_sessions/heads_by_digest", ["key_digest"]
        )
        self.rules = rules
        self._key_digest = digest(*rules.key)

    def read(self) -> DataFrame:
        """Return the current sessions that meet the minimum watch time."""
        meets_min_watch_time = col("watch_time_seconds") >= self.rules.min_watch_seconds
        return (
            self.sessions.read()
            .filter(meets_min_watch_time)
            .select(*self.rules.scope, *SESSIONS.names)
        )

    def apply(self, load: Load) -> None:
        """Ingest a load. After an interrupted run, this resumes at the first uncommitted write."""
        append_plays(self.log, load.unseen_by(self.log), load.mark)
        if not self.sessions.exists:
            self.sessions.replace(
                _sessionize_with_run_bounds(self.log.read(), self.rules), load.mark
            )
        elif not self.sessions.has(load.mark):
            self._update_heads()
            self._merge(load)

    def _update_heads(self) -> None:
        version_lag = self.sessions.version - self.heads.table.marks.get("sessions", 0)
        sessions_df = (
            self.sessions.read_last_write()
            if version_lag == 1
            else self.sessions.read()
        )
        updates_df = sessions_df.select(
            self._key_digest.alias("key_digest"), "session_id", "run_end"
        )
        self.heads.upsert(
            updates_df.withColumn("version", lit(self.sessions.version)),
            lambda df: last_per_key(df, ["key_digest"], ["run_end", "version"]),
            {"sessions": self.sessions.version},
        )

    def _merge(self, load: Load) -> None:
        new_plays = filter_active_plays(load.unseen_by(self.sessions))
        affected_keys = materialize(
            new_plays.groupBy(self._key_digest.alias("key_digest")).agg(
                F.min("ts").alias("first_new")
            )
        )
        latest_sessions = self.heads.read(self.heads.buckets_of(affected_keys)).toDF(
            "key_digest", "last_id", "last_end", "version"
        )
        affected_keys = materialize(
            affected_keys.join(latest_sessions, "key_digest", "left")
        )

        reopened_df = materialize(self._reopened_by(affected_keys))
        earliest_reopened = reopened_df.groupBy(
            self._key_digest.alias("key_digest")
        ).agg(F.min("run_start").alias("start"), F.min("session_id").alias("first_id"))
        earliest_reopened = broadcast_if_small(materialize(earliest_reopened))
        restart_points = affected_keys.join(
            earliest_reopened, "key_digest", "left"
        ).select(
            "key_digest",
            least("start", "first_new").alias("restart"),
            coalesce(col("first_id") - 1, "last_id", lit(0)).alias("ids_before"),
        )

        play_dates = _collect_distinct_dates(
            new_plays.select(array(calendar_date("ts"))).union(
                reopened_df.select(_date_range("run_start", "run_end"))
            )
        )
        recomputed_df = materialize(
            self._sessions_from(restart_points, play_dates).select(*reopened_df.columns)
        )

        changed_dates = _find_changed_dates(reopened_df, recomputed_df)
        existing_df = self.sessions.read(changed_dates).withColumn(
            "key_digest", self._key_digest
        )
        unaffected_df = existing_df.join(
            earliest_reopened, "key_digest", "left"
        ).filter(~is_true(col("run_end") >= col("start")))
        merged_df = union_by_name(
            [
                unaffected_df.select(*recomputed_df.columns),
                recomputed_df.filter(col("end_date").isin(changed_dates)),
            ]
        )
        self.sessions.replace_partitions(merged_df, changed_dates, load.mark)

    def _reopened_by(self, affected_keys: DataFrame) -> DataFrame:
        """Return the stored sessions that end no more than one session gap before their key's first new sample."""
        lookback_start = col("first_new") - minutes_interval(max(self.rules.gaps))
        keys_to_reopen = affected_keys.withColumn("reach", lookback_start).filter(
            "last_end >= reach"
        )
        existing_df = self.sessions.read(
            _collect_distinct_dates(
                keys_to_reopen.select(_date_range("reach", "last_end"))
            )
        )
        return (
            existing_df.withColumn("key_digest", self._key_digest)
            .transform(
                join_on,
                broadcast_if_small(keys_to_reopen.select("key_digest", "reach")),
                ["key_digest"],
            )
            .filter("run_end >= reach")
            .select(*existing_df.columns)
        )

    def _sessions_from(
        self, restart_points: DataFrame, play_dates: list[date]
    ) -> DataFrame:
        """Recompute each key's sessions from its ``restart`` timestamp, offsetting session IDs by ``ids_before``."""
        log_df = self.log.read(play_dates)
        samples = cluster_by_key(log_df, self.rules.key).withColumn(
            "key_digest", self._key_digest
        )
        samples = join_on(samples, restart_points, ["key_digest"]).filter(
            "ts >= restart"
        )
        # The offset is constant per key, so adding it to the scope keeps the grouping and avoids a second join.
        sessions = _sessionize_with_run_bounds(
            samples,
            replace(self.rules, scope=(*self.rules.scope, "ids_before")),
            like=log_df,
        )
        return sessions.withColumn("session_id", col("session_id") + col("ids_before"))


def _sessionize_with_run_bounds(
    plays: DataFrame, rules: SessionRules, like: DataFrame | None = None
) -> DataFrame:
    session_window = Window.partitionBy(*rules.key, "session_id")
    return (
        sessionize(plays, replace(rules, min_watch_seconds=-math.inf), like)
        .withColumns(
            {
                "run_start": F.min("session_start").over(session_window),
                "run_end": F.max("session_end").over(session_window),
            }
        )
        .withColumn("end_date", calendar_date("run_end"))
    )


def _date_range(start_col: str, end_col: str) -> Column:
    return sequence(calendar_date(start_col), calendar_date(end_col))


def _collect_distinct_dates(date_arrays_df: DataFrame) -> list[date]:
    """Collect the distinct dates from a DataFrame with a single array column."""
    return (
        date_arrays_df.toDF("dates")
        .select(explode("dates"))
        .agg(collect_set("col"))
        .first()[0]
    )


def _find_changed_dates(existing_df: DataFrame, recomputed_df: DataFrame) -> list[date]:
    signed_df = union_by_name(
        [
            existing_df.withColumn("sign", lit(-1)),
            recomputed_df.withColumn("sign", lit(1)),
        ]
    )
    diff_df = (
        signed_df.groupBy("end_date", digest(*recomputed_df.columns))
        .agg(F.sum("sign").alias("net"))
        .filter("net <> 0")
    )
    return diff_df.agg(collect_set("end_date")).first()[0]
