"""Incremental ingestion of polls into the play log. Cost scales with the number of polls, not the log size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, explode, least, lit

from playhead.functions.clock import calendar_date
from playhead.operators import pauses, polls
from playhead.operators.keyed import broadcast_if_small, join_on, union_by_name
from playhead.operators.samples import filter_active_plays, align_plays_schema
from playhead.runtime import materialize
from playhead.schemas import PLAYS_V1
from playhead.sources.keyed_table import BucketedTable
from playhead.sources.landed import drop_seen_rows
from playhead.sources.loads import Load
from playhead.sources.play_log import CURRENT_GENERATION, PlayLog, append_plays
from playhead.sources.tables import CommitMarkers, Table
from playhead.sources.warehouse import Warehouse

# Maps each feed to its `source` column value in the log.
FEED_SOURCES = {"device_polls": "device", "account_polls": "account"}


class Collector:
    """Appends candidate rows to a play log, skipping already ingested rows and repeated pauses.

    ``last_kept`` is an index over the log that stores the latest row per device and user, and the dates on which
    they have rows. Most pause checks need only that row. For late-arriving data, only the surrounding dates are read.
    The index stays in sync with the log regardless of which job wrote to it, and is rebuilt after a rewrite.
    """

    def __init__(self, warehouse: Warehouse, log: PlayLog) -> None:
        self.log = log
        self.last_kept = BucketedTable(
            warehouse, "_over_".join(["last_kept", *log.landed_names])
        )

    def append(
        self,
        candidates: DataFrame,
        load: CommitMarkers,
        sources: Iterable[str] = FEED_SOURCES.values(),
    ) -> None:
        """Deduplicate the materialized ``candidates``, drop repeated pauses, and append the rest in one write."""
        if self.log.table.has(load):
            return
        new_plays = self.log.not_yet_appended(candidates).withColumn(
            "generation", lit(CURRENT_GENERATION)
        )
        self.log.append(
            pauses.merge_sources(new_plays, self._history_for(candidates), sources),
            load,
        )

    def update_index(self) -> None:
        """Sync the ``last_kept`` index with the current state of the log."""
        index = self.last_kept.table
        log_state = self.log.state
        if log_state.items() <= index.marks.items():
            return
        load = {**log_state, "update": index.version + 1}
        if self.log.is_one_append_after(index.marks):
            self.last_kept.upsert(
                pauses.get_latest_rows(self.log.read_last_append()),
                pauses.merge_last_rows,
                load,
            )
        else:
            self.last_kept.replace(pauses.get_latest_rows(self.log.read()), None, load)

    def _history_for(self, candidates: DataFrame) -> DataFrame | None:
        if not self.log.table.exists:
            return _build_pause_history(candidates, self.log.read_if_exists())
        self.update_index()
        spans = broadcast_if_small(materialize(pauses.pause_spans(candidates)))
        index_rows = materialize(
            join_on(
                self.last_kept.read(self.last_kept.buckets_of(spans)),
                spans,
                ["device_name"],
            )
        )
        is_late = col("last.ts") >= col("since")
        previous_date = array_max(
            F.filter("dates", lambda day: day < calendar_date("since"))
        )
        dates_in_range = F.filter(
            "dates",
            lambda day: day.between(
                least(previous_date, calendar_date("since")), calendar_date("until")
            ),
        )
        (dates,) = (
            index_rows.filter(is_late)
            .select(explode(dates_in_range))
            .agg(collect_set("col"))
            .first()
        )
        return materialize(
            pauses.pause_history(
                union_by_name([index_rows.select("last.*"), self.log.read(dates)]),
                spans,
            )
        )


def collect_feeds(warehouse: Warehouse, log: PlayLog, *loads: Load) -> None:
    """Append new polls from one or both feeds, dropping idle samples and repeated pauses.

    All feeds are committed in a single final write, so an interrupted run cannot leave one ahead of the others.
    """
    commit_markers = {load.name: load.number for load in loads}
    new_polls_by_feed = {load.name: load.unseen_by(log.table) for load in loads}
    if log.table.has(commit_markers):
        return
    normalized = materialize(polls.normalize_feeds(**new_polls_by_feed))
    if "account_polls" in commit_markers:
        set_aside_malformed(
            warehouse.table("malformed_polls"), normalized, commit_markers
        )
    Collector(warehouse, log).append(
        polls.get_candidate_plays(normalized),
        commit_markers,
        [FEED_SOURCES[feed] for feed in commit_markers],
    )


def collect_first_generation(log: Table, load: Load, device: str) -> None:
    """Append a device's new polls to a v1 log, which has no device model column or media type inference."""
    new_polls = load.unseen_by(log).filter(col("name") == device)
    if log.has(load.mark):
        return
    candidates = materialize(filter_active_plays(polls.parse_device_polls(new_polls)))
    combined = union_by_name(
        [
            candidates.withColumn("is_new", lit(True)),
            _build_pause_history(candidates, log.read_if_exists()),
        ]
    )
    append_plays(
        log,
        pauses.suppress_device_pauses(combined)
        .filter("is_new")
        .select(*PLAYS_V1.names),
        load.mark,
    )


def set_aside_malformed(table: Table, checked: DataFrame, load: CommitMarkers) -> None:
    """Quarantine malformed rows from normalized or classified polls in ``table``, skipping those already there."""
    if not table.has(load):
        table.append(drop_seen_rows(polls.malformed_polls(checked), table), load)


def _build_pause_history(
    candidates: DataFrame, existing_plays: DataFrame | None
) -> DataFrame | None:
    if existing_plays is None:
        return None
    spans = broadcast_if_small(materialize(pauses.pause_spans(candidates)))
    return materialize(pauses.pause_history(align_plays_schema(existing_plays), spans))
