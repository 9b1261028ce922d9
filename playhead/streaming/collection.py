"""Streaming ingestion of the device and account feeds into the play log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playhead.operators import polls
from playhead.operators.keyed import union_by_name
from playhead.runtime import run_concurrently, materialize
from playhead.schemas import ACCOUNT_POLLS, DEVICE_POLLS
from playhead.sources.collector import Collector, set_aside_malformed
from playhead.sources.play_log import PlayLog
from playhead.sources.tables import CommitMarkers
from playhead.sources.warehouse import Warehouse
from playhead.streaming.base import StreamJob


class IngestStream(StreamJob):
    """Appends every active poll to the log exactly once, even with late or duplicate deliveries.

    Polls are deduplicated against the log itself, so no separate state accumulates. Malformed
    payloads are quarantined in the ``malformed_polls`` table.
    """

    name = "ingest"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.log = PlayLog(warehouse)
        self.output = self.log.table
        self.malformed = warehouse.table("malformed_polls")

    def prepare(self, device_polls: DataFrame, account_polls: DataFrame) -> DataFrame:
        feeds = {"device": device_polls, "account": account_polls}
        return union_by_name(
            df.withColumn("source", lit(name)) for name, df in feeds.items()
        )

    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        device_polls = batch_df.filter(col("source") == "device").select(
            *DEVICE_POLLS.names
        )
        account_polls = batch_df.filter(col("source") == "account").select(
            *ACCOUNT_POLLS.names
        )
        normalized = materialize(polls.normalize_feeds(device_polls, account_polls))
        run_concurrently(
            batch_df.sparkSession,
            partial(set_aside_malformed, self.malformed, normalized, markers),
            partial(self.store, polls.get_candidate_plays(normalized), markers),
        )

    def store(self, candidates: DataFrame, markers: CommitMarkers) -> None:
        """Append the candidate plays that are not already in the log."""
        self.log.append(self.log.not_yet_appended(candidates), markers)

    def result(self) -> DataFrame:
        return self.log.read().drop("generation")


class PauseSuppressingStream(IngestStream):
    """An :class:`IngestStream` that also drops repeated pauses.

    Each pause is compared with the preceding row in the log, regardless of how old that row is,
    which job wrote it, or how late the pause arrives.
    """

    name = "suppress_pauses"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.collector = Collector(warehouse, self.log)

    def store(self, candidates: DataFrame, markers: CommitMarkers) -> None:
        self.collector.append(candidates, markers)
        self.collector.update_index()
