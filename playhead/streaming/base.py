"""Base class and watermark helpers for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playhead.sources.folders import Folder
from playhead.sources.tables import CommitMarkers, Table
from playhead.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and output in a warehouse.

    Spark may replay a micro-batch after a restart. Every write is tagged with the batch ID and
    state is written last, so reprocessing a batch is idempotent.
    """

    name: str
    output: Table

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine, filter and project the input streams using only stateless transformations."""

    @abstractmethod
    def process(self, batch_df: DataFrame, markers: CommitMarkers) -> None:
        """Process one micro-batch of the prepared stream, tagging each write with ``markers``."""

    def result(self) -> DataFrame:
        """Return the current output."""
        return self.output.read()

    def finish(self) -> DataFrame:
        """Flush any buffered rows and return the final output. Call only once the input has ended permanently."""
        return self.result()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"3 minutes"``; by default, process all available data and stop."""
        checkpoint_dir = Folder(self.warehouse.spark, self.warehouse.path("progress"))
        if self.name in self.output.marks and not checkpoint_dir.has(self.name):
            # Without the checkpoint, batch IDs would restart at zero and be skipped as already committed.
            raise FileNotFoundError(
                f"{checkpoint_dir / self.name} is missing, but the job has written output"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, {self.name: batch_id})
            )
            .option("checkpointLocation", checkpoint_dir / self.name)
            .trigger(**trigger)
            .start()
        )


def advance_watermark(
    table: Table, name: str, event_time: datetime | None = None
) -> datetime:
    """Return the later of ``event_time`` and the watermark stored in the table's commit markers."""
    stored_watermark = (
        datetime.fromisoformat(table.marks[name])
        if name in table.marks
        else datetime.min
    )
    return max(stored_watermark, event_time or stored_watermark)


def serialize_watermarks(**watermarks: datetime) -> CommitMarkers:
    """Serialize watermarks as commit markers that :func:`advance_watermark` can read."""
    return {
        name: watermark.isoformat(timespec="microseconds")
        for name, watermark in watermarks.items()
    }
