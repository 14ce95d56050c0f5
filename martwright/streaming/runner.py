"""Base class for streaming jobs that read files from a landing folder."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martwright.sources.raw import SCHEMAS
from martwright.sources.warehouse import Warehouse
from martwright.streaming.sinks import BATCH_ID, ChangeLog


class StreamJob(ABC):
    """Incrementally updates the table `name` from a stream of the raw table `feed`.

    The checkpoint and state are stored in the warehouse so that they are always kept, copied or deleted with the tables.
    """

    name: str
    feed: str
    logs: Sequence[ChangeLog] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations, which emit the changed rows in each micro-batch."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `changes`. Must be idempotent, even after a partially completed attempt."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.warehouse.read(self.name).drop(BATCH_ID)

    def fold(self) -> None:
        """Compact the job's change logs. Run this periodically while the stream is stopped."""
        for log in self.logs:
            log.fold()

    def watch(self, folder: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive under `folder`."""
        reader = self.warehouse.spark.readStream
        if files_per_batch:
            reader.option("maxFilesPerTrigger", files_per_batch)
        return self._scan(reader, folder)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Run a batch every `trigger_interval`, or by default stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.warehouse.path(self.name)}/_progress"
        ).start()

    def _scan(self, reader: DataStreamReader, folder: str) -> DataFrame:
        return reader.schema(SCHEMAS[self.feed]).parquet(
            folder, recursiveFileLookup=True
        )
