"""Trigger, checkpoint and micro-batch handling shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.runtime.files import Location
from riskloom.runtime.scratch import scratch_scope


@dataclass(frozen=True)
class StreamingJob:
    """A stream with its sink configured. ``read`` returns the output written so far."""

    writer: DataStreamWriter
    folder: Location
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new input every ``interval`` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: object) -> StreamingQuery:
        checkpoint = self.folder / "progress"
        return (
            self.writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and a change id that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch-{batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)
