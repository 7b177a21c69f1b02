"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.session import fallback_settings, is_local_mode, get_task_slots

# Keep state off-heap and checkpoint only each batch's changes. Session config takes precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming job.

    A job restarted with the same shared `progress` directory resumes from its checkpoint. With an
    interval such as `every="1 minute"` it runs until stopped; without one it processes the
    available input and terminates.
    """

    progress: str
    every: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a copy of this run that checkpoints under the subdirectory `name`."""
        return replace(self, progress=f"{self.progress}/{name}")

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `write_batch` on each micro-batch's new or updated rows. Batches may be replayed."""
        return self._start(
            stream, stream.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def append_to(
        self, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(stream, writer.partitionBy(*partition_by))

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.progress}/checkpoint")
        spark = stream.sparkSession
        settings = dict(STATE_SETTINGS)
        if is_local_mode(spark):
            # Each partition opens a state store, and AQE cannot coalesce stateful partitions.
            settings["spark.sql.shuffle.partitions"] = str(get_task_slots(spark))
        with fallback_settings(spark, settings):
            return writer.trigger(**trigger).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def with_optional_watermark(
    stream: DataFrame, event_time_col: str, horizon: str | None
) -> DataFrame:
    """Apply a watermark of `horizon`, if set, so Spark can evict old state and drop late rows."""
    return stream.withWatermark(event_time_col, horizon) if horizon else stream
