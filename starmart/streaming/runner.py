"""Read a feed as a file stream and run checkpointed streaming jobs over it.

Spark replays the last micro-batch after a failure, so every job's `apply` is idempotent.
No job uses a watermark: corrections can arrive arbitrarily late and must never be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.feeds import Feed
from starmart.storage.files import PARQUET_SUFFIX
from starmart.storage.table import StoredTable

BATCHES_PER_COMPACTION = 16


def read_feed_stream(
    spark: SparkSession, feed: Feed, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive in `folder`, with the same column types as `Feed.read`.

    The files must match the feed's `file_schema`, including `feedRow`, because arrival order is not meaningful.
    """
    reader = spark.readStream.schema(feed.file_schema).option(
        "pathGlobFilter", f"*{PARQUET_SUFFIX}"
    )
    # By default, Spark ignores a file that is a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return feed.conform(reader.parquet(folder))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the `foreachBatch` function that writes its micro-batches to `tables`."""

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    tables: Sequence[StoredTable]
    output_mode: str = "append"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, compacting periodically so a game's rows do not fragment across many small files."""
        self.apply(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self.tables:
                table.compact()

    def start(self, checkpoint_location: str, **trigger_options) -> StreamingQuery:
        """Start the query, or resume from a checkpoint on shared storage. `trigger_options` are passed to Spark."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.process
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.option("checkpointLocation", checkpoint_location).start()

    def catch_up(self, checkpoint_location: str) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        query = self.start(checkpoint_location, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the streaming query id from within `apply`. It is stable across restarts from the same checkpoint."""
    return (
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        or "manual"
    )
