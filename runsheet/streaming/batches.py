"""Streaming reads of staging tables and exactly-once micro-batch processing."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runsheet.model.table import Table
from runsheet.sources.files import HadoopFileSystem
from runsheet.sources.table_folder import Load

# Split a large backlog into micro-batches so that a failure reprocesses at most one of them.
BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as '1 minute'.

    If ``every`` is unset, the stream processes all available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, Load], None]
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch with the ``Load`` that should identify its writes.

        Spark replays an unfinished batch with the same batch ID, and the warehouse skips tables
        that have already committed it. A new checkpoint produces a new load source, so its
        batches are not mistaken for replays.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, Load(f"stream {query_id}", batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()


def read_table_stream(
    spark: SparkSession, path: str, table: Table, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the Parquet file or folder at ``path`` as a stream with the table's schema."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(
            f"there is no Parquet file or folder to stream at {path}"
        )
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Spark can stream a single file only if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))
