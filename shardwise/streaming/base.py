"""Shared streaming components: a file source, checkpointing and an exactly-once table sink."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shardwise.session import overridden
from shardwise.sources.stored_table import StoredTable

# A batch writes only the keys that it changed. The table is compacted after this many batches.
BATCHES_PER_REWRITE = 16

# Streaming state grows with key cardinality, so store it on disk rather than on the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from ``folder``, oldest first, about ``batch_bytes`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``folder``.

    Running the same type of job on the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process ``stream`` in the background until the returned query is stopped."""
        return self._resume(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._resume(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform ``stream`` and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of all batches processed so far."""

    def _resume(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with overridden(stream.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.trigger(**trigger).start()


def merge_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into ``table``, unless it is a replay of an already committed batch."""
    if not table.apply("stream", batch_df, sequence=batch_id):
        # Force evaluation: stateful operators commit their state only if the batch is computed.
        batch_df.write.format("noop").mode("append").save()
