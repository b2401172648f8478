"""Streaming word count, updated incrementally as text arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardwise.jobs.counting.word_count import count_words
from shardwise.sources.stored_table import StoredTable
from shardwise.streaming.base import BATCHES_PER_REWRITE, StreamJob


class WordCountStream(StreamJob):
    """Maintains the count ``cnt`` of each ``word`` in a stream of ``line`` rows.

    The stored table is the only state: each batch's counts are added to it exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = StoredTable(
            spark,
            f"{folder}/counts",
            "word string, cnt bigint",
            _sum_word_counts,
            BATCHES_PER_REWRITE,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.apply("stream", count_words(batch_df), sequence=batch_id)


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
