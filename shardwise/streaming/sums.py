"""Deduplicated running sums per key over a stream with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from shardwise.functions.numbers import (
    WIDE_DECIMAL_TYPE,
    to_bigint_checked,
    to_wide_decimal,
)
from shardwise.sources.stored_table import StoredTable
from shardwise.streaming.base import BATCHES_PER_REWRITE, StreamJob, merge_batch

_SCHEMA = f"k string, n_records bigint, total {WIDE_DECIMAL_TYPE}"


class DistinctSumStream(StreamJob):
    """Maintains the count of distinct records and the sum of their values per key.

    Rows are deduplicated on ``pair_id``, ``k`` and ``v`` without a watermark, so the state on the
    executors' disks grows with the number of distinct records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sums = StoredTable(
            spark, f"{folder}/sums", _SCHEMA, _sum_by_key, BATCHES_PER_REWRITE
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deduplicated = stream.select("pair_id", "k", "v").dropDuplicates()
        return deduplicated.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self._sums.read().withColumn("total", to_bigint_checked(col("total")))

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.select(
            "k", expr("1L AS n_records"), to_wide_decimal("v").alias("total")
        )
        merge_batch(self._sums, increments, batch_id)


def _sum_by_key(sums: DataFrame) -> DataFrame:
    return sums.groupBy("k").agg(
        F.sum("n_records").alias("n_records"), F.sum("total").alias("total")
    )
