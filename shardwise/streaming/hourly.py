"""Hourly totals by event time, with late records routed to a side output."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from shardwise.functions.numbers import (
    WIDE_DECIMAL_TYPE,
    to_bigint_checked,
    to_wide_decimal,
)
from shardwise.functions.times import hour_start
from shardwise.sources.datasets import write_once
from shardwise.sources.stored_table import StoredTable
from shardwise.streaming.base import BATCHES_PER_REWRITE, StreamJob, merge_batch

_SCHEMA = f"input_path string, hour_start timestamp_ntz, cnt bigint, total {WIDE_DECIMAL_TYPE}"


class HourlyTotalsStream(StreamJob):
    """Maintains the row count and sum of ``v`` per input path and hour of ``written_at``.

    Records with a null event time, or that arrive more than ``max_delay`` after it, are written to
    the ``diverted`` directory instead. Lateness depends only on a record's own timestamps. With a
    watermark, one producer's clock skew could cause other producers' records to be silently dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: datetime.timedelta = datetime.timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.diverted = f"{folder}/diverted"
        self._max_delay = max_delay
        self._totals = StoredTable(
            spark, f"{folder}/totals", _SCHEMA, _sum_hourly_totals, BATCHES_PER_REWRITE
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self._totals.read().withColumn("total", to_bigint_checked(col("total")))

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        written_at = col("written_at")
        is_late = written_at.isNull() | (
            col("arrived_at") - written_at > self._max_delay
        )
        write_once(batch_df.filter(is_late), f"{self.diverted}/batch={batch_id}")
        increments = batch_df.filter(~is_late).select(
            "input_path",
            hour_start(written_at).alias("hour_start"),
            expr("1L AS cnt"),
            to_wide_decimal("v").alias("total"),
        )
        merge_batch(self._totals, increments, batch_id)


def _sum_hourly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("input_path", "hour_start").agg(
        F.sum("cnt").alias("cnt"), F.sum("total").alias("total")
    )
