"""Upserts of the latest value per key, handling late, duplicate and out-of-order writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shardwise.functions.times import week_start
from shardwise.sources.datasets import write_once
from shardwise.sources.stored_table import StoredTable
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path, split_by

_SCHEMA = "k string, v bigint, written_at timestamp_ntz, pair_id bigint"


class LatestValueTable:
    """A persisted last-write-wins table. Writes are ordered by timestamp, record ID and value.

    A null value deletes its key. The tombstone stays in the table, hidden from readers, so that a
    late-arriving older write cannot restore the key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, f"{path}/table", _SCHEMA, _get_latest_records)
        self.quarantine = f"{path}/quarantine"

    def load(self, batch_id: str, writes: DataFrame) -> bool:
        """Upsert a batch, quarantining null-key writes. Return ``False`` if already applied."""
        write_once(writes.filter("k IS NULL"), f"{self.quarantine}/load={batch_id}")
        valid_writes = writes.filter("k IS NOT NULL").select(
            "k", "v", "written_at", "pair_id"
        )
        return self._table.apply(batch_id, valid_writes)

    def read(self) -> DataFrame:
        """Return the latest record for each key, excluding deleted keys."""
        return self._table.read().filter("v IS NOT NULL")


def upsert_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``text_pairs`` in batches by arrival week and return the latest value for each key."""
    table = LatestValueTable(spark, new_temp_path(spark, "latest-values"))
    writes = load_table(spark, data_dir, "text_pairs")
    for week, batch in split_by(
        writes.withColumn("week", week_start(col("arrived_at"))), "week"
    ):
        table.load(week.isoformat(), batch)
    return table.read()


def _get_latest_records(writes: DataFrame) -> DataFrame:
    latest_record = F.max(struct("written_at", "pair_id", "v")).alias("winner")
    return writes.groupBy("k").agg(latest_record).select("k", "winner.*")
