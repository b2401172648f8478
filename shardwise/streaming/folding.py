"""Streaming aggregation with a user-defined mapper and fold, keeping one state value per key."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shardwise.operators.callbacks import Context, Records
from shardwise.operators.grouping import Combine, KeyedRecords
from shardwise.operators.mapping import Mapper, map_records
from shardwise.operators.records import as_struct
from shardwise.operators.reducing import Fold, fold_combiner, fold_non_null
from shardwise.sources.stored_table import StoredTable
from shardwise.streaming.base import BATCHES_PER_REWRITE, StreamJob, merge_batch

_BATCH, _PARTIAL = "_batch", "_partial"


class FoldStream(StreamJob):
    """Maintains a running aggregate per key by folding the values of the mapped records.

    The fold must be associative and commutative, as in ``fold_by_key``. It runs map-side first, so
    a key's state is updated from a few partial aggregates regardless of its record count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mapper: Mapper,
        keys: Sequence[str],
        fold: Fold,
    ):
        super().__init__(spark, folder)
        self._mapper = mapper
        self._keys = list(keys)
        self._fold = fold
        self._schema = as_struct(mapper.schema).toNullable()
        self._values = StructType(
            [field for field in self._schema if field.name not in keys]
        )
        table_schema = StructType(list(self._schema)).add(_BATCH, "long")
        self._table = StoredTable(
            spark, f"{folder}/folded", table_schema, self._latest, BATCHES_PER_REWRITE
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        partials = map_records(
            stream, _PartialFoldMapper(self._mapper, self._keys, self._fold)
        )
        updates = partials.groupBy(*self._keys).applyInPandasWithState(
            _make_state_updater(self._schema, self._keys, self._fold),
            outputStructType=self._schema,
            stateStructType=self._schema,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        return updates.writeStream.outputMode("update").foreachBatch(self._store_batch)

    def result(self) -> DataFrame:
        return self._table.read().select(*self._schema.names)

    def _store_batch(self, updates: DataFrame, batch_id: int) -> None:
        merge_batch(self._table, updates.withColumn(_BATCH, lit(batch_id)), batch_id)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._values.names, _BATCH), _BATCH).alias("_latest")
        return (
            versions.groupBy(*self._keys).agg(latest).select(*self._keys, "_latest.*")
        )


class _PartialFoldMapper(Mapper):
    """Maps and pre-aggregates within a task, emitting each key with its pickled partial aggregate.

    Records are pickled because the state operator passes rows as pandas columns, which would coerce
    64-bit integers to floats if any value is null.
    """

    def __init__(self, mapper: Mapper, keys: Sequence[str], fold: Fold):
        mapped_schema = as_struct(mapper.schema)
        self.schema = StructType([mapped_schema[key] for key in keys]).add(
            _PARTIAL, "binary"
        )
        self._mapper = mapper
        self._keyed = KeyedRecords(mapped_schema, keys)
        self._key_places = [mapped_schema.names.index(key) for key in keys]
        self._combine = Combine(keys, fold_combiner(fold))

    def run(self, records: Iterator[tuple], context: Context) -> Records:
        mapped_records = self._mapper.run(records, context)
        for record in self._keyed.combine(mapped_records, self._combine, context):
            yield *(record[index] for index in self._key_places), pickle.dumps(record)


def _make_state_updater(
    schema: StructType, keys: Sequence[str], fold: Fold
) -> Callable:
    keyed = KeyedRecords(schema, keys)

    def update_state(
        group_key: tuple, partials: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        acc = state.getOption
        for pdf in partials:
            for record in map(pickle.loads, pdf[_PARTIAL]):
                values = [
                    keyed.value_of(row) for row in (acc, record) if row is not None
                ]
                acc = keyed.record(keyed.key_of(record), fold_non_null(fold, values))
        state.update(tuple(acc))
        yield pd.DataFrame([acc], columns=schema.names, dtype=object)

    return update_state
