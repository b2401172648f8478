"""Operators that apply a user-defined Python reducer or fold to each key's values."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.operators.counters import Counters
from shardwise.operators.grouping import Combine, Combiner, Groups, KeyedRecords
from shardwise.operators.layout import Layout
from shardwise.operators.mapping import combine_records
from shardwise.operators.records import RecordType
from shardwise.settings import NO_SETTINGS, Settings

ReduceFunction = Callable[[Any, Iterator, Context], Records | None]
Fold = Callable[[Any, Any], Any]

_KEY, _EMIT_NO = "_key", "_emit_no"


class Reducer:
    """A Python reducer that may keep state across the keys of one shard.

    Subclasses declare their output ``schema``. Each shard gets its own copy of the instance.
    Every method may yield records, return a list of records or return ``None``.
    """

    schema: StructType | str

    def setup(self, context: Context) -> Records | None:
        """Called once before the first key of a shard."""

    def reduce(self, key: Any, values: Iterator, context: Context) -> Records | None:
        """Called once per key with a single-pass iterator over its values."""
        raise NotImplementedError

    def cleanup(self, context: Context) -> Records | None:
        """Called once after the last key of a shard."""

    def run(self, groups: Groups, context: Context) -> Records:
        """Process a whole shard. Override this to control iteration over the keys and values."""
        yield from self.setup(context) or ()
        for key, values in groups:
            yield from self.reduce(key, values, context) or ()
        yield from self.cleanup(context) or ()


class _FunctionReducer(Reducer):
    def __init__(self, schema: StructType | str, func: ReduceFunction):
        self.schema = schema
        self.reduce = func


def reducer(schema: StructType | str) -> Callable[[ReduceFunction], Reducer]:
    """Return a decorator wrapping ``(key, values, context) -> records`` as a stateless ``Reducer``.

    Each key is reduced independently, so the reducer can use the whole cluster regardless of the
    shard count. Only its output is shuffled into the shards.
    """
    return partial(_FunctionReducer, schema)


def reduce_records(
    df: DataFrame,
    keys: Sequence[str],
    key_reducer: Reducer,
    *,
    layout: Layout = Layout(),
    value_order: Sequence[Column | str] = (),
    settings: Settings = NO_SETTINGS,
    counters: Counters | None = None,
) -> DataFrame:
    """Call a Python reducer once per key. The output follows ``layout`` and keeps emission order.

    Keys are grouped by Spark's external sort and values are streamed, so no group has to fit in
    memory. A single call still reads all values for its key, so combine first if keys are skewed.
    """
    is_stateless = isinstance(key_reducer, _FunctionReducer)
    if is_stateless and layout.partitions_per_shard(df.sparkSession) > 1:
        tagged_df = reduce_records(
            df,
            keys,
            _tag_with_key(key_reducer, df.select(*keys).schema),
            value_order=value_order,
            settings=settings,
            counters=counters,
        )
        partitioned_df = layout.place(tagged_df, [_KEY], settings)
        return layout.sort_keys(partitioned_df, [_KEY], then=[_EMIT_NO]).drop(
            _KEY, _EMIT_NO
        )

    keyed = KeyedRecords(df.schema, keys)

    def reduce_partition(rows: Iterator[tuple], context: Context) -> Records:
        return key_reducer.run(keyed.groups(rows), context)

    sorted_df = layout.sort_keys(
        layout.place(df, keys, settings), keys, then=value_order
    )
    return run_callback(
        sorted_df, reduce_partition, key_reducer.schema, settings, counters
    )


def fold_non_null(fold: Fold, values: Iterable) -> Any:
    """Fold the non-null values into one, or return ``None`` if there are none."""
    non_null = (value for value in values if value is not None)
    return reduce(fold, non_null, next(non_null, None))


def fold_combiner(fold: Fold) -> Combiner:
    """Create a combiner that applies ``fold_non_null``."""
    return lambda key, values, context: [fold_non_null(fold, values)]


def fold_by_key(df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Fold each key's values into one row using an associative, commutative Python function.

    The fold needs no initial value and never receives a null. It runs map-side first, so only
    partial aggregates are shuffled.
    """
    keyed = KeyedRecords(df.schema, keys)

    @reducer(df.schema.toNullable())
    def merge(key: Any, partials: Iterator, context: Context) -> Records:
        return [keyed.record(key, fold_non_null(fold, partials))]

    return reduce_records(
        combine_records(df, Combine(keys, fold_combiner(fold))), keys, merge
    )


def _tag_with_key(key_reducer: Reducer, key_schema: StructType) -> Reducer:
    """Prefix each emitted record with its key and index, for later partitioning and sorting."""
    output_type = RecordType(key_reducer.schema)
    key_type = key_schema if len(key_schema) > 1 else key_schema[0].dataType
    tag_fields = StructField(_KEY, key_type), StructField(_EMIT_NO, LongType())

    @reducer(StructType([*tag_fields, *output_type.schema]))
    def reduce_and_tag(key: Any, values: Iterator, context: Context) -> Records:
        emitted = output_type.capture(key_reducer.reduce(key, values, context) or ())
        return ((key, index, *record) for index, record in enumerate(emitted))

    return reduce_and_tag
