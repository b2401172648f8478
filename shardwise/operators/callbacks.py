"""Run user-defined Python callbacks on each partition, streaming rows through Arrow."""

import enum
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shardwise.operators.counters import COUNTER_SCHEMA, Counters
from shardwise.operators.records import RecordType
from shardwise.settings import NO_SETTINGS, Settings
from shardwise.workspace import checkpoint, materialize

_INCREMENT = "_increment"
_MAX_PENDING_COUNTERS = 10_000

Records = Iterable[Sequence]


class Context:
    """Gives user code runtime access to the job's settings and counters."""

    def __init__(self, settings: Settings):
        self.settings = settings
        self._pending: Counter[tuple[str, str]] = Counter()

    def count(
        self, group: str | enum.Enum, name: str | None = None, amount: int = 1
    ) -> None:
        """Increment a counter identified by a group and name, or by an enum member."""
        if name is None:
            group, name = type(group).__name__, group.name
        self._pending[group, name] += amount

    def take_counts(self, min_counters: int = 0) -> list[tuple[str, str, int]]:
        """Return and clear the pending counts if at least ``min_counters`` counters are pending."""
        if len(self._pending) < min_counters:
            return []
        pending, self._pending = self._pending, Counter()
        return [(group, name, amount) for (group, name), amount in pending.items()]


class _NoOpCounterContext(Context):
    """A context that discards increments, used when counters were not requested."""

    def count(
        self, group: str | enum.Enum, name: str | None = None, amount: int = 1
    ) -> None:
        pass


def run_callback(
    df: DataFrame,
    callback: Callable[[Iterator[tuple], Context], Records],
    schema: StructType | str,
    settings: Settings = NO_SETTINGS,
    counters: Counters | None = None,
    keep_layout: bool = True,
) -> DataFrame:
    """Call ``callback`` once with each non-empty partition's rows and return the emitted records.

    Partitioning and row order are preserved. The result is lazy unless ``counters`` is given, in
    which case the stage is materialized eagerly so records and counts come from one execution. If
    ``keep_layout`` is false, storage is columnar, so records and counts can be read independently.
    """
    input_type = RecordType(df.schema)
    output_type = RecordType(schema)

    def process_batches(
        batches: Iterator[pa.RecordBatch], context: Context
    ) -> Iterator[pa.RecordBatch]:
        rows = input_type.from_batches(batches)
        if (first_row := next(rows, None)) is not None:
            yield from output_type.to_batches(
                callback(chain([first_row], rows), context)
            )

    if counters is None:
        return df.mapInArrow(
            lambda batches: process_batches(batches, _NoOpCounterContext(settings)),
            output_type.schema.toNullable(),
        )

    persist = checkpoint if keep_layout else materialize
    materialized_df = persist(
        _emit_with_counts(df, process_batches, output_type.schema, settings)
    )
    is_counter_row = col(_INCREMENT).isNotNull()
    counters.add(materialized_df.where(is_counter_row).select(f"{_INCREMENT}.*"))
    return materialized_df.where(~is_counter_row).drop(_INCREMENT)


def _emit_with_counts(
    df: DataFrame, process_batches: Callable, schema: StructType, settings: Settings
) -> DataFrame:
    """Return the emitted records interleaved with rows containing only a counter increment."""
    counter_record_type = RecordType(COUNTER_SCHEMA)
    combined_schema = StructType(
        [*schema.toNullable(), StructField(_INCREMENT, counter_record_type.schema)]
    )
    arrow_schema = to_arrow_schema(combined_schema)
    *field_types, increment_type = arrow_schema.types

    def to_counter_batches(counts: Records) -> Iterator[pa.RecordBatch]:
        for batch in counter_record_type.to_batches(counts):
            null_columns = [
                pa.nulls(batch.num_rows, field_type) for field_type in field_types
            ]
            yield pa.record_batch(
                [*null_columns, batch.to_struct_array()], schema=arrow_schema
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        context = Context(settings)
        for batch in process_batches(batches, context):
            null_increments = pa.nulls(batch.num_rows, increment_type)
            yield pa.record_batch(
                [*batch.columns, null_increments], schema=arrow_schema
            )
            yield from to_counter_batches(context.take_counts(_MAX_PENDING_COUNTERS))
        yield from to_counter_batches(context.take_counts())

    return df.mapInArrow(process_partition, combined_schema)
