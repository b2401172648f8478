"""Skipping of bad records, so a job can finish when its Python mapper fails on some of them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from shardwise.operators.callbacks import Context, Records
from shardwise.operators.counters import Counters
from shardwise.operators.mapping import Mapper, map_records
from shardwise.operators.records import RecordType
from shardwise.settings import NO_SETTINGS, JobRefused, Settings
from shardwise.workspace import materialize

_FAILURE = "_failure"


def map_or_skip(
    df: DataFrame,
    record_mapper: Mapper,
    *,
    settings: Settings = NO_SETTINGS,
    counters: Counters | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run a mapper and return its output and the failed records as separate DataFrames.

    Each failed row holds the original ``record`` and its ``error``; any partial output for it is
    discarded. The mapper runs eagerly and once, so each record either succeeds or fails, even with
    task retries. An error in ``setup`` or ``cleanup`` is not tied to a record and fails the job.
    """
    if type(record_mapper).run is not Mapper.run:
        raise JobRefused("a mapper that pulls its own records cannot have them skipped")
    skipping_mapper = _SkippingMapper(record_mapper, df.schema)
    result_df = materialize(
        map_records(df, skipping_mapper, settings=settings, counters=counters)
    )
    failed = result_df[_FAILURE].isNotNull()
    return result_df.filter(~failed).drop(_FAILURE), result_df.filter(failed).select(
        f"{_FAILURE}.*"
    )


class _SkippingMapper(Mapper):
    """Wraps a mapper, adding a failure column that is null on success. Failures have null output."""

    def __init__(self, inner: Mapper, input_schema: StructType):
        self._inner = inner
        self._input = RecordType(input_schema)
        self._output = RecordType(inner.schema)
        failure_schema = (
            StructType().add("record", input_schema).add("error", StringType())
        )
        self.schema = self._output.schema.toNullable().add(_FAILURE, failure_schema)

    def run(self, records: Iterator[tuple], context: Context) -> Records:
        null_output = (None,) * len(self._output.schema)
        yield from self._sound(self._inner.setup(context))
        for record in records:
            [original] = self._input.capture([record])
            try:
                emitted = list(self._sound(self._inner.map(record, context)))
            except Exception as error:
                emitted = [(*null_output, (original, repr(error)))]
            yield from emitted
        yield from self._sound(self._inner.cleanup(context))

    def _sound(self, emitted: Records | None) -> Iterator[tuple]:
        return ((*record, None) for record in self._output.capture(emitted or ()))
