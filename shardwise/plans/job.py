"""A keyed batch job: read, map, shard, sort, reduce, write."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shardwise.operators.counters import Counted, Counters, resolve_stage_output
from shardwise.operators.grouping import Combine, Combiner
from shardwise.operators.layout import KeyOrder, Layout, Partitioner
from shardwise.operators.mapping import Mapper, combine_records, map_records
from shardwise.operators.records import as_struct
from shardwise.operators.reducing import Reducer, reduce_records
from shardwise.operators.sizing import limit_task_size
from shardwise.operators.skipping import map_or_skip
from shardwise.settings import QUARANTINE_DIR, JobRefused, Settings
from shardwise.sources.datasets import check_output, read_inputs, write_output
from shardwise.sources.formats import PARQUET, Format
from shardwise.sources.text import TextFormat

MapStep = Callable[[DataFrame, Settings], DataFrame | Counted]
ReduceStep = Callable[[GroupedData, Settings], DataFrame | Counted]


@dataclass(frozen=True)
class Input:
    """A named input of a multi-input job, with its own format and mapper."""

    name: str
    paths: str | Sequence[str]
    input_format: Format
    mapper: Mapper | MapStep | None = None


@dataclass(frozen=True)
class Job:
    """A job definition. Every stage is optional; an unset stage passes records through.

    The mapper and reducer each support two forms. A DataFrame function runs in the JVM, where
    Spark applies predicate pushdown and partial aggregation before the shuffle. A ``Mapper`` or
    ``Reducer`` runs arbitrary Python code. The forms can be mixed. A function that updates
    counters returns a ``Counted``.

    An error in a ``Mapper`` fails the job unless ``mapred.skip.out.dir`` is set to a new
    directory. In that case, failed records are quarantined there and the job continues.

    Attributes:
        keys: The key columns of the mapped records. The remaining columns form the value.
        mapper: A ``Mapper``, or a function ``(records, settings) -> DataFrame``.
        combiner: A Python function for map-side aggregation before the shuffle; see ``Combine``.
        reducer: A ``Reducer``, or a function ``(grouped, settings) -> DataFrame`` that preserves
            the key columns.
        shards: The number of output shards. Defaults to ``mapred.reduce.tasks``. If neither is
            set, Spark chooses the number of shuffle partitions.
        partitioner: Assigns each key to a shard; see ``Layout``.
        key_order: The sort order of keys within a shard; see ``Layout``.
        value_order: The secondary sort order within a key, for a Python reducer or in the output.
        settings: String settings available to every stage and both formats.
        input_format: The format that ``run`` reads.
        output_format: The format that ``run`` writes.
        mapped_schema: The expected mapper output schema. If set, a mismatch raises ``JobRefused``.
        output_schema: The expected reducer output schema, validated in the same way.
    """

    keys: Sequence[str]
    mapper: Mapper | MapStep | None = None
    combiner: Combiner | None = None
    reducer: Reducer | ReduceStep | None = None
    shards: int | None = None
    partitioner: Partitioner | None = None
    key_order: KeyOrder | None = None
    value_order: Sequence[Column | str] = ()
    settings: Mapping[str, str | None] = field(default_factory=dict)
    input_format: Format = TextFormat()
    output_format: Format = TextFormat()
    mapped_schema: StructType | str | None = None
    output_schema: StructType | str | None = None

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise JobRefused(f"keys must be a list of column names, not {self.keys!r}")

    def configured(self, settings: Mapping[str, str | None]) -> "Job":
        """Return a copy of this job with ``settings`` applied as overrides."""
        return replace(self, settings={**self.settings, **settings})

    def transform(
        self, records: DataFrame, counters: Counters | None = None
    ) -> DataFrame:
        """Return the output for ``records``. Partition *n* contains shard *n* in its final order.

        Evaluation is lazy, except that stages that update counters or skip records run eagerly.
        """
        return self._reduce(self._map(records, counters), counters)

    def write(
        self,
        records: DataFrame,
        output: str,
        *,
        inputs: str | Sequence[str] = (),
        overwrite: bool = False,
        counters: Counters | None = None,
    ) -> None:
        """Write the job's output for ``records``, one file per shard; see ``write_output``."""
        has_native_reducer = self.reducer is not None and not isinstance(
            self.reducer, Reducer
        )
        with limit_task_size(records) if has_native_reducer else nullcontext():
            result = self.transform(records, counters)
            settings = Settings(self.settings)
            write_output(
                result,
                output,
                self.output_format,
                settings,
                inputs=inputs,
                overwrite=overwrite,
            )

    def run(
        self,
        spark: SparkSession,
        inputs: str | Sequence[str] | None = None,
        output: str | None = None,
        *,
        overwrite: bool = False,
        counters: Counters | None = None,
    ) -> None:
        """Read ``inputs``, run the job and write ``output``. Paths default to the job settings."""
        settings = Settings(self.settings)
        inputs = settings.inputs if inputs is None else inputs
        output = settings.output if output is None else output
        check_output(spark, output, inputs, overwrite)
        records = read_inputs(spark, inputs, self.input_format, settings)
        self.write(
            records, output, inputs=inputs, overwrite=overwrite, counters=counters
        )

    def run_joined(
        self,
        spark: SparkSession,
        inputs: Sequence[Input],
        output: str,
        *,
        overwrite: bool = False,
        counters: Counters | None = None,
    ) -> None:
        """Run a reduce-side join, using each input's format and mapper instead of the job's.

        The reducer receives the union of all mapped inputs. Each value has an ``input`` column
        naming its source, followed by the columns of all mappers, ordered by input name. Columns
        that its own mapper does not produce are null.
        """
        settings = Settings(self.settings)
        by_name = {source.name: source for source in inputs}
        if not inputs or len(by_name) < len(inputs):
            raise JobRefused("a joined run needs inputs, each with a name of its own")
        for source in inputs:
            check_output(spark, output, source.paths, overwrite)
        mapped_dfs = []
        for name, source in sorted(by_name.items()):
            job = replace(self, mapper=source.mapper, combiner=None)
            if QUARANTINE_DIR in settings:
                job = job.configured(
                    {QUARANTINE_DIR: f"{settings[QUARANTINE_DIR]}/{name}"}
                )
            records = read_inputs(spark, source.paths, source.input_format, settings)
            mapped_dfs.append(
                job._map(records, counters).select(lit(name).alias("input"), "*")
            )
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), mapped_dfs
        )
        replace(self, mapper=None).write(
            unioned, output, overwrite=overwrite, counters=counters
        )

    def _layout(self) -> Layout:
        settings = Settings(self.settings)
        num_shards = settings.shards if self.shards is None else self.shards
        return Layout(num_shards, self.partitioner, self.key_order, settings.sorts_keys)

    def _map(self, records: DataFrame, counters: Counters | None) -> DataFrame:
        settings = Settings(self.settings)
        combine = Combine(self.keys, self.combiner) if self.combiner else None
        if not isinstance(self.mapper, Mapper):
            stage_output = self.mapper(records, settings) if self.mapper else records
            mapped = resolve_stage_output(stage_output, counters)
        elif QUARANTINE_DIR in settings:
            check_output(
                records.sparkSession, settings[QUARANTINE_DIR], (), overwrite=False
            )
            mapped, failed = map_or_skip(
                records, self.mapper, settings=settings, counters=counters
            )
            write_output(failed, settings[QUARANTINE_DIR], PARQUET)
        else:
            return map_records(
                records,
                self.mapper,
                combine=combine,
                settings=settings,
                counters=counters,
                keep_layout=False,
            )
        if combine is None:
            return mapped
        return combine_records(mapped, combine, settings=settings, counters=counters)

    def _reduce(self, mapped: DataFrame, counters: Counters | None) -> DataFrame:
        """Run the reduce stage. A DataFrame reducer aggregates cluster-wide before sharding."""
        settings = Settings(self.settings)
        layout = self._layout()
        reduced = mapped = _validate_schema(mapped, self.mapped_schema)
        if isinstance(self.reducer, Reducer):
            reduced = reduce_records(
                mapped,
                self.keys,
                self.reducer,
                layout=layout,
                value_order=self.value_order,
                settings=settings,
                counters=counters,
            )
            return _validate_schema(reduced, self.output_schema)
        if self.reducer:
            reduced = resolve_stage_output(
                self.reducer(mapped.groupBy(*self.keys), settings), counters
            )
        if layout.shards is not None or self.reducer is None:
            reduced = layout.place(reduced, self.keys, settings)
        if layout.sort or self.value_order:
            reduced = layout.sort_keys(reduced, self.keys, then=self.value_order)
        return _validate_schema(reduced, self.output_schema)


def _validate_schema(df: DataFrame, expected: StructType | str | None) -> DataFrame:
    if (
        expected is not None
        and df.schema.simpleString() != as_struct(expected).simpleString()
    ):
        raise JobRefused(
            f"a stage gives {df.schema.simpleString()}, but {expected} is declared"
        )
    return df
