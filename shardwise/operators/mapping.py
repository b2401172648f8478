"""Operators that map each record to zero or more records without a shuffle."""

from collections import namedtuple
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode
from pyspark.sql.types import StructType

from shardwise.functions.text import words
from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.operators.counters import Counters
from shardwise.operators.grouping import Combine, KeyedRecords
from shardwise.settings import NO_SETTINGS, Settings

MapFunction = Callable[[tuple, Context], Records | None]


class Mapper:
    """A Python mapper that may keep state across the records of one input partition.

    Subclasses declare their output ``schema``. Each partition gets its own copy of the instance.
    Every method may yield records, return a list of records or return ``None``.
    """

    schema: StructType | str

    def setup(self, context: Context) -> Records | None:
        """Called once before the first record of a partition."""

    def map(self, record: tuple, context: Context) -> Records | None:
        """Called with each record as a named tuple. Emits it unchanged by default."""
        return [record]

    def cleanup(self, context: Context) -> Records | None:
        """Called once after the last record of a partition."""

    def run(self, records: Iterator[tuple], context: Context) -> Records:
        """Process a whole partition. Override this to control iteration over the records."""
        yield from self.setup(context) or ()
        for record in records:
            yield from self.map(record, context) or ()
        yield from self.cleanup(context) or ()


class _FunctionMapper(Mapper):
    def __init__(self, schema: StructType | str, func: MapFunction):
        self.schema = schema
        self.map = func


def mapper(schema: StructType | str) -> Callable[[MapFunction], Mapper]:
    """Return a decorator that wraps a ``(record, context) -> records`` function as a ``Mapper``."""
    return partial(_FunctionMapper, schema)


def map_records(
    df: DataFrame,
    record_mapper: Mapper,
    *,
    combine: Combine | None = None,
    settings: Settings = NO_SETTINGS,
    counters: Counters | None = None,
    keep_layout: bool = True,
) -> DataFrame:
    """Run a Python mapper over every non-empty partition of ``df``.

    Spark cannot prune columns or push filters down through Python, so select and filter first.
    ``combine`` is applied in the same pass, before the records leave the Python worker. For
    ``keep_layout``, see ``run_callback``.
    """
    column_names = df.columns
    keyed = KeyedRecords(record_mapper.schema, combine.keys) if combine else None

    def map_partition(rows: Iterator[tuple], context: Context) -> Records:
        record_class = namedtuple("Record", column_names, rename=True)
        emitted = record_mapper.run(map(record_class._make, rows), context)
        return keyed.combine(emitted, combine, context) if combine else emitted

    return run_callback(
        df, map_partition, record_mapper.schema, settings, counters, keep_layout
    )


def combine_records(
    df: DataFrame,
    combine: Combine,
    *,
    settings: Settings = NO_SETTINGS,
    counters: Counters | None = None,
) -> DataFrame:
    """Apply a combiner within each partition of already keyed records."""
    keyed = KeyedRecords(df.schema, combine.keys)

    def combine_partition(rows: Iterator[tuple], context: Context) -> Records:
        return keyed.combine(rows, combine, context)

    return run_callback(
        df, combine_partition, df.schema.toNullable(), settings, counters
    )


def key_by(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Map each record to a ``(k, v)`` pair."""
    return df.select(key.alias("k"), value.alias("v"))


def explode_words(
    df: DataFrame, text_col: str, *cols: str, numbered: bool = False
) -> DataFrame:
    """Explode ``text_col`` into one row per ``word``, keeping the columns in ``cols``.

    If ``numbered`` is set, also add ``pos``, the word's 1-based position in the text.
    """
    if not numbered:
        return df.select(*cols, explode(words(text_col)).alias("word"))
    exploded_df = df.select(*cols, posexplode(words(text_col)).alias("pos", "word"))
    return exploded_df.withColumn("pos", col("pos") + 1)
