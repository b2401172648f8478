"""Whole-file input for small files, with one record per file."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from shardwise.functions.paths import strip_scheme
from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.settings import Settings
from shardwise.sources.formats import Format
from shardwise.sources.listing import list_files, estimate_read_tasks
from shardwise.sources.task_files import open_file


class WholeFileFormat(Format):
    """Reads each file's ``path`` and raw ``content``, without decoding or decompression."""

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        files = list_files(spark, paths)
        repartitioned = files.repartition(estimate_read_tasks(files), "path")
        return read_contents(repartitioned.withColumn("name", strip_scheme("path")))


def read_contents(files: DataFrame) -> DataFrame:
    """Read each listed file's ``content`` without a shuffle, returning its ``name`` as ``path``."""

    def read_partition(rows: Iterator[tuple], context: Context) -> Records:
        for name, path in rows:
            with open_file(path, unpack=()) as stream:
                yield name, stream.read()

    return run_callback(
        files.select("name", "path"), read_partition, "path string, content binary"
    )
