"""User-defined file formats implemented in Python."""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardwise.filesystem import qualify_path
from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.settings import Settings
from shardwise.sources.formats import Format
from shardwise.sources.listing import list_files, estimate_read_tasks
from shardwise.sources.task_files import (
    GZIP_SUFFIX,
    create_file,
    open_file,
    write_in_tasks,
)


class PythonFormat(Format):
    """Base class for formats that decode or encode one file at a time.

    Subclasses declare the ``schema`` of decoded records and implement ``decode``, ``encode`` or
    both. Non-empty files are distributed across tasks and streamed. Files are never split.
    """

    schema: StructType | str
    suffix = ""

    def decode(self, stream: BinaryIO, settings: Settings) -> Records:
        """Yield the records of one file. ``*.gz`` files are decompressed automatically."""
        raise NotImplementedError

    def encode(
        self, records: Iterator[tuple], stream: BinaryIO, settings: Settings
    ) -> None:
        """Write the records of one shard. Output is compressed if ``suffix`` ends in ``.gz``."""
        raise NotImplementedError

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        def decode_files(files: Iterator[tuple], context: Context) -> Records:
            for (path,) in files:
                with open_file(path) as stream:
                    yield from self.decode(stream, context.settings)

        files = list_files(spark, paths).filter("length > 0")
        repartitioned = files.repartition(estimate_read_tasks(files), "path").select(
            "path"
        )
        return run_callback(repartitioned, decode_files, self.schema, settings)

    def write(self, df: DataFrame, path: str, settings: Settings) -> None:
        output_dir = qualify_path(df.sparkSession, path)

        def encode_shard(records: Iterator[tuple]) -> None:
            part_path = (
                f"{output_dir}/part-{TaskContext.get().partitionId():05d}{self.suffix}"
            )
            with create_file(part_path, pack=part_path.endswith(GZIP_SUFFIX)) as stream:
                self.encode(records, stream, settings)

        write_in_tasks(df, output_dir, encode_shard)
