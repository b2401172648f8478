"""The file format interface and its implementation for Spark data sources."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shardwise.filesystem import get_fs_and_path, rename
from shardwise.functions.paths import source_file_path
from shardwise.settings import JobRefused, Settings
from shardwise.sources.listing import resolve_paths

SCHEMA_FILE = "_schema"

_FILE_SOURCES = ("parquet", "orc", "json", "csv", "text", "xml", "avro")
# A file with no records contains at most a header or a schema.
_MAX_EMPTY_FILE_BYTES = 1 << 14


class Format:
    """Base class for file formats. A format may support reading, writing or both."""

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        """Read records from ``paths``. Each path is read as many times as it is listed."""
        raise JobRefused(f"{type(self).__name__} is not an input format")

    def write(self, df: DataFrame, path: str, settings: Settings) -> None:
        """Write each non-empty partition of ``df`` as one file, in order, to a new directory."""
        raise JobRefused(f"{type(self).__name__} is not an output format")


@dataclass(frozen=True)
class SparkFormat(Format):
    """A Spark data source: ``parquet``, ``orc``, ``json``, ``csv`` or a registered custom source.

    Reading requires an explicit ``schema``; it is never inferred from files or partition
    directories. If set, ``path_column`` adds a column with each record's source file path.
    """

    name: str
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    path_column: str | None = None

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        if self.schema is None:
            raise JobRefused(f"reading {self.name} needs a declared schema")
        reader = strict_reader(spark).format(self.name).schema(self.schema)
        reader = reader.options(**self._options(settings))
        if self.name not in _FILE_SOURCES:
            return reader.load(list(paths))
        reader = reader.option(
            "pathGlobFilter", self.options.get("pathGlobFilter", "[!_]*")
        )
        path_cols = {self.path_column: source_file_path()} if self.path_column else {}
        scans = split_into_scans(resolve_paths(spark, paths))
        return reduce(
            DataFrame.union,
            (reader.load(scan).withColumns(path_cols) for scan in scans),
        )

    def write(self, df: DataFrame, path: str, settings: Settings) -> None:
        shard_writer(df).format(self.name).options(**self._options(settings)).save(path)
        if self.name in _FILE_SOURCES:
            reader = df.sparkSession.read.format(self.name).options(
                **self._options(settings)
            )
            _hide_empty_first_part(df.sparkSession, reader.schema(df.schema), path)

    def _options(self, settings: Settings) -> dict[str, str]:
        # Forward only dotted keys: job settings such as "path" or "header" are not Spark options.
        return {name: value for name, value in settings.items() if "." in name} | dict(
            self.options
        )


PARQUET = SparkFormat("parquet")


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a recursive reader that fails on malformed records and corrupt or missing files."""
    strict_options = {
        "mode": "FAILFAST",
        "ignoreCorruptFiles": False,
        "ignoreMissingFiles": False,
    }
    return spark.read.options(recursiveFileLookup=True, **strict_options)


def split_into_scans(paths: Sequence[str]) -> list[list[str]]:
    """Split resolved ``paths`` into groups of non-overlapping, glob-escaped paths, one per scan.

    A scan deduplicates its input files, so overlapping paths need separate scans. Paths that do
    not overlap share a scan.
    """
    groups: list[tuple[dict, set]] = [({}, set())]
    for path in paths:
        parsed = PurePosixPath(path)
        for members, ancestors in groups:
            if parsed not in ancestors and members.keys().isdisjoint(
                [parsed, *parsed.parents]
            ):
                break
        else:
            groups.append((members := {}, ancestors := set()))
        members[parsed] = _escape_glob(path)
        ancestors.update(parsed.parents)
    return [list(members.values()) for members, _ in groups]


def shard_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits one file per partition, overriding the session's record limit."""
    return df.write.option("maxRecordsPerFile", 0)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _hide_empty_first_part(
    spark: SparkSession, reader: DataFrameReader, output_dir: str
) -> None:
    """Rename an empty part 0 to a hidden file if other part files exist.

    Spark writes part 0 even when it has no records. If it is the only part file, it keeps its name
    so that other readers can infer the schema.
    """
    filesystem, hadoop_path = get_fs_and_path(spark, output_dir)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
    if len(filesystem.listStatus(hadoop_path, glob_filter("part-*"))) < 2:
        return
    for status in filesystem.listStatus(hadoop_path, glob_filter("part-00000-*")):
        path = status.getPath().toString()
        if (
            status.getLen() <= _MAX_EMPTY_FILE_BYTES
            and reader.load(_escape_glob(path)).isEmpty()
        ):
            rename(spark, path, f"{output_dir}/{SCHEMA_FILE}")
