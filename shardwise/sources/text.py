"""Text files: UTF-8 lines that end in LF, CR or CRLF. Malformed bytes are read as U+FFFD."""

import codecs
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from shardwise.functions.lines import format_record
from shardwise.functions.paths import source_file_path, strip_scheme
from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.settings import SEPARATOR, Settings
from shardwise.sources.formats import (
    Format,
    split_into_scans,
    shard_writer,
    strict_reader,
)
from shardwise.sources.hadoop import HadoopFormat
from shardwise.sources.listing import list_entries, resolve_paths
from shardwise.sources.offsets import read_line_splits
from shardwise.sources.task_files import COMPRESSORS, open_file
from shardwise.workspace import materialize

# File suffixes from which Spark's reader infers a compression codec (case-insensitive).
CODEC_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

_TEXT_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.TextOutputFormat"


@dataclass(frozen=True)
class TextFormat(Format):
    """Reads each line into a ``line`` column; writes each record as one unquoted line.

    Shard *n* is written as ``part-r-<n>`` using the job's compression settings. Null fields are
    omitted along with their separators, and all-null records are skipped.

    Attributes:
        separator: The output field delimiter. Defaults to the job's setting, or a tab if unset.
        folder_by: A column to partition the output by, omitted from the lines. Spark names the
            files in each subdirectory. Record order is preserved only if sorted by it first.
        empty_files: Whether to write files for empty shards.
        unpack: The suffixes of the input files to decompress.
    """

    separator: str | None = None
    folder_by: str | None = None
    empty_files: bool = False
    unpack: Sequence[str] = CODEC_SUFFIXES

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        return read_lines(spark, paths, self.unpack).select("line")

    def write(self, df: DataFrame, path: str, settings: Settings) -> None:
        separator = (
            settings.get(SEPARATOR, "\t") if self.separator is None else self.separator
        )
        fields = [
            col(name).cast("string") for name in df.columns if name != self.folder_by
        ]
        line = format_record(*fields, separator=separator).alias("_line")
        records = df.filter(coalesce(*fields).isNotNull())
        if self.folder_by:
            writer = shard_writer(records.select(line, self.folder_by)).partitionBy(
                self.folder_by
            )
            writer.text(path, compression=settings.codec or "none")
        else:
            output_format = HadoopFormat(
                "line string, nothing void",
                output_class=_TEXT_OUTPUT,
                empty_files=self.empty_files,
            )
            output_format.write(records.select(line, lit(None)), path, settings)


def read_lines(
    spark: SparkSession, patterns: Sequence[str], unpack: Sequence[str] = CODEC_SUFFIXES
) -> DataFrame:
    """Read each ``line`` of the matching files, with its file ``path`` and ``split`` start offset.

    Spark's native reader strips a leading BOM (U+FEFF) and applies its own rules for hidden and
    compressed files. It is used for input paths where that has no effect, which is the common case;
    Python tasks read the rest. Either way, a split's lines stay in order within one partition.
    """
    paths = resolve_paths(spark, patterns)
    entries = list_entries(spark, paths)
    incompatible = _find_incompatible_inputs(entries, unpack)
    split_start = col("_metadata.file_block_start")
    scans = [
        strict_reader(spark)
        .text(scan_paths)
        .select(source_file_path(), split_start, make_valid_utf8("value"))
        for scan_paths in split_into_scans(
            [path for i, path in enumerate(paths) if i not in incompatible]
        )
    ]
    if incompatible:
        files = entries.filter(
            entries.input.isin(incompatible) & entries.visible & (entries.length > 0)
        )
        lines = read_line_splits(materialize(files), unpack)
        scans.append(lines.select(strip_scheme("path"), "split", "line"))
    return reduce(DataFrame.union, scans).toDF("path", "split", "line")


def _find_incompatible_inputs(entries: DataFrame, unpack: Sequence[str]) -> set[int]:
    def is_incompatible(path: str, length: int | None, visible: bool) -> bool:
        name = posixpath.basename(path)
        if not visible:
            return name.startswith("_") and ("=" in name or "metadata" in name)
        if name.endswith("._COPYING_"):
            return True
        is_compressed = name.endswith(tuple(unpack))
        if length and is_compressed != name.lower().endswith(CODEC_SUFFIXES):
            return True
        if not length or is_compressed and not name.endswith(tuple(COMPRESSORS)):
            return False
        with open_file(path, unpack) as stream:
            return stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

    def check_partition(rows: Iterator[tuple], context: Context) -> Records:
        flagged_inputs = set()
        for input_index, *entry in rows:
            if input_index not in flagged_inputs and is_incompatible(*entry):
                flagged_inputs.add(input_index)
                yield (input_index,)

    incompatible_df = run_callback(
        entries.hint("rebalance"), check_partition, "input int"
    )
    return {row.input for row in incompatible_df.collect()}
