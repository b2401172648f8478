"""Read text lines keyed by their starting byte offset.

Spark's text source strips line endings, so offsets cannot be derived from it, and Hadoop's does
not expose a line's source file to Python. Use ``TextFormat`` unless offsets are needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract,
    rtrim,
    sequence,
    when,
)

from shardwise.settings import Settings
from shardwise.sources.formats import Format
from shardwise.sources.listing import list_files, estimate_read_tasks
from shardwise.sources.task_files import BUFFER_BYTES, GZIP_SUFFIX, open_file

SPLIT_BYTES = 128 << 20

_END_OF_FILE = (1 << 63) - 1
_CHUNK_SCHEMA = (
    "path string, split bigint, byte_offset array<bigint>, line array<binary>"
)


@dataclass(frozen=True)
class OffsetTextFormat(Format):
    """Reads ``path``, ``byte_offset`` and ``line`` from plain and compressed text files.

    Uncompressed files are read in parallel, in splits of ``split_bytes``; each line belongs to the
    split in which it starts. Offsets count bytes after decompression and before decoding.
    ``unpack`` lists the file extensions to decompress: any of ``.gz``, ``.bz2`` and ``.deflate``.
    """

    split_bytes: int = SPLIT_BYTES
    unpack: Sequence[str] = (GZIP_SUFFIX,)

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        files = list_files(spark, paths)
        return read_line_splits(files, self.unpack, self.split_bytes).drop("split")


def read_line_splits(
    files: DataFrame, unpack: Sequence[str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the listed ``files`` like ``OffsetTextFormat``, with an additional ``split`` column."""
    is_compressed = regexp_extract("path", r"\.[^.]*\z", 0).isin(list(unpack))
    max_start = when(is_compressed, 0).otherwise(col("length") - 1)
    starts = sequence(lit(0), max_start, lit(split_bytes))
    end = when(is_compressed, _END_OF_FILE).otherwise(col("start") + split_bytes)
    splits = files.filter("length > 0").select("path", explode(starts).alias("start"))

    repartitioned = splits.withColumn("end", end).repartition(
        estimate_read_tasks(files, split_bytes)
    )
    chunks = repartitioned.mapInArrow(partial(_read_splits, unpack), _CHUNK_SCHEMA)
    lines = chunks.select("path", "split", inline(arrays_zip("byte_offset", "line")))
    decoded = make_valid_utf8(col("line").cast("string"))
    return lines.withColumn("line", rtrim(decoded, lit("\r\n")))


def _read_splits(
    unpack: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of lines to avoid sending the path to the JVM for every line."""
    for batch in batches:
        for split in batch.to_pylist():
            for offsets, lines in _read_split(unpack, **split):
                list_bounds = pa.array([0, len(lines)], pa.int32())
                yield pa.record_batch(
                    {
                        "path": [split["path"]],
                        "split": [split["start"]],
                        "byte_offset": pa.ListArray.from_arrays(list_bounds, offsets),
                        "line": pa.ListArray.from_arrays(
                            list_bounds, pa.array(lines, pa.binary())
                        ),
                    }
                )


def _read_split(
    unpack: Sequence[str], path: str, start: int, end: int
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield the offsets and raw bytes of the lines that start in ``[start, end)``.

    Reading begins one byte before ``start``, so the line containing that byte gets an offset
    outside the range and is skipped. It belongs to an earlier split.
    """
    position = max(start - 1, 0)
    with open_file(path, unpack) as stream:
        if position:
            stream.seek(position)
        for lines in _read_complete_lines(stream):
            lengths = np.fromiter(map(len, lines), np.int64, len(lines))
            offsets = position + np.cumsum(lengths) - lengths
            start_index, end_index = np.searchsorted(offsets, [start, end])
            yield offsets[start_index:end_index], lines[start_index:end_index]
            position += int(lengths.sum())
            if position >= end:
                return


def _read_complete_lines(stream: BinaryIO) -> Iterator[list[bytes]]:
    """Yield batches of complete lines, including line endings.

    The last line of each chunk is buffered because it may continue in the next chunk.
    """
    remainder = b""
    while chunk := stream.read(max(BUFFER_BYTES, len(remainder))):
        *lines, remainder = (remainder + chunk).splitlines(keepends=True)
        yield lines
    if remainder:
        yield [remainder]
