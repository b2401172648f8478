"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, AnyStr, Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from broadcast arguments of bounded size."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, cached for as long as the worker holds the broadcast."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class Block(NamedTuple):
    """A batch of text chunks, with each chunk's source text index, start offset and content."""

    owners: np.ndarray
    starts: np.ndarray
    parts: Sequence


def map_column(
    transform: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``transform`` to batches of a column as an Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return transform(batch)

    return arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``transform``, which yields sequences of columns, to each Arrow batch of ``df``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = as_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in transform(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` and return the rows it yields."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = as_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, buffer_bytes = [], 0
        for row in transform(rows):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def as_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_blocks(
    texts: Iterable[AnyStr | None], block_size: int, overlap: int = 0
) -> Iterator[Block]:
    """Batch short texts and split long ones into blocks of about ``block_size`` characters or bytes.

    Consecutive chunks of a text overlap by ``overlap``. Texts no longer than that are skipped.
    """
    text_indices = []
    starts = []
    chunks = []
    current_size = 0
    for text_idx, text in enumerate(texts):
        for start in range(0, len(text or "") - overlap, block_size):
            text_indices.append(text_idx)
            starts.append(start)
            chunks.append(text[start : start + block_size + overlap])
            current_size += len(chunks[-1])
            if current_size >= block_size:
                yield Block(np.array(text_indices), np.array(starts), chunks)
                text_indices = []
                starts = []
                chunks = []
                current_size = 0
    if chunks:
        yield Block(np.array(text_indices), np.array(starts), chunks)


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to a NumPy object array, with ``None`` for nulls."""
    return values.to_numpy(zero_copy_only=False)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already configures it.

    Text processing needs many times the input size in memory, so Spark's 64 MiB default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
