"""File I/O in Python tasks, for formats that Spark cannot read or write natively.

Tasks access storage through Arrow's file systems: shared mounts, HDFS, S3, GCS and Azure.
"""

import bz2
import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame

from shardwise.filesystem import SUCCESS_MARKER, write_file_atomically
from shardwise.operators.callbacks import run_callback

GZIP_SUFFIX = ".gz"
BZIP2_SUFFIX = ".bz2"
DEFLATE_SUFFIX = ".deflate"
BUFFER_BYTES = 1 << 20
# Compressor factories by file suffix. Each returns an object with ``compress`` and ``flush``.
COMPRESSORS = {
    GZIP_SUFFIX: partial(zlib.compressobj, wbits=31),
    BZIP2_SUFFIX: bz2.BZ2Compressor,
    DEFLATE_SUFFIX: zlib.compressobj,
}

_QUALIFIED_PATH = re.compile(r"(?s)([^:/]+):(?://([^/]*))?(/.*)")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def walk(
    path: str, should_descend: Callable[[str], bool]
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for the file at a qualified path, or each entry under that directory.

    Subdirectories have a size of None and are traversed if ``should_descend`` accepts their name.
    """
    filesystem, fs_path = _locate(path)
    root_info = filesystem.get_file_info(fs_path)
    if root_info.is_file:
        yield path, root_info.size
        return
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        yield f"{path}/{entry.base_name}", entry.size
        if not entry.is_file and should_descend(entry.base_name):
            yield from walk(f"{path}/{entry.base_name}", should_descend)


@contextmanager
def open_file(path: str, unpack: Sequence[str] = (GZIP_SUFFIX,)) -> Iterator[BinaryIO]:
    """Open a qualified path for reading, decompressing non-empty files with a suffix in ``unpack``.

    Reading a corrupt compressed file raises an error.
    """
    filesystem, fs_path = _locate(path)
    suffix = next((candidate for candidate in unpack if path.endswith(candidate)), None)
    with filesystem.open_input_file(fs_path) as stream:
        if suffix is None or not stream.size():
            yield stream
        elif suffix == GZIP_SUFFIX:
            yield gzip.GzipFile(fileobj=stream, mode="rb")
        elif suffix == BZIP2_SUFFIX:
            yield bz2.BZ2File(stream)
        elif suffix == DEFLATE_SUFFIX:
            yield io.BufferedReader(_ZlibReader(stream))
        else:
            raise OSError(f"tasks cannot unpack {suffix} files, such as {path}")


@contextmanager
def create_file(path: str, pack: bool = False) -> Iterator[BinaryIO]:
    """Open a qualified path for writing, with gzip compression if ``pack`` is set.

    Data is written to a hidden temporary file that is renamed on completion, so a failed or retried
    task leaves no partial or duplicate output.
    """
    filesystem, fs_path = _locate(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    compression = "gzip" if pack else None
    with filesystem.open_output_stream(
        temp_path, compression, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def write_in_tasks(
    df: DataFrame, output_dir: str, write: Callable[[Iterator[tuple]], None]
) -> None:
    """Call ``write`` on each non-empty partition, then add a success marker to ``output_dir``."""
    empty_df = run_callback(df, lambda rows, context: write(rows) or (), "unused int")
    empty_df.write.format("noop").mode("append").save()
    write_file_atomically(df.sparkSession, f"{output_dir}/{SUCCESS_MARKER}", "")


class _ZlibReader(io.RawIOBase):
    """Decompresses one or more zlib streams, for which the standard library has no file class."""

    def __init__(self, compressed_stream: BinaryIO):
        self._packed = compressed_stream
        self._inflater = zlib.decompressobj()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            stream_ended = self._inflater.eof
            pending = (
                self._inflater.unused_data
                if stream_ended
                else self._inflater.unconsumed_tail
            )
            pending = pending or self._packed.read(BUFFER_BYTES)
            if stream_ended and not pending:
                return 0
            if stream_ended:
                self._inflater = zlib.decompressobj()
            if data := self._inflater.decompress(pending, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not pending and not self._inflater.eof:
                raise EOFError("the file ends inside a zlib stream")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = _QUALIFIED_PATH.fullmatch(path).groups(default="")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, prefix = _connections[root_uri]
    return filesystem, prefix.rstrip("/") + uri_path
