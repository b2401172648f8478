"""Path and directory metadata utilities for any file system accessible to the Spark session."""

import posixpath
import re
import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, src_path = get_fs_and_path(spark, src)
    _, dst_path = get_fs_and_path(spark, dst)
    if fs.exists(dst_path):
        raise FileExistsError(dst)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths matching a path or glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def overlaps(first: str, second: str) -> bool:
    """Return whether two paths are equal or one is an ancestor of the other."""
    first_path, second_path = (
        PurePosixPath(posixpath.normpath(path)) for path in (first, second)
    )
    return first_path.is_relative_to(second_path) or second_path.is_relative_to(
        first_path
    )


def plain_path(path: str) -> str:
    """Strip the scheme and authority from a qualified path."""
    return re.sub("^[^:/]+:(//[^/]*)?", "", path)


def common_parent(paths: Sequence[str]) -> str:
    """Return the deepest common parent of the qualified paths, without scheme or authority."""
    return posixpath.commonpath(
        [posixpath.dirname(plain_path(path)) for path in paths] or ["/"]
    )


def get_commit_time(spark: SparkSession, directory: str) -> int | None:
    """Return the commit time of ``directory`` in epoch milliseconds, or ``None`` if uncommitted."""
    fs, marker_path = get_fs_and_path(spark, f"{directory}/{SUCCESS_MARKER}")
    if not fs.exists(marker_path):
        return None
    return fs.getFileStatus(marker_path).getModificationTime()


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has a ``_SUCCESS`` marker, indicating complete job output."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a metadata file as text."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a metadata file atomically via a temporary file. ``path`` must not already exist."""
    temp_path = f"{posixpath.dirname(path)}/_attempt-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
