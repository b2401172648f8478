"""Resolve job input paths and list their files on the executors.

Directories are listed recursively. A file or directory is skipped only if its name starts with
``_`` or ``.``.
"""

import posixpath
from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shardwise.filesystem import expand_glob
from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.sources.task_files import walk
from shardwise.workspace import materialize

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 16


def is_visible(name: str) -> bool:
    """Return whether a file or directory with this name is visible to jobs."""
    return not name.startswith(("_", "."))


def resolve_paths(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Expand paths and glob patterns into qualified paths. Raise if a pattern has no matches."""
    paths = []
    for pattern in patterns:
        if not (matches := expand_glob(spark, pattern)):
            raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {pattern}")
        leaf = posixpath.basename(pattern.rstrip("/"))
        paths += [
            p
            for p in matches
            if is_visible(name := posixpath.basename(p)) or name == leaf
        ]
    return paths


def list_entries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list resolved ``paths``. Hidden entries are included but not traversed.

    ``input`` is the index into ``paths``, and ``length`` is null for directories.
    """

    def walk_paths(indices: Iterator[tuple], context: Context) -> Records:
        for (index,) in indices:
            for path, length in walk(paths[index], is_visible):
                yield index, path, length, is_visible(posixpath.basename(path))

    num_tasks = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    schema = "input int, path string, length bigint, visible boolean"
    return run_callback(spark.range(0, len(paths), 1, num_tasks), walk_paths, schema)


def list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Materialize the qualified ``path`` and ``length`` of each file, including empty files."""
    entries = list_entries(spark, resolve_paths(spark, patterns))
    return materialize(
        entries.filter("visible AND length IS NOT NULL").select("path", "length")
    )


def estimate_read_tasks(files: DataFrame, bytes_per_task: int = 128 << 20) -> int:
    """Estimate the number of tasks needed to read the listed ``files``."""
    num_files, cost_bytes = files.agg(
        count("*"), F.sum(files.length + _OPEN_COST_BYTES)
    ).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (cost_bytes or 0) // max(bytes_per_task, _OPEN_COST_BYTES) + max(
        1, min(num_files, cores)
    )
