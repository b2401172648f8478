"""Intermediate results materialized on shared storage so that they survive executor loss.

Staging tables are deleted when the Spark application exits. Outputs are retained.
"""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from shardwise.filesystem import get_fs_and_path
from shardwise.session import overridden

# Upstream shuffle files are no longer needed once a result is materialized. If left to garbage
# collection, they would accumulate on the executors' disks with every step of a long job.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. A cluster never does,
    because its executors could not see it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shardwise-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root without creating it."""
    return f"{shared_root(spark)}/shardwise/{label}-{uuid.uuid4().hex}"


def write_stage(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Call ``write`` on a new staging path that is deleted on application exit; return the path."""
    path = new_temp_path(spark, "stage")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        write(path)
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them."""
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        filesystem, hadoop_path = get_fs_and_path(
            df.sparkSession, checkpoint_path.get()
        )
        filesystem.deleteOnExit(hadoop_path)
    return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet staging table and return a DataFrame that reads it.

    Unlike a checkpoint, the table has size statistics that Spark uses to choose join strategies,
    and later scans benefit from column pruning.
    """
    staged_df, _ = _store(df)
    return staged_df


def split_by(df: DataFrame, column: str) -> list[tuple[Any, DataFrame]]:
    """Split ``df`` by a date-like ``column`` into ``(value, rows)`` pairs, ascending, nulls last.

    The data is written once, partitioned by ``column``, so each subset scans only its partition.
    """
    staged_df, _ = _store(df, partition_by=column)
    values = [row[column] for row in staged_df.select(column).distinct().collect()]
    return [
        (value, staged_df.filter(staged_df[column].eqNullSafe(value)).drop(column))
        for value in sorted(values, key=lambda value: (value is None, value))
    ]


class IterationStateTable:
    """The state of an iterative job. Only the latest iteration is retained on storage."""

    def __init__(self):
        self._latest: str | None = None

    def advance(self, state: DataFrame, progress: Column) -> tuple[DataFrame, int]:
        """Materialize the next state and return it with the value of the ``progress`` aggregate.

        The previous state is deleted, so its DataFrame can no longer be read.
        """
        staged_df, path = _store(state)
        if self._latest:
            filesystem, previous_path = get_fs_and_path(
                state.sparkSession, self._latest
            )
            filesystem.delete(previous_path, True)
        self._latest = path
        # An Observation would avoid this scan, but leaves a Spark 4.1 session unserializable, which
        # breaks some MLlib models used later in the same session.
        return staged_df, staged_df.agg(progress).first()[0]


class AppendOnlyTable:
    """The state of an iterative job that only appends rows. Earlier rows are never rewritten."""

    def __init__(self):
        self._parts: list[str] = []

    def extend(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append ``df`` and return the appended rows and the full table."""
        staged_df, path = _store(df)
        self._parts.append(path)
        return staged_df, df.sparkSession.read.schema(df.schema).parquet(*self._parts)


def _store(df: DataFrame, partition_by: str | None = None) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = write_stage(
        spark, lambda dest: df.write.parquet(dest, partitionBy=partition_by)
    )
    return spark.read.schema(df.schema).parquet(path), path
