"""A keyed Parquet table that merges incremental loads exactly once.

Each load is written to a new directory under ``parts/`` and becomes visible once a JSON commit file
under ``commits/`` references it. A failed load therefore leaves the table unchanged, and readers of
an earlier snapshot are unaffected. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardwise.filesystem import (
    list_directory,
    write_file_atomically,
    read_metadata_file,
)
from shardwise.operators.records import as_struct
from shardwise.sources.formats import strict_reader


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    parts: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table at ``path`` with one row per key.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        schema: The schema of the table and of every load.
        merge: Reduces rows to one per key. It must be associative and commutative.
        max_parts: Maximum number of parts to merge on read before the table is compacted.
            Use 1 for infrequent large loads and a higher value for frequent small ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 1,
    ):
        self._spark = spark
        self._path = path
        self._schema = as_struct(schema)
        self._merge = merge
        self._max_parts = max_parts

    def apply(self, load_name: str, df: DataFrame, sequence: int = 0) -> bool:
        """Merge ``df`` into the table idempotently; return False if the load was already applied.

        A recurring source, such as a stream, uses one ``load_name`` and an increasing ``sequence``.
        """
        last_commit = self._last_commit()
        if last_commit.loads.get(load_name, -1) >= sequence:
            return False
        retained_parts = last_commit.parts
        if len(retained_parts) >= self._max_parts:
            df = df.unionByName(self._scan(df.sparkSession, retained_parts))
            retained_parts = []

        version = last_commit.number + 1
        part = f"{version}-{uuid.uuid4().hex}"
        self._merge(df).to(self._schema).write.parquet(f"{self._path}/parts/{part}")
        commit = _Commit(
            version, [*retained_parts, part], {**last_commit.loads, load_name: sequence}
        )
        commit_file = f"{self._path}/commits/{version:012d}.json"
        write_file_atomically(self._spark, commit_file, json.dumps(asdict(commit)))
        return True

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        parts = self._last_commit().parts
        if not parts:
            return self._spark.createDataFrame([], self._schema)
        df = self._scan(self._spark, parts)
        return df if len(parts) == 1 else self._merge(df)

    def loads(self) -> list[str]:
        """Return the names of the applied loads, oldest first."""
        return list(self._last_commit().loads)

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned parts that a retention job may delete once readers finish."""
        last_commit = self._last_commit()
        return [
            f"{self._path}/parts/{part}"
            for part in list_directory(self._spark, f"{self._path}/parts")
            if part not in last_commit.parts
            and int(part.partition("-")[0]) <= last_commit.number
        ]

    def _scan(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        part_paths = [f"{self._path}/parts/{part}" for part in parts]
        return strict_reader(spark).schema(self._schema).parquet(*part_paths)

    def _last_commit(self) -> _Commit:
        commits_dir = f"{self._path}/commits"
        names = [
            name
            for name in list_directory(self._spark, commits_dir)
            if name.endswith(".json")
        ]
        if not names:
            return _Commit()
        return _Commit(
            **json.loads(read_metadata_file(self._spark, f"{commits_dir}/{names[-1]}"))
        )
