"""Read job inputs and write job output with protection against data loss."""

import logging
import posixpath
import re
import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from shardwise import filesystem
from shardwise.settings import NO_SETTINGS, JobRefused, Settings
from shardwise.sources.formats import PARQUET, SCHEMA_FILE, Format

REPLACED_FOLDER = "_replaced"

# Matches the top-level entries that a completed or interrupted write leaves in its directory.
_JOB_OUTPUT = re.compile(
    rf"part-.+|\w+=.*|{SCHEMA_FILE}|_SUCCESS|_temporary|_attempt-.+|\.spark-staging-.+|\..+\.crc"
)

_log = logging.getLogger(__name__)


def read_inputs(
    spark: SparkSession,
    paths: str | Sequence[str],
    input_format: Format,
    settings: Settings = NO_SETTINGS,
) -> DataFrame:
    """Read all ``paths`` into a single DataFrame.

    Each path is a file, directory or glob pattern, and is read as many times as it is listed.
    Directories are read recursively, skipping only names that start with ``_`` or ``.``. The job
    fails if ``paths`` is empty or a path does not exist.
    """
    if not paths:
        raise JobRefused("no input path was given")
    return input_format.read(spark, _as_list(paths), settings)


def write_output(
    df: DataFrame,
    path: str,
    output_format: Format,
    settings: Settings = NO_SETTINGS,
    *,
    inputs: str | Sequence[str] = (),
    overwrite: bool = False,
) -> str | None:
    """Validate ``path`` with ``check_output``, then write one file per partition of ``df`` to it.

    With ``overwrite``, new output is staged and swapped with the existing output once complete.
    Nothing is deleted: the previous output is backed up under ``_replaced``, next to ``path``.
    Return the directory containing the backup, or None if nothing was replaced.
    """
    spark = df.sparkSession
    if not check_output(spark, path, inputs, overwrite):
        output_format.write(df, path, settings)
        return None

    target = filesystem.qualify_path(spark, path)
    if not inputs and any(
        filesystem.overlaps(target, unquote(uri)) for uri in df.inputFiles()
    ):
        raise JobRefused(f"output {path} overlaps the files that it is computed from")
    parent, name = posixpath.split(target)
    swap_dir = f"{parent}/{REPLACED_FOLDER}/{quote(name)}-{uuid.uuid4().hex}"
    output_format.write(df, f"{swap_dir}/new", settings)
    filesystem.rename(spark, target, f"{swap_dir}/old")
    filesystem.rename(spark, f"{swap_dir}/new", target)
    _log.warning("the earlier content of %s is kept in %s/old", path, swap_dir)
    return swap_dir


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet unless ``path`` is already committed, then read it back."""
    spark = df.sparkSession
    if not filesystem.is_committed(spark, path):
        write_output(df, path, PARQUET, overwrite=True)
    return spark.read.schema(df.schema).parquet(path)


def check_output(
    spark: SparkSession, path: str, inputs: str | Sequence[str], overwrite: bool
) -> bool:
    """Validate the output ``path`` and return whether writing would replace existing output.

    The path must not overlap an input. If it exists, ``overwrite`` must be set and it must be a
    directory containing only job output, so that a mistyped path cannot replace unrelated files.
    Raise ``JobRefused`` if any check fails.
    """
    for pattern in _as_list(inputs):
        target = filesystem.qualify_path(spark, path)
        sources = [
            filesystem.qualify_path(spark, pattern),
            *filesystem.expand_glob(spark, pattern),
        ]
        if any(filesystem.overlaps(target, source) for source in sources):
            raise JobRefused(f"output {path} overlaps input {pattern}")
    if not filesystem.exists(spark, path):
        return False
    if not overwrite:
        raise JobRefused(f"output {path} exists already")
    if not filesystem.is_directory(spark, path):
        raise JobRefused(f"output {path} is a file, so no job wrote it as its output")
    for name in filesystem.list_directory(spark, path):
        if not _JOB_OUTPUT.fullmatch(name):
            raise JobRefused(f"output {path} holds {name!r}, which no job wrote")
    return True


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
