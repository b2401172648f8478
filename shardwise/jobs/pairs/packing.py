"""Pack small files into SequenceFiles, or recompress files with a different codec."""

import posixpath
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.filesystem import common_parent, qualify_path
from shardwise.functions.paths import strip_scheme
from shardwise.settings import JobRefused
from shardwise.sources.datasets import check_output, read_inputs, write_output
from shardwise.sources.hadoop import HadoopFormat
from shardwise.sources.listing import list_files, estimate_read_tasks, resolve_paths
from shardwise.sources.task_files import (
    BUFFER_BYTES,
    COMPRESSORS,
    GZIP_SUFFIX,
    create_file,
    open_file,
    write_in_tasks,
)
from shardwise.sources.whole_files import read_contents

PACK_FORMAT = HadoopFormat("path string, content binary")


def pack_files(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    rename: Callable[[DataFrame], DataFrame] | None = None,
    pack_bytes: int = 256 << 20,
) -> None:
    """Pack non-hidden files as (name, content) records in SequenceFiles of about ``pack_bytes``.

    Only the file listing is shuffled; each file is read by the task that writes it. The ``name``
    column of the listing defaults to the file path and can be overridden by ``rename``.
    """
    files = list_files(spark, inputs).withColumn("name", strip_scheme("path"))
    num_partitions = (files.agg(F.sum("length")).first()[0] or 0) // pack_bytes + 1
    named_files = rename(files) if rename else files
    write_output(
        read_contents(named_files.repartition(num_partitions, "name")),
        output,
        PACK_FORMAT,
        inputs=inputs,
    )


def read_pack_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each packed file's size and SHA-256 digest for verification against the original."""
    return read_inputs(spark, path, PACK_FORMAT).selectExpr(
        "path", "bigint(length(content)) AS n_bytes", "sha2(content, 256) AS sha256"
    )


def recompress_files(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    suffix: str,
    decompress_suffixes: Sequence[str] = (GZIP_SUFFIX,),
) -> None:
    """Decompress each non-hidden file and recompress it into the new directory ``output``.

    ``suffix`` selects the codec: ``.gz``, ``.bz2`` or ``.deflate``. Paths are preserved relative to
    the inputs' common parent. The suffix is appended to the full file name to avoid collisions.
    """
    if suffix not in COMPRESSORS:
        raise JobRefused(
            f"the ending must be one of {list(COMPRESSORS)}, not {suffix!r}"
        )
    check_output(spark, output, inputs, overwrite=False)
    input_root = common_parent(resolve_paths(spark, inputs))
    output_dir = qualify_path(spark, output)

    def recompress_partition(rows: Iterator[tuple]) -> None:
        for path, plain_path in rows:
            compressor = COMPRESSORS[suffix]()
            target_path = (
                f"{output_dir}/{posixpath.relpath(plain_path, input_root)}{suffix}"
            )
            with open_file(path, decompress_suffixes) as source, create_file(
                target_path
            ) as target:
                while chunk := source.read(BUFFER_BYTES):
                    target.write(compressor.compress(chunk))
                target.write(compressor.flush())

    files = list_files(spark, inputs)
    partitioned = files.repartition(estimate_read_tasks(files), "path").select(
        "path", strip_scheme("path")
    )
    write_in_tasks(
        partitioned.toDF("path", "plain_path"), output_dir, recompress_partition
    )
