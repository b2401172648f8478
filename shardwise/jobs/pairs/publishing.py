"""Publish MapReduce-compatible output files, with a checksum for each file."""

import hashlib
import posixpath
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shardwise.jobs.counting.word_count import count_records
from shardwise.operators.callbacks import Context, Records, run_callback
from shardwise.plans.job import Job
from shardwise.settings import COMPRESS, REDUCE_TASKS
from shardwise.sources.listing import list_files, estimate_read_tasks
from shardwise.sources.tables import load_table
from shardwise.sources.task_files import BUFFER_BYTES, COMPRESSORS, open_file
from shardwise.sources.text import TextFormat
from shardwise.workspace import new_temp_path

PUBLISHED_COUNT_JOB = Job(
    keys=["k"],
    reducer=count_records,
    settings={REDUCE_TASKS: "32"},
    output_format=TextFormat(empty_files=True),
)


def build_text_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """List each file in ``directory`` with its decompressed line count, size and SHA-256 digest."""

    def compute_file_stats(rows: Iterator[tuple], context: Context) -> Records:
        for (path,) in rows:
            digest, n_lines, n_bytes = hashlib.sha256(), 0, 0
            with open_file(path, unpack=list(COMPRESSORS)) as stream:
                while chunk := stream.read(BUFFER_BYTES):
                    digest.update(chunk)
                    n_lines, n_bytes = n_lines + chunk.count(b"\n"), n_bytes + len(
                        chunk
                    )
            yield posixpath.basename(path), n_lines, n_bytes, digest.hexdigest()

    files = list_files(spark, [directory])
    return run_callback(
        files.repartition(estimate_read_tasks(files), "path").select("path"),
        compute_file_stats,
        "file_name string, n_lines bigint, n_bytes bigint, sha256 string",
    )


def published_part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``number_pairs`` counts by key (compressed) and ``k % 10`` (plain); return manifests."""
    pairs = load_table(spark, data_dir, "number_pairs").filter("k IS NOT NULL")
    runs = {
        "keys": (PUBLISHED_COUNT_JOB.configured({COMPRESS: "true"}), pairs),
        "remainders": (PUBLISHED_COUNT_JOB, pairs.selectExpr("k % 10 AS k")),
    }
    output_dir = new_temp_path(spark, "published")
    manifests = []
    for name, (job, records) in runs.items():
        job.write(records, f"{output_dir}/{name}")
        manifest = build_text_manifest(spark, f"{output_dir}/{name}")
        manifests.append(manifest.select(lit(name).alias("job_name"), "*"))
    return reduce(DataFrame.unionByName, manifests)
