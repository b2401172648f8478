"""Job chains that pass data through files and can resume after an interrupted run."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from shardwise.filesystem import get_commit_time
from shardwise.plans.job import Job
from shardwise.sources.datasets import check_output


def run_chain(
    spark: SparkSession, inputs: str | Sequence[str], steps: Sequence[tuple[Job, str]]
) -> list[str]:
    """Run each ``(job, output path)`` on the previous step's output and return the paths written.

    An output is reused if its commit marker is at least as recent as its input's. Otherwise it is
    partial or stale, and is overwritten without being read. The first step cannot detect changes
    to ``inputs``, so use new output directories for new input.
    """
    written_paths = []
    source, source_commit_time = inputs, 0
    for job, output in steps:
        commit_time = get_commit_time(spark, output)
        if written_paths or commit_time is None or commit_time < source_commit_time:
            check_output(spark, output, inputs, overwrite=True)
            job.run(spark, source, output, overwrite=True)
            written_paths.append(output)
        source, source_commit_time = output, commit_time
    return written_paths
