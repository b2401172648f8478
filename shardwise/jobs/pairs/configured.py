"""Per-key sums whose inputs, output, shard count and sort flag come from text settings."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from shardwise.functions.numbers import exact_sum
from shardwise.plans.descriptions import find_config_error, read_job_configs
from shardwise.plans.job import Job
from shardwise.settings import INPUT_DIR, REDUCE_TASKS, Settings
from shardwise.sources.datasets import write_output
from shardwise.sources.formats import PARQUET
from shardwise.sources.shards import read_parquet_shards
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path

_SUMS_SCHEMA = "k string, total bigint"
_REPORT_SCHEMA = f"job_name string, {_SUMS_SCHEMA}, shard int, pos bigint"

_log = logging.getLogger(__name__)


@dataclass
class JobResults:
    """Output directories of completed jobs and errors of rejected jobs, keyed by job name."""

    outputs: dict[str, str] = field(default_factory=dict)
    refusals: dict[str, str] = field(default_factory=dict)


def run_configured_sum_jobs(
    job_configs: Mapping[str, Settings], pairs: DataFrame, base_dir: str
) -> JobResults:
    """Validate all jobs, then run the valid ones over the ``input_path`` datasets of ``pairs``.

    Paths in a job config are logical names. Each job gets its own subdirectory of ``base_dir``.
    """
    input_paths = {
        path
        for config in job_configs.values()
        if INPUT_DIR in config
        for path in config.inputs
    }
    existing_paths = (
        pairs.select("input_path")
        .filter(col("input_path").isin(input_paths))
        .distinct()
    )
    known_inputs = {row.input_path for row in existing_paths.collect()}

    results = JobResults()
    for name, settings in job_configs.items():
        if error := find_config_error(settings, known_inputs):
            _log.warning("job %s is refused: %s", name, error)
            results.refusals[name] = error
        else:
            encoded_name = quote(name, safe="")
            encoded_output = quote(settings.output, safe="")
            results.outputs[name] = (
                f"{base_dir}/job-{encoded_name}/output-{encoded_output}"
            )

    template = Job(
        keys=["k"],
        mapper=_read_job_inputs,
        reducer=_sum_values,
        settings={REDUCE_TASKS: "1"},
    )
    for name, output_path in results.outputs.items():
        write_output(
            template.configured(job_configs[name]).transform(pairs),
            output_path,
            PARQUET,
        )
    return results


def configured_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of every valid job in ``job_settings``. ``pos`` is null if unsorted."""
    job_configs = read_job_configs(load_table(spark, data_dir, "job_settings"))
    pairs = load_table(spark, data_dir, "text_pairs")
    results = run_configured_sum_jobs(
        job_configs, pairs, new_temp_path(spark, "configured-sums")
    )
    reports = [
        read_parquet_shards(spark, output_path, _SUMS_SCHEMA)
        .withColumn("pos", when(lit(job_configs[name].sorts_keys), col("pos")))
        .select(lit(name).alias("job_name"), "*")
        for name, output_path in results.outputs.items()
    ]
    return reduce(
        DataFrame.unionByName, reports or [spark.createDataFrame([], _REPORT_SCHEMA)]
    )


def _read_job_inputs(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Return the job's input records, once per occurrence of their path in the input list."""
    path = col("input_path")
    matching_paths = F.filter(
        lit(settings.inputs), lambda input_path: input_path == path
    )
    return pairs.filter(path.isin(settings.inputs)).select(
        "k", "v", explode(matching_paths)
    )


def _sum_values(grouped: GroupedData, settings: Settings) -> DataFrame:
    return grouped.agg(exact_sum("v").alias("total"))
