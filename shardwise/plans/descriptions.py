"""Loading and validation of job configurations stored as rows of string settings."""

from collections import defaultdict
from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from shardwise.filesystem import overlaps
from shardwise.settings import JobRefused, Settings

# A larger shard count in a stored job configuration is treated as a typo.
MAX_SHARDS = 9999


def read_job_configs(settings_df: DataFrame) -> dict[str, Settings]:
    """Return the settings for each ``job_name``, deduplicated by the highest ``setting_id``.

    The configuration is only a few rows per job, so it is collected to the driver.
    """
    latest_df = settings_df.groupBy("job_name", "setting").agg(
        max_by("setting_value", "setting_id")
    )
    configs = defaultdict(dict)
    for job_name, setting, value in latest_df.collect():
        configs[job_name][setting] = value
    return {job_name: Settings(configs[job_name]) for job_name in sorted(configs)}


def find_config_error(settings: Settings, known_inputs: Container[str]) -> str | None:
    """Return the validation error for a job configuration, or ``None`` if it is valid."""
    try:
        inputs = settings.inputs
        output = settings.output
        _ = settings.shards_up_to(MAX_SHARDS)
    except JobRefused as error:
        return str(error)
    for path in inputs:
        if path not in known_inputs:
            return f"input {path!r} does not exist"
        if overlaps(output, path):
            return f"output {output!r} overlaps input {path!r}"
    return None
