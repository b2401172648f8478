"""Tests that each built-in job expressible in SQL matches its reference query."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shardwise import HadoopFormat
from shardwise.cli import table_jobs
from tests.support import assert_matches_sql, get_query_plan, get_sql_path

JOBS_WITH_SQL = {
    name: job for name, job in table_jobs().items() if get_sql_path(job).exists()
}
# Jobs that have a Python stage, or whose tasks list or read files.
PYTHON_JOBS = {
    "exported_text_lines",
    "file_totals",
    "key_checksums",
    "largest_values",
    "measurement_profile",
    "published_part_files",
    "shard_running_counts",
    "url_parameters",
    "word_count_counters",
    "word_count_sharded",
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame a job writes, including intermediate results."""
    plans = []
    get_writer = DataFrame.write.fget
    hadoop_write = HadoopFormat.write

    def record_plan(df):
        plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: get_writer(record_plan(df)))
    )
    monkeypatch.setattr(
        HadoopFormat,
        "write",
        lambda self, df, *args: hadoop_write(self, record_plan(df), *args),
    )
    return plans


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, written_plans, name):
    job = JOBS_WITH_SQL[name]
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_sql_path(job).read_text("utf-8"))

    plans = "".join([*written_plans, get_query_plan(result_df)])
    assert not any(
        node in plans for node in ("CartesianProduct", "NestedLoop", "EvalPython")
    )
    assert name in PYTHON_JOBS or "MapInArrow" not in plans
