"""Fixtures shared by all tests."""

import os

import pytest

from shardwise import workspace
from shardwise.session import build_session
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import session_conf


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shardwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, spark):
    """Yield each dataset's directory. Edge-case data also runs with an adversarial session conf."""
    adversarial_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_conf(spark, adversarial_conf if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss: drop all shuffle outputs and cached blocks before staging a table."""
    original_store = workspace._store

    def store_after_executor_loss(*args):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_store(*args)

    monkeypatch.setattr(workspace, "_store", store_after_executor_loss)


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans by disabling auto-broadcast joins and partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        yield
