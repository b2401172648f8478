"""Load training corpus tables from ``<data_dir>/<name>.parquet`` and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shardwise.operators.sizing import ensure_parallelism
from shardwise.sources.tables import load_table, table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``documents`` partitioned across all cores, as each operator costs more than the scan."""
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``embeddings``, with a ``vec_id`` and an ``embedding`` array of floats or doubles."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``conversations``: one row per turn with ``conv_id``, ``turn``, ``role``, ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def tokenizer_path(name: str) -> Path:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return Path(os.environ["TOKENIZER_DIR"], name)
