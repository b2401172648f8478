"""Parquet input tables for the built-in jobs, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shardwise.operators.sizing import ensure_parallelism

SCHEMAS = {
    "corpus_lines": "file_id bigint, byte_offset bigint, line string",
    "corpus_files": (
        "file_id bigint, folder string, file_name string, topic string, arrived_at timestamp_ntz"
    ),
    "raw_files": "raw_id bigint, folder string, file_name string, content binary",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "tally_lines": (
        "batch_id bigint, producer string, shard int, n_shards int, byte_offset bigint, line string"
    ),
    "log_lines": "log_id bigint, byte_offset bigint, line string, arrived_at timestamp_ntz",
    "text_pairs": (
        "pair_id bigint, input_path string, k string, v bigint, "
        "written_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "number_pairs": "k bigint, v int",
    "link_pairs": "src bigint, dst bigint, weight int",
    "vector_pairs": "vector_id bigint, v array<double>, label int",
    "job_settings": "setting_id bigint, job_name string, setting string, setting_value string",
    "side_terms": "list_name string, term string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``corpus_lines``, partitioned across all cores as tokenizing far outweighs the scan."""
    return ensure_parallelism(load_table(spark, data_dir, "corpus_lines"))
