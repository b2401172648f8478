"""Jobs that export key/value records for downstream systems and read the output back."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from shardwise.filesystem import get_fs_and_path
from shardwise.functions.numbers import to_bigint_checked, to_wide_decimal
from shardwise.operators.aggregation import count_by
from shardwise.operators.layout import Layout
from shardwise.settings import (
    COMPRESS,
    COMPRESSION_CODEC,
    GZIP_CODEC,
    SEPARATOR,
    JobRefused,
    Settings,
)
from shardwise.sources.datasets import read_inputs, write_output
from shardwise.sources.formats import SparkFormat
from shardwise.sources.hadoop import HadoopFormat
from shardwise.sources.shards import read_each_shard
from shardwise.sources.tables import load_table, table_path
from shardwise.sources.text import TextFormat
from shardwise.workspace import new_temp_path

TEXT_VARIANTS = {
    "default": Settings(),
    "bar_gzip": Settings(
        {SEPARATOR: "|", COMPRESS: "true", COMPRESSION_CODEC: GZIP_CODEC}
    ),
}
PAIR_SEQUENCE_FORMAT = HadoopFormat("k string, v bigint")
COUNT_FORMAT = SparkFormat("parquet", "k string, cnt bigint")


def write_daily_partitions(df: DataFrame, time_column: str, output_path: str) -> None:
    """Write records to ``output_name=<date>`` partitions, using ``undated`` for null dates.

    Rebalancing writes a low-volume day as one file and splits a high-volume day across tasks.
    """
    day = coalesce(col(time_column).cast("date").cast("string"), lit("undated"))
    rebalanced = df.withColumn("output_name", day).hint("rebalance", "output_name")
    rebalanced.write.partitionBy("output_name").parquet(output_path)


def read_daily_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the records with their ``output_name`` column. Filtering on it prunes partitions."""
    return spark.read.schema(
        StructType(list(schema)).add("output_name", "string")
    ).parquet(path)


def exported_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``text_pairs`` with each variant's separator and compression, and return the lines."""
    pairs = load_table(spark, data_dir, "text_pairs").select("k", "v")
    base_dir = new_temp_path(spark, "text-export")
    exports = []
    for variant, settings in TEXT_VARIANTS.items():
        write_output(pairs, f"{base_dir}/{variant}", TextFormat(), settings)
        lines = read_inputs(spark, f"{base_dir}/{variant}", TextFormat())
        exports.append(lines.select(lit(variant).alias("variant"), "line"))
    return reduce(DataFrame.unionByName, exports)


def exported_sequence_files(
    spark: SparkSession, data_dir: str, shards: int = 4
) -> DataFrame:
    """Export ``text_pairs`` rows without nulls to one SequenceFile per shard and read them back."""
    pairs = load_table(spark, data_dir, "text_pairs").select("k", "v").dropna()
    output_path = new_temp_path(spark, "sequence-export")
    write_output(Layout(shards).place(pairs, ["k"]), output_path, PAIR_SEQUENCE_FORMAT)
    return read_each_shard(spark, output_path, PAIR_SEQUENCE_FORMAT)


def daily_output_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``text_pairs`` partitioned by day and return the totals for each partition."""
    pairs = load_table(spark, data_dir, "text_pairs")
    output_path = new_temp_path(spark, "daily-outputs")
    write_daily_partitions(pairs, "written_at", output_path)
    return (
        read_daily_partitions(spark, output_path, pairs.schema)
        .groupBy("output_name", "k")
        .agg(count("*").alias("cnt"), F.sum(to_wide_decimal("v")).alias("total"))
        .groupBy("output_name")
        .agg(
            F.sum("cnt").alias("n_records"),
            count("*").alias("n_keys"),
            to_bigint_checked(F.sum("total")).alias("total"),
        )
    )


def republished_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts by key, by path and by key again to one directory, and return its contents.

    The second run overwrites the first, whose backup is deleted because this job wrote it. The
    third run does not set ``overwrite`` and is rejected.
    """
    pairs = load_table(spark, data_dir, "text_pairs")
    input_path = table_path(data_dir, "text_pairs")
    output_path = new_temp_path(spark, "published-counts")

    def publish(column: str, shards: int, overwrite: bool = False) -> str | None:
        counts = Layout(shards).arrange(count_by(pairs, col(column).alias("k")), ["k"])
        return write_output(
            counts, output_path, COUNT_FORMAT, inputs=input_path, overwrite=overwrite
        )

    publish("k", shards=4)
    filesystem, backup_path = get_fs_and_path(
        spark, publish("input_path", shards=1, overwrite=True)
    )
    filesystem.delete(backup_path, True)
    with suppress(JobRefused):
        publish("k", shards=4)
    return read_inputs(spark, output_path, COUNT_FORMAT)
