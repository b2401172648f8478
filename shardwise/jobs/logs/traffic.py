"""Traffic per page and sessions per visitor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    substring_index,
    when,
    zeroifnull,
)

from shardwise.functions.numbers import exact_sum
from shardwise.functions.times import epoch_seconds
from shardwise.jobs.logs.parsing import parse_valid_requests
from shardwise.sources.tables import load_table


def aggregate_traffic_by_path(requests: DataFrame) -> DataFrame:
    """Aggregate hits, distinct visitors, errors and bytes by day and URL path."""
    day = col("request_time").cast("date").alias("log_day")
    return requests.groupBy(day, substring_index("url", "?", 1).alias("path")).agg(
        count("*").alias("hits"),
        count_distinct("visitor").alias("n_visitors"),
        count_if(col("status") >= 400).alias("n_errors"),
        exact_sum(zeroifnull("n_bytes")).alias("n_bytes"),
    )


def sessionize_requests(requests: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Group each visitor's requests into sessions, split at gaps longer than ``max_gap_seconds``.

    Requests within one time bucket of that length always share a session, so they are
    pre-aggregated. The window then sees one row per bucket, however many requests a crawler makes.
    """
    bucket = floor(epoch_seconds(col("request_time")) / max_gap_seconds)
    buckets = requests.groupBy("visitor", bucket.alias("slot")).agg(
        F.min("request_time").alias("started_at"),
        F.max("request_time").alias("ended_at"),
        count("*").alias("hits"),
    )
    visitor_window = Window.partitionBy("visitor").orderBy("slot")
    gap = epoch_seconds(col("started_at")) - epoch_seconds(
        lag("ended_at").over(visitor_window)
    )
    return (
        buckets.withColumn("opens", when(gap <= max_gap_seconds, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(visitor_window))
        .groupBy("visitor", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("hits").alias("hits"),
        )
    )


def log_url_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily traffic for each URL path in the logs."""
    return aggregate_traffic_by_path(
        parse_valid_requests(load_table(spark, data_dir, "log_lines"))
    )


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the logs with a 30-minute inactivity timeout."""
    return sessionize_requests(
        parse_valid_requests(load_table(spark, data_dir, "log_lines"))
    )
