"""Integer ranges generated on the executors."""

from pyspark.sql import DataFrame, SparkSession


def inclusive_range(
    spark: SparkSession, start: int, end: int, num_partitions: int | None = None
) -> DataFrame:
    """Return the integers in ``[start, end]`` as column ``x``, in ``num_partitions`` partitions."""
    return spark.range(start, max(start, end + 1), numPartitions=num_partitions).toDF(
        "x"
    )
