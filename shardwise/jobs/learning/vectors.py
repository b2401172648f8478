"""Loading and validation of vector records for model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, forall

from shardwise.sources.tables import load_table


def filter_valid_vectors(records: DataFrame, dimensions: int) -> DataFrame:
    """Return the records whose ``v`` has exactly ``dimensions`` elements, all of them finite."""
    all_finite = forall("v", lambda element: F.abs(element) < float("inf"))
    return records.filter((array_size("v") == dimensions) & all_finite)


def load_vectors(spark: SparkSession, data_dir: str, dimensions: int = 8) -> DataFrame:
    """Load the valid records from ``vector_pairs``."""
    return filter_valid_vectors(load_table(spark, data_dir, "vector_pairs"), dimensions)
