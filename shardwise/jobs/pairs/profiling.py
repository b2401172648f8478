"""Profile measurement vectors by position, using a mapper that raises on invalid vectors."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shardwise.operators.callbacks import Context, Records
from shardwise.operators.mapping import mapper
from shardwise.plans.job import Job
from shardwise.settings import QUARANTINE_DIR, Settings
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path


@mapper("pos int, x double")
def _emit_elements(record: tuple, context: Context) -> Records:
    if record.v is None:
        raise ValueError("there is no list")
    for pos, x in enumerate(record.v, 1):
        if x is None or not math.isfinite(x):
            raise ValueError(f"element {pos} is {x}")
        yield pos, x


def _aggregate_min_max(grouped: GroupedData, settings: Settings) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0.
    min_max_cols = (F.min("x") + 0.0).alias("min_x"), (F.max("x") + 0.0).alias("max_x")
    return grouped.agg(count("*").alias("n"), *min_max_cols)


PROFILE_JOB = Job(keys=["pos"], mapper=_emit_elements, reducer=_aggregate_min_max)


def measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-position min and max of valid ``vector_pairs`` rows, and the quarantined count."""
    quarantine_dir = new_temp_path(spark, "quarantine")
    job = PROFILE_JOB.configured({QUARANTINE_DIR: quarantine_dir})
    profile = job.transform(load_table(spark, data_dir, "vector_pairs"))
    n_skipped = spark.read.parquet(quarantine_dir).count()
    return profile.withColumn("n_skipped", lit(n_skipped).cast("bigint"))
