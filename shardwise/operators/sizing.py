"""Size estimates and bounded samples used to make partitioning decisions."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    from_json,
    lit,
    sort_array,
    to_json,
)

from shardwise.session import overridden

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
# Partitions smaller than this are not worth the shuffle overhead.
_MIN_PARTITION_BYTES = 1 << 19
_SAMPLE_SEED = 17
# Aggregation state in memory can be twenty times the size of the stored input text.
_SMALL_TASK_BYTES = 8 << 20
_MAX_AUTO_SHUFFLE_PARTITIONS = 4096


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without reading any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimate_partition_count(df: DataFrame, max_partitions: int) -> int:
    """Return a partition count suited to the size of ``df``, capped at ``max_partitions``."""
    return max(1, min(max_partitions, estimated_bytes(df) // _MIN_PARTITION_BYTES))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few input splits to use the available cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = estimated_bytes(df) // _MIN_SPLIT_BYTES + 1
    num_partitions = estimate_partition_count(df, num_cores)
    return df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df


def limit_task_size(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that caps task size for a high-cardinality aggregation of ``df``.

    A task holds all its groups in memory, and Spark lets tasks grow with the input up to 128 MB.
    These overrides add more tasks instead. A row group or gzip file is still read by a single task.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    sql_conf_class = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.internal.SQLConf"
    )
    advisory_entry = sql_conf_class.ADVISORY_PARTITION_SIZE_IN_BYTES()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    known_bytes = sum(size for size in sizes if size < conf.defaultSizeInBytes())
    num_partitions = min(
        2 * known_bytes // _SMALL_TASK_BYTES, _MAX_AUTO_SHUFFLE_PARTITIONS
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), _SMALL_TASK_BYTES
        ),
        advisory_entry.key(): min(conf.getConf(advisory_entry), _SMALL_TASK_BYTES),
    }
    if num_partitions > conf.numShufflePartitions():
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    return overridden(
        df.sparkSession, {name: str(value) for name, value in overrides.items()}
    )


def coalesce_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` based on the size of ``reference_df``, which must be at least as large.

    This avoids writing many small files, regardless of the session's shuffle partition count.
    """
    return df.coalesce(estimate_partition_count(reference_df, (1 << 31) - 1))


def approx_sample(df: DataFrame, num_rows: int) -> DataFrame:
    """Return a uniform sample of about ``num_rows`` rows, or all of ``df`` if it is no larger."""
    total = df.count()
    return (
        df
        if total <= num_rows
        else df.sample(fraction=num_rows / total, seed=_SAMPLE_SEED)
    )


def sample_range_bounds(
    df: DataFrame, key: Column, num_ranges: int, sample_size: int
) -> DataFrame:
    """Return one row whose ``cuts`` array splits ``df`` into ``num_ranges`` equal key ranges.

    The bounds are quantiles of a sample of about ``sample_size`` rows. The array is null if ``df``
    is empty, and may contain duplicates of a frequent key.
    """
    sample_df = approx_sample(df, sample_size).agg(
        sort_array(collect_list(key)).alias("keys")
    )
    quantile = f"keys[int(cut * size(keys) div {num_ranges:d})]"
    bounds = f"transform(slice(sequence(1L, {num_ranges:d}L), 1, {num_ranges - 1:d}), cut -> {quantile})"
    return sample_df.selectExpr(f"CASE WHEN size(keys) > 0 THEN {bounds} END AS cuts")


def range_bounds_literal(
    df: DataFrame, key: Column, num_ranges: int, sample_size: int
) -> Column:
    """Return ``sample_range_bounds`` as a sorted, distinct array literal; empty if ``df`` is."""
    bounds_df = sample_range_bounds(df, key, num_ranges, sample_size)
    bounds_json = bounds_df.select(to_json("cuts")).first()[0]
    bounds = from_json(lit(bounds_json or "[]"), bounds_df.schema["cuts"].dataType)
    return sort_array(array_distinct(bounds))
