"""Shuffle large numbers of small records by packing them into one row per batch and bucket.

With one row per record, each record costs several microseconds and the row overhead exceeds the
payload. Records are instead stored as NumPy structs, in buckets small enough for one task to sort
in memory.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardwise.llm.batches import (
    as_arrow_schema,
    to_byte_buffer,
    from_byte_buffer,
    find_run_offsets,
)
from shardwise.session import shuffle_partitions

PACKED_SCHEMA = "bucket int, records binary"
RECORDS_PER_BUCKET = 1 << 17


def choose_bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return the bucket count for ``num_records``, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(num_records / RECORDS_PER_BUCKET / num_cores))


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> Sequence:
    """Pack records into one row per bucket, returned as columns matching ``PACKED_SCHEMA``."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(bucket_ids[order])
    data = records.take(order).view(np.uint8)
    return bucket_ids[order[offsets[:-1]]], from_byte_buffer(
        data, offsets * records.itemsize
    )


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    transform: Callable[[np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each bucket's records. It must return columns matching ``schema``."""
    arrow_schema = as_arrow_schema(schema)

    def transform_bucket(bucket: pa.Table) -> pa.Table:
        data = np.concatenate(
            [to_byte_buffer(chunk)[0] for chunk in bucket["records"].chunks]
        )
        return pa.table(list(transform(data.view(dtype))), schema=arrow_schema)

    partitioned_df = packed_df.repartitionById(
        shuffle_partitions(packed_df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(transform_bucket, schema)


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype`` from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
