"""Running value statistics per key bucket, for reconciling two copies of a feed."""

from pyspark.sql import SparkSession

from shardwise.operators.callbacks import Context, Records
from shardwise.operators.mapping import mapper
from shardwise.streaming.folding import FoldStream

Profile = tuple[int, int, int, int]


def bucket_profiles(
    spark: SparkSession, folder: str, buckets: int = 1000
) -> FoldStream:
    """Build a job tracking the count, min, max and checksum of ``v`` per ``k`` mod ``buckets``."""

    @mapper("bucket int, cnt bigint, min_v int, max_v int, folded int")
    def profile_record(record: tuple, context: Context) -> Records:
        if record.v is not None:
            yield _sql_remainder(record.k, buckets), 1, record.v, record.v, record.v

    return FoldStream(spark, folder, profile_record, ["bucket"], _merge_profiles)


def _sql_remainder(dividend: int | None, modulus: int) -> int | None:
    """Return the remainder with the sign of ``dividend``, as in SQL and unlike Python's ``%``."""
    if dividend is None:
        return None
    return dividend % modulus if dividend >= 0 else -(-dividend % modulus)


def _merge_profiles(one: Profile, other: Profile) -> Profile:
    counts, min_values, max_values, checksums = zip(one, other)
    return sum(counts), min(min_values), max(max_values), checksums[0] ^ checksums[1]
