"""Hash and range partitioning expressions for assigning keys to shards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    decode,
    get,
    lit,
    split,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
)

_LOW_31_BITS = 0x7FFFFFFF


def text_hash(key: Column) -> Column:
    """Compute the 31-bit hash MapReduce uses to partition text and binary keys, or 0 for null.

    Starts at 1 and applies ``31 * hash + byte`` for each signed byte of the key.
    """

    def update_hash(acc: Column, character: Column) -> Column:
        signed_byte = F.ascii(character).bitwiseXOR(128) - 128
        return (acc * 31 + signed_byte).bitwiseAND(_LOW_31_BITS)

    # Latin-1 decodes each byte to a single character whose code point equals the byte value.
    characters = array_remove(split(decode(key.cast("binary"), "ISO-8859-1"), ""), "")
    return coalesce(aggregate(characters, lit(1).cast("bigint"), update_hash), lit(0))


def key_hash(key: Column, key_type: DataType) -> Column:
    """Compute a non-negative hash, matching MapReduce for text, binary, integer and boolean keys.

    Other types, including composite keys, have no standard equivalent and use Spark's hash.
    """
    if isinstance(key_type, (StringType, BinaryType)):
        return text_hash(key)
    if isinstance(key_type, IntegralType):
        hash_code = key
    elif isinstance(key_type, BooleanType):
        hash_code = ~key
    else:
        hash_code = F.hash(key)
    return when(key.isNull(), 0).otherwise(
        hash_code.cast("bigint").bitwiseAND(_LOW_31_BITS)
    )


def range_partition_id(key: Column, bounds: Column, max_bounds: int) -> Column:
    """Count the elements of the sorted array ``bounds`` that are <= ``key``, using binary search.

    ``max_bounds`` must be at least the array's length. Returns 0 for a null key.
    """
    steps = [1 << bit for bit in reversed(range(max(max_bounds, 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
