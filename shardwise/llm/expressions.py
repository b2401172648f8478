"""Building blocks for column expressions over arrays and texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    inline,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(_powers_of_two(size(sorted_array)), lit(0), advance)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Uses log(n) passes, because appending to an accumulator would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - step))))

    def scan(values: Column) -> Column:
        nullable_values = transform(values, lambda _, i: get(values, i))
        return aggregate(_powers_of_two(size(values)), nullable_values, scan_step)

    return let(numbers, scan)


def draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars``, if present, where the text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    paired = docs.select(struct("*").alias("old"), text.alias("new"))
    old_row, new_text = paired.old, paired.new
    n_chars = when(new_text.eqNullSafe(old_row.text), old_row.n_chars).otherwise(
        length(new_text)
    )
    updated_row = old_row.withField("text", new_text).withField("n_chars", n_chars)
    return paired.select(inline(array(updated_row)))


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two from the largest not exceeding ``limit`` down to 1."""
    highest_bit = length(F.bin(limit)) - 1
    return transform(
        sequence(highest_bit, lit(0), lit(-1)),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )
