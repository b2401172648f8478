"""Exact integer aggregates. Sums fail on overflow regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

WIDE_DECIMAL_TYPE = "decimal(38,0)"


def to_wide_decimal(value: Column | str) -> Column:
    """Cast ``value`` to a decimal wide enough to sum 64-bit values without overflow."""
    return (col(value) if isinstance(value, str) else value).cast(WIDE_DECIMAL_TYPE)


def to_bigint_checked(total: Column) -> Column:
    """Cast a wide decimal to bigint, failing the job on overflow."""
    bigint_total = total.try_cast("bigint")
    overflow_error = raise_error("a sum does not fit in 64 bits")
    return when(total.isNotNull() & bigint_total.isNull(), overflow_error).otherwise(
        bigint_total
    )


def exact_sum(value: Column | str) -> Column:
    """Sum a group as a bigint. Only the final total must fit, so row order does not matter."""
    return to_bigint_checked(F.sum(to_wide_decimal(value)))


def nearest_rank_percentile(
    value: str, cumulative_count: str, total: str, percent: int
) -> Column:
    """Return the smallest histogram value whose cumulative count reaches ``percent`` of the total."""
    return F.min(when(col(cumulative_count) * 100 >= col(total) * percent, col(value)))
