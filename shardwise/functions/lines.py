"""Format and parse records as unquoted, delimited text lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    left,
    length,
    lit,
    substring_index,
)


def format_record(*fields: Column, separator: str = "\t") -> Column:
    """Join fields with ``separator``, without quoting or escaping.

    Null fields are omitted along with their separators.
    """
    return concat_ws(separator, *(field.cast("string") for field in fields))


def is_count_line(line: Column, max_digits: int) -> Column:
    """Check that ``line`` is ``word,count`` with a non-empty word and 1 to ``max_digits`` digits."""
    return coalesce(line.rlike(rf"(?s).,[0-9]{{1,{max_digits}}}\z"), lit(False))


def parse_count_line(line: Column) -> tuple[Column, Column]:
    """Parse a ``word,count`` line into ``word`` and ``cnt`` columns.

    Splits on the last comma, since words may contain commas.
    """
    count_str = substring_index(line, ",", -1)
    word = left(line, length(line) - length(count_str) - 1)
    return word.alias("word"), count_str.cast("bigint").alias("cnt")
