"""Tokenization helpers. Words are delimited by space, tab, LF, CR and form feed.

Vertical tabs and Unicode spaces are not delimiters. Case and punctuation are preserved.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rlike,
)

WORD_PATTERN = r"[^ \t\n\r\f]+"

_find_words = re.compile(WORD_PATTERN).findall


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of words. Returns null for null input."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_words(text: str | None) -> list[str]:
    """Tokenize a Python string, for use inside mappers."""
    return _find_words(text) if text else []


def has_words(text: Column | str) -> Column:
    """Check whether ``text`` contains at least one word. Returns false for null input."""
    return coalesce(rlike(text, lit(WORD_PATTERN)), lit(False))


def normalize_word(word: Column | str) -> Column:
    """Lowercase ``word`` and strip leading and trailing ASCII punctuation."""
    return lower(regexp_extract(word, r"(?s)\P{Punct}(?:.*\P{Punct})?", 0))


def sliding_windows(items: Column | str, window_size: int) -> Column:
    """Return a struct of ``window_size`` elements starting at each index, null-padded at the end.

    Uses array slices instead of a lambda to stay within whole-stage code generation.
    """
    return arrays_zip(
        *(
            F.slice(items, start, array_size(items))
            for start in range(1, window_size + 1)
        )
    )
