"""Column expressions for source file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def strip_scheme(path: Column | str) -> Column:
    """Strip the scheme and authority from a qualified path."""
    return regexp_replace(path, "^[^:/]+:(//[^/]*)?", "")


def source_file_path() -> Column:
    """Return the decoded path of each row's source file, without scheme or authority."""
    return percent_decode(strip_scheme("_metadata.file_path"))


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded characters in ``text``."""
    # Escape plus signs first: url_decode uses form encoding and would turn them into spaces.
    return url_decode(replace(text, lit("+"), lit("%2B")))
