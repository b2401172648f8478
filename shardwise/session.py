"""Spark session helpers for the CLI and tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``conf``.

    Jobs do not depend on these defaults, so an externally created session also works.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``conf`` to the session and restore the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
