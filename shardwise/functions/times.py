"""Date and time arithmetic on ``TIMESTAMP_NTZ`` columns.

These expressions avoid ``date_trunc`` and ``unix_timestamp``, which convert through the session
time zone and shift timestamps that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, trunc


def epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00:00."""
    return (moment - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))


def week_start(moment: Column) -> Column:
    """Return the date of the Monday on or before ``moment``."""
    return trunc(moment.cast("date"), "week")
