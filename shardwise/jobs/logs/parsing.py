"""Parsing of tab-separated request log lines: time, visitor, URL, status and size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    get,
    isnull,
    split,
    substring,
    when,
)

from shardwise.operators.callbacks import Context, Records
from shardwise.operators.mapping import map_records, mapper
from shardwise.sources.tables import load_table
from shardwise.workspace import new_temp_path

_FIELDS = ("request_time", "visitor", "url", "status", "n_bytes")
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_STATUS_PATTERN = r"\A\d{3}\z"
_SIZE_PATTERN = r"\A(\d{1,12}|-)\z"


def parse_requests(log_lines: DataFrame) -> DataFrame:
    """Return each distinct line with its typed fields, or a rejection ``reason`` if invalid."""
    is_valid = isnull("reason")
    masked_fields = {name: when(is_valid, col(name)) for name in _FIELDS}
    return _parse_and_validate(log_lines).withColumns(masked_fields)


def parse_valid_requests(log_lines: DataFrame) -> DataFrame:
    """Return the typed fields of the valid lines."""
    return _parse_and_validate(log_lines).filter("reason IS NULL").select(*_FIELDS)


def write_requests(log_lines: DataFrame, output_path: str) -> DataFrame:
    """Write ``output/outcome=valid`` and ``output/outcome=quarantine``, and return both as one.

    A single write fills the two, so they are committed together and no line is lost between them.
    """
    parsed = parse_requests(log_lines)
    outcome = when(isnull("reason"), "valid").otherwise("quarantine")
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        output_path
    )
    return (
        log_lines.sparkSession.read.schema(parsed.schema)
        .parquet(output_path)
        .drop("outcome")
    )


@mapper(
    "log_id bigint, byte_offset bigint, pos int, param_name string, param_value string"
)
def emit_url_parameters(record: tuple, context: Context) -> Records:
    """Emit each query parameter of a line's URL without decoding, even if the line is invalid."""
    fields = (record.line or "").split("\t")
    query = fields[2].partition("?")[2] if len(fields) > 2 else ""
    for pos, parameter in enumerate(filter(None, query.split("&")), start=1):
        name, separator, value = parameter.partition("=")
        yield record.log_id, record.byte_offset, pos, name, value if separator else None


def log_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, write and return all log lines, quarantining invalid ones with a reason."""
    return write_requests(
        load_table(spark, data_dir, "log_lines"), new_temp_path(spark, "requests")
    )


def url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query parameters of all logged URLs."""
    lines = load_table(spark, data_dir, "log_lines").select(
        "log_id", "byte_offset", "line"
    )
    # Lines without a query string are filtered out in the scan and never reach Python.
    return map_records(lines.filter(col("line").contains("?")), emit_url_parameters)


def _parse_and_validate(log_lines: DataFrame) -> DataFrame:
    """Return each distinct line with its parseable fields and first validation error, if any."""
    split_lines = (
        log_lines.select("log_id", "byte_offset", "line").distinct()
        # Spark inlines a plain projection into every filter on it; a generator runs once per line.
        .select("*", explode(array(split("line", "\t"))).alias("fields"))
    )
    time, visitor, url, status, size = (get("fields", i) for i in range(len(_FIELDS)))
    timestamp = substring(time, 1, 19).try_cast("timestamp_ntz")
    reason = (
        when(~array_size("fields").eqNullSafe(len(_FIELDS)), "fields")
        .when(~time.rlike(_TIME_PATTERN) | timestamp.isNull(), "time")
        .when(visitor == "", "visitor")
        .when(url == "", "url")
        .when(~status.rlike(_STATUS_PATTERN), "status")
        .when(~size.rlike(_SIZE_PATTERN), "size")
    )
    typed_fields = (
        timestamp,
        visitor,
        url,
        status.try_cast("int"),
        size.try_cast("bigint"),
    )
    return split_lines.withColumns(
        dict(zip(_FIELDS, typed_fields), reason=reason)
    ).drop("fields")
