"""Helpers for comparing results and inspecting query plans and output files."""

import contextlib
import inspect
import io
import math
from pathlib import Path

import duckdb
from pyspark.sql.functions import spark_partition_id

from shardwise.sources.tables import SCHEMAS, table_path


@contextlib.contextmanager
def session_conf(spark, conf):
    original_conf = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def rows(df):
    """Collect rows as tuples, preserving partition order and row order within each partition."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets.

    Floats may differ by rounding, so they are excluded from the sort key used to align rows.
    """

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for got, want in zip(actual, expected):
        assert got == want or all(map(_close, got, want)), f"{got} != {want}"


def _close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def get_sql_path(job):
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def assert_matches_sql(df, data_dir, sql):
    result = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(rows(df), result.fetchall())


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def hash_text_key(text):
    """Compute the default hash of a text key byte by byte."""
    hash_code = 1
    for byte in memoryview(text.encode()).cast("b"):
        hash_code = (31 * hash_code + byte) % 2**31
    return hash_code


def write_files(directory, contents):
    """Write a mapping of relative paths to text or bytes, and return the directory path."""
    for name, content in contents.items():
        file = directory / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(directory)


def list_part_files(directory):
    return sorted(Path(directory).glob("part-*"))


def read_part_files(directory):
    return [file.read_bytes().decode() for file in list_part_files(directory)]
