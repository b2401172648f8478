"""Read job output along with each record's shard number and position within the shard."""

import re
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from shardwise.filesystem import list_directory
from shardwise.functions.paths import percent_decode
from shardwise.sources.datasets import read_inputs
from shardwise.sources.formats import Format, strict_reader
from shardwise.sources.text import read_lines
from shardwise.workspace import materialize

_PART_FILE_PATTERN = "^part-(?:[mr]-)?([0-9]+)"


def shard_of_file(file_name: Column | str = "_metadata.file_name") -> Column:
    """Extract the shard number from a part file name. Defaults to the row's source file."""
    return regexp_extract(file_name, _PART_FILE_PATTERN, 1).cast("int")


def read_parquet_shards(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet part files, adding each record's ``shard`` and 1-based position ``pos``."""
    records = strict_reader(spark).schema(schema).parquet(path)
    position = col("_metadata.row_index") + 1
    return records.select("*", shard_of_file().alias("shard"), position.alias("pos"))


def read_text_shards(
    spark: SparkSession, path: str, partition_col: str | None = None
) -> DataFrame:
    """Read each ``line`` of text part files with its ``shard`` and 1-based line number ``pos``.

    Lines are materialized with IDs that capture read order. Cumulative line counts give each
    split's offset, and this small table is joined back to the lines. ``partition_col`` is the
    column used to partition the output into subdirectories, if any.
    """
    lines = materialize(
        read_lines(spark, [path]).withColumn("id", monotonically_increasing_id())
    )
    splits = lines.groupBy("path", "split").agg(
        count("*").alias("n"), F.max("id").alias("last")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("path").orderBy("split"))
    file_cols = {"shard": shard_of_file(substring_index("path", "/", -1))}
    if partition_col:
        value = regexp_extract("path", f"/{re.escape(partition_col)}=([^/]*)/[^/]*$", 1)
        file_cols = {partition_col: percent_decode(value), **file_cols}
    split_offsets = splits.withColumns(
        {**file_cols, "shift": cumulative_count - splits.last}
    )
    joined = lines.join(materialize(split_offsets), ["path", "split"])
    return joined.select("line", *file_cols, expr("id + shift AS pos"))


def read_each_shard(spark: SparkSession, path: str, input_format: Format) -> DataFrame:
    """Read part files and add a ``shard`` column, for formats that do not expose file names.

    This plans one scan per file, so it suits outputs of up to a few hundred shards.
    """
    shard_dfs = [
        read_inputs(spark, f"{path}/{name}", input_format).withColumn(
            "shard", lit(int(match[1]))
        )
        for name in list_directory(spark, path)
        if (match := re.match(_PART_FILE_PATTERN, name))
    ]
    if not shard_dfs:
        return read_inputs(spark, path, input_format).withColumn("shard", lit(0))
    return reduce(DataFrame.unionByName, shard_dfs)


def number_across_shards(records: DataFrame) -> DataFrame:
    """Add ``row_no``, a global row number ordered by ``shard`` and ``pos``."""
    sizes = dict(records.groupBy("shard").count().collect())
    offsets = accumulate(
        (sizes.get(shard, 0) for shard in range(max(sizes, default=0))), initial=0
    )
    shard_offset = lit(list(offsets)).cast("array<bigint>")[col("shard")]
    return records.withColumn("row_no", shard_offset + col("pos"))
