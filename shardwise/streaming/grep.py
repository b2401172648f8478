"""Streaming grep that appends matching lines to an output directory exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shardwise.streaming.base import StreamJob

SERVER_ERROR_PATTERN = r"\t5[0-9]{2}\t"


class GrepStream(StreamJob):
    """Filters a stream with ``schema`` to rows whose ``line`` contains a match for a Java regex.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, pattern: str
    ):
        super().__init__(spark, folder)
        self.output = f"{folder}/hits"
        self._schema = schema
        self._pattern = pattern

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        matches = stream.filter(col("line").rlike(self._pattern))
        return matches.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.output)
