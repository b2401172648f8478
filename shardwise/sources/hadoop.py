"""Read and write typed key/value files, primarily SequenceFiles, using Hadoop formats.

PySpark's RDD methods infer a Writable from each Python value, so a small number in a 64-bit column
would be written as 32 bits. This module converts pairs entirely in the JVM, which preserves the
declared types and requires no Python workers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, isnotnull, isnull, lit
from pyspark.sql.types import NullType, StructField, StructType

from shardwise.filesystem import get_fs_and_path
from shardwise.operators.records import as_struct
from shardwise.session import overridden
from shardwise.settings import COMPRESSION_CODEC, JobRefused, Settings
from shardwise.sources.formats import Format

_IO = "org.apache.hadoop.io"
_MAPREDUCE = "org.apache.hadoop.mapreduce"
_PYTHON_API_PACKAGE = "org.apache.spark.api.python"
# Exclude the optimizer rules that replace an empty result with a zero-partition relation.
_KEEP_EMPTY_PARTITIONS = {
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"
    ),
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    ),
}

# Maps each Spark type to its Writable class and Spark encoder.
_WRITABLES = {
    "string": ("Text", "STRING"),
    "binary": ("BytesWritable", "BINARY"),
    "boolean": ("BooleanWritable", "BOOLEAN"),
    "int": ("IntWritable", "INT"),
    "bigint": ("LongWritable", "LONG"),
    "float": ("FloatWritable", "FLOAT"),
    "double": ("DoubleWritable", "DOUBLE"),
    "void": ("NullWritable", "STRING"),
}


@dataclass(frozen=True)
class CustomWritable:
    """A Writable class on the classpath, with its PySpark read and write ``Converter`` classes."""

    class_name: str
    read_converter: str | None = None
    write_converter: str | None = None


@dataclass(frozen=True)
class HadoopFormat(Format):
    """Key/value pairs in any ``org.apache.hadoop.mapreduce`` file format; SequenceFiles by default.

    Job settings are copied to the Hadoop configuration. Writables cannot be null, so a null key or
    value fails the job, as does a file whose types do not match the declared schema.

    Attributes:
        schema: The key and value fields, e.g. ``"k string, v bigint"``. ``void`` is NullWritable.
        input_class: The ``InputFormat`` class used for reading.
        output_class: The ``OutputFormat`` class used for writing.
        key: Overrides the default Writable for the key type.
        value: Overrides the default Writable for the value type.
        empty_files: Whether to write files for empty shards.
    """

    schema: StructType | str
    input_class: str = f"{_MAPREDUCE}.lib.input.SequenceFileInputFormat"
    output_class: str = f"{_MAPREDUCE}.lib.output.SequenceFileOutputFormat"
    key: CustomWritable | None = None
    value: CustomWritable | None = None
    empty_files: bool = False

    def read(
        self, spark: SparkSession, paths: Sequence[str], settings: Settings
    ) -> DataFrame:
        job = _create_hadoop_job(spark, settings)
        for path in paths:
            file_input_format = _get_jvm_class(
                spark, f"{_MAPREDUCE}.lib.input.FileInputFormat"
            )
            file_input_format.addInputPath(job, get_fs_and_path(spark, path)[1])
        conf = job.getConfiguration()
        conf.set("mapreduce.input.fileinputformat.input.dir.recursive", "true")
        fields, writables = self._sides()
        classes = [_load_class(spark, writable.class_name) for writable in writables]
        java_rdd = spark._jsc.newAPIHadoopRDD(
            conf, _load_class(spark, self.input_class), *classes
        )

        shared_conf = _get_jvm_class(
            spark, "org.apache.spark.util.SerializableConfiguration"
        )(conf)
        default_converter = _get_jvm_class(
            spark, f"{_PYTHON_API_PACKAGE}.WritableToJavaConverter"
        )(spark._jsc.broadcast(shared_conf))
        converters = [writable.read_converter for writable in writables]
        pairs = _convert_pairs(spark, java_rdd.rdd(), converters, default_converter)
        dataset = spark._jsparkSession.createDataset(
            pairs, _pair_encoder(spark, fields)
        )
        df = DataFrame(dataset.toDF(), spark).toDF(*fields.names)

        # Validate both key and value so that column pruning cannot hide a type mismatch.
        types_match = _has_declared_type(fields[0]) & _has_declared_type(fields[1])
        error_message = f"a file does not hold {fields.simpleString()}"
        checked = df.filter(assert_true(types_match, error_message).isNull())
        return checked.withColumns(
            {field.name: lit(None) for field in fields if _is_void(field)}
        )

    def write(self, df: DataFrame, path: str, settings: Settings) -> None:
        spark = df.sparkSession
        fields, writables = self._sides()
        if [field.dataType for field in df.schema] != [
            field.dataType for field in fields
        ]:
            raise JobRefused(
                f"{df.schema.simpleString()} is not {fields.simpleString()}"
            )

        with overridden(spark, _KEEP_EMPTY_PARTITIONS if self.empty_files else {}):
            pairs = getattr(df._jdf, "as")(_pair_encoder(spark, fields)).rdd()
        default_converter = _get_jvm_class(
            spark, f"{_PYTHON_API_PACKAGE}.JavaToWritableConverter"
        )()
        converters = [writable.write_converter for writable in writables]
        java_rdd = _convert_pairs(
            spark, pairs, converters, default_converter
        ).toJavaRDD()

        # LazyOutputFormat creates a file on the first record, so empty shards produce no files.
        conf = _create_hadoop_job(spark, settings).getConfiguration()
        conf.set("mapreduce.output.lazyoutputformat.outputformat", self.output_class)
        lazy_format = f"{_MAPREDUCE}.lib.output.LazyOutputFormat"
        output_format = _load_class(
            spark, self.output_class if self.empty_files else lazy_format
        )
        classes = [_load_class(spark, writable.class_name) for writable in writables]
        pair_rdd = _get_jvm_class(
            spark, "org.apache.spark.api.java.JavaPairRDD"
        ).fromJavaRDD(java_rdd)
        pair_rdd.saveAsNewAPIHadoopFile(path, *classes, output_format, conf)

    def _sides(self) -> tuple[StructType, list[CustomWritable]]:
        fields = as_struct(self.schema)
        types = [field.dataType.simpleString() for field in fields]
        if len(types) != 2 or not set(types) <= set(_WRITABLES):
            raise JobRefused(
                f"need a key and a value among {list(_WRITABLES)}, not {types}"
            )
        return fields, [
            custom or CustomWritable(f"{_IO}.{_WRITABLES[type_name][0]}")
            for custom, type_name in zip((self.key, self.value), types)
        ]


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _load_class(spark: SparkSession, name: str) -> JavaObject:
    return (
        _get_jvm_class(spark, "java.lang.Thread")
        .currentThread()
        .getContextClassLoader()
        .loadClass(name)
    )


def _create_hadoop_job(spark: SparkSession, settings: Settings) -> JavaObject:
    job = _get_jvm_class(spark, f"{_MAPREDUCE}.Job").getInstance(
        spark._jsc.hadoopConfiguration()
    )
    codec_conf = {COMPRESSION_CODEC: settings.codec} if settings.codec else {}
    for name, value in {**settings, **codec_conf}.items():
        job.getConfiguration().set(name, value)
    return job


def _convert_pairs(
    spark: SparkSession,
    pairs: JavaObject,
    converters: Sequence[str | None],
    default: JavaObject,
) -> JavaObject:
    key, value = (
        _get_jvm_class(spark, name)() if name else default for name in converters
    )
    return _get_jvm_class(spark, f"{_PYTHON_API_PACKAGE}.PythonHadoopUtil").convertRDD(
        pairs, key, value
    )


def _pair_encoder(spark: SparkSession, fields: StructType) -> JavaObject:
    encoders = _get_jvm_class(spark, "org.apache.spark.sql.Encoders")
    encoder_names = (_WRITABLES[field.dataType.simpleString()][1] for field in fields)
    return encoders.tuple(*(getattr(encoders, name)() for name in encoder_names))


def _is_void(field: StructField) -> bool:
    return isinstance(field.dataType, NullType)


def _has_declared_type(field: StructField) -> Column:
    """Return a predicate that validates the column against its declared type.

    A null check is sufficient: only NullWritable is read as null, and any other type mismatch
    fails as soon as the column is evaluated.
    """
    return isnull(field.name) if _is_void(field) else isnotnull(field.name)
