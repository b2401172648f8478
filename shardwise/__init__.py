"""Keyed batch and stream processing on Spark: map, shard, sort and reduce."""

import sys

from pyspark import cloudpickle

from shardwise.operators.callbacks import Context
from shardwise.operators.counters import Count, Counted, Counters
from shardwise.operators.grouping import Combine
from shardwise.operators.layout import Layout, python_partitioner, range_partitioner
from shardwise.operators.mapping import Mapper, map_records, mapper
from shardwise.operators.reducing import Reducer, fold_by_key, reduce_records, reducer
from shardwise.plans.chain import run_chain
from shardwise.plans.job import Input, Job
from shardwise.settings import JobRefused, Settings
from shardwise.sources.codecs import PythonFormat
from shardwise.sources.datasets import read_inputs, write_output
from shardwise.sources.formats import Format, SparkFormat
from shardwise.sources.hadoop import CustomWritable, HadoopFormat
from shardwise.sources.offsets import OffsetTextFormat
from shardwise.sources.stored_table import StoredTable
from shardwise.sources.text import TextFormat
from shardwise.sources.whole_files import WholeFileFormat

__all__ = [
    "Combine",
    "Context",
    "Count",
    "Counted",
    "Counters",
    "CustomWritable",
    "Format",
    "HadoopFormat",
    "Input",
    "Job",
    "JobRefused",
    "Layout",
    "Mapper",
    "OffsetTextFormat",
    "PythonFormat",
    "Reducer",
    "Settings",
    "SparkFormat",
    "StoredTable",
    "TextFormat",
    "WholeFileFormat",
    "fold_by_key",
    "map_records",
    "mapper",
    "python_partitioner",
    "range_partitioner",
    "read_inputs",
    "reduce_records",
    "reducer",
    "run_chain",
    "write_output",
]

# Pickle library code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
