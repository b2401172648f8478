"""Keyed batch jobs on Spark. Without a command, counts the numbers 1 to 100 by their last digit."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shardwise import jobs
from shardwise.jobs.counting.histograms import (
    DEFAULT_LAST_NUMBER,
    count_range_remainders,
)
from shardwise.jobs.counting.word_count import OUTPUT_SUFFIX, count_words_in_files
from shardwise.operators.counters import Counters
from shardwise.session import build_session
from shardwise.settings import JobRefused
from shardwise.sources.datasets import check_output, write_output
from shardwise.sources.formats import PARQUET

TableJob = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On ``JobRefused``, exit with the error message and a non-zero status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is None:
        arguments = parser.parse_args(["histogram"])
    try:
        arguments.run(arguments)
    except JobRefused as exc:
        raise SystemExit(f"refused: {exc}") from exc


def table_jobs() -> dict[str, TableJob]:
    """Discover the built-in jobs that take ``(spark, data_dir)`` and return them by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_table_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if is_table_job and not name.startswith(("_", "load_")):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shardwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command")

    def add_command(
        name: str, fn: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=fn.__doc__, description=fn.__doc__)
        subparser.set_defaults(run=fn)
        return subparser

    histogram = add_command("histogram", _histogram)
    histogram.add_argument("--first", type=int, default=1)
    histogram.add_argument("--last", type=int, default=DEFAULT_LAST_NUMBER)
    histogram.add_argument("--slices", type=int, default=10)
    histogram.add_argument("--modulus", type=int, default=10)

    word_count = add_command("word-count", _word_count)
    word_count.add_argument("input", help="a text file or a folder of them")
    word_count.add_argument(
        "--output", help=f"default: the input path plus {OUTPUT_SUFFIX}"
    )
    word_count.add_argument(
        "--shards", type=int, default=1, help="number of sorted files"
    )

    submit = add_command("submit", _submit)
    submit.add_argument("job", help="where the Job is defined, as package.module:NAME")
    submit.add_argument(
        "--input", action="append", help="default: mapred.input.dir; repeatable"
    )
    submit.add_argument("--output", help="default: mapred.output.dir")
    submit.add_argument(
        "-D", dest="settings", action="append", default=[], metavar="NAME=VALUE"
    )
    submit.add_argument(
        "--overwrite", action="store_true", help="replace an earlier output"
    )
    submit.add_argument(
        "--counters", action="store_true", help="gather and print the counters"
    )

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("name", help="one of the names that 'list' prints")
    run.add_argument("data_dir", help="the folder of the tables")
    run.add_argument("output", help="the folder for the result")
    run.add_argument(
        "--overwrite", action="store_true", help="replace an earlier output"
    )
    return parser


def _histogram(arguments: argparse.Namespace) -> None:
    """Count a range of integers by remainder and print (bucket,count) pairs."""
    spark = build_session("histogram")
    histogram = count_range_remainders(
        spark, arguments.first, arguments.last, arguments.slices, arguments.modulus
    )
    for bucket, count in histogram.orderBy("bucket").toLocalIterator():
        print(f"({bucket},{count})")


def _word_count(arguments: argparse.Namespace) -> None:
    """Count words in text files and write sorted word,count lines, overwriting existing output."""
    spark = build_session("word-count")
    print(
        count_words_in_files(spark, arguments.input, arguments.output, arguments.shards)
    )


def _submit(arguments: argparse.Namespace) -> None:
    """Run a user-defined Job with file input and output."""
    settings = dict(setting.partition("=")[::2] for setting in arguments.settings)
    spark = build_session(arguments.job)
    job = pkgutil.resolve_name(arguments.job).configured(settings)
    counters = Counters(spark) if arguments.counters else None
    job.run(
        spark,
        arguments.input,
        arguments.output,
        overwrite=arguments.overwrite,
        counters=counters,
    )
    if counters:
        for row in (
            counters.totals().orderBy("counter_group", "counter_name").toLocalIterator()
        ):
            print(*row, sep="\t")


def _list(arguments: argparse.Namespace) -> None:
    """List the built-in jobs for the standard tables."""
    for name, function in table_jobs().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0].replace('``', '')}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on the standard tables and write the result as Parquet."""
    job = table_jobs().get(arguments.name)
    if job is None:
        raise JobRefused(f"there is no job named {arguments.name}")
    spark = build_session(arguments.name)
    check_output(spark, arguments.output, arguments.data_dir, arguments.overwrite)
    result = job(spark, arguments.data_dir)
    write_output(result, arguments.output, PARQUET, overwrite=arguments.overwrite)
