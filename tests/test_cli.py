"""Tests for the command-line interface."""

import pytest

from shardwise.cli import main
from tests.support import read_part_files, write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_prints_default_histogram_without_arguments(capsys):
    main([])
    assert capsys.readouterr().out.split() == [f"({bucket},10)" for bucket in range(10)]


def test_histogram_accepts_range_slices_and_modulus(capsys):
    main("histogram --first -2 --last 3 --slices 4 --modulus 2".split())
    assert capsys.readouterr().out.split() == ["(-1,1)", "(0,3)", "(1,2)"]


def test_word_count_requires_input_path():
    with pytest.raises(SystemExit) as exc_info:
        main(["word-count"])
    assert exc_info.value.code == 2


def test_word_count_prints_output_dir(tmp_path, capsys):
    main(["word-count", write_files(tmp_path / "in", {"text": "b a b"})])
    assert read_part_files(capsys.readouterr().out.strip()) == ["a,1\nb,2\n"]


def test_submit_applies_settings_and_reports_counters(tmp_path, capsys):
    command = [
        "submit",
        "shardwise.jobs.counting.instrumented:INSTRUMENTED_WORD_COUNT",
        *("--input", write_files(tmp_path / "in", {"text": "b a b"})),
        *("-D", f"mapred.output.dir={tmp_path}/out", "-D", "mapred.reduce.tasks=1"),
        "--counters",
    ]
    main(command)
    assert read_part_files(tmp_path / "out") == ["a,1\nb,2\n"]
    assert capsys.readouterr().out.endswith("words\tdistinct\t2\nwords\temitted\t3\n")
    with pytest.raises(SystemExit, match="exists already"):
        main(command)


def test_lists_and_runs_builtin_jobs_by_name(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "\nmod_histogram: The values of number_pairs" in capsys.readouterr().out
    main(["run", "mod_histogram", odd_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["bucket", "cnt"]
    with pytest.raises(SystemExit, match="no job named"):
        main(["run", "nothing", odd_dir, f"{tmp_path}/other"])
