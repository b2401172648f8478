"""Tests for retries of partially completed tasks on workers that cannot import the library.

Task retries require a different Spark master setting, so the job runs in a subprocess.
"""

import json
import subprocess
import sys
from pathlib import Path

import shardwise
from tests.support import read_part_files

FLAKY_JOB_SCRIPT = """
import json, sys
sys.path.insert(0, sys.argv[1])

from pyspark import TaskContext
from shardwise import Counters, Job, PythonFormat, mapper, reducer, write_output
from shardwise.session import build_session

def fail_on_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("lost")

@mapper("k bigint, v bigint")
def by_parity(record, context):
    context.count("records", "mapped")
    if record.id % 500 == 499:
        fail_on_first_attempt()
    yield record.id % 2, 1

@reducer("k bigint, v bigint")
def add(key, values, context):
    context.count("keys", "reduced")
    fail_on_first_attempt()
    yield key, sum(values)

class Lines(PythonFormat):
    def encode(self, records, stream, settings):
        stream.write(str(list(records)).encode())
        fail_on_first_attempt()

spark = build_session("retries", {"spark.master": "local[2,2]", "spark.log.level": "OFF"})
counters = Counters(spark)
job = Job(["k"], by_parity, reducer=add, shards=2)
write_output(job.transform(spark.range(0, 1000, numPartitions=2), counters), "out", Lines())
print(json.dumps(sorted(counters.totals().collect())))
"""


def test_task_retries_do_not_duplicate_counts_or_output(tmp_path):
    command = [
        sys.executable,
        "-c",
        FLAKY_JOB_SCRIPT,
        str(Path(shardwise.__file__).parents[1]),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
    counters = json.loads(result.stdout.splitlines()[-1])
    assert counters == [["keys", "reduced", 2], ["records", "mapped", 1000]]
    assert read_part_files(tmp_path / "out") == ["[(0, 500)]", "[(1, 500)]"]
