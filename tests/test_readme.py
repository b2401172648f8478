"""Tests that the README examples run as written."""

import re
from pathlib import Path

from tests.support import read_part_files, write_files


def test_readme_examples_run(spark, tmp_path):
    write_files(tmp_path / "books", {"text": "to be\n\nor no\n"})
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, {"spark": spark, "folder": tmp_path})
    initials = spark.sparkContext.sequenceFile(f"{tmp_path}/initials").collectAsMap()
    assert initials == {"to": 1, "be": 1, "or": 1, "no": 1}
    assert read_part_files(tmp_path / "first-lines") == ["5\tor no\n"]
    assert read_part_files(tmp_path / "line-starts")[0].startswith(
        "be\t0\t1\nno\t0\t1\no\t1\n"
    )
