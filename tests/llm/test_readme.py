"""Test that the examples in the package's README run as written."""

import re
from pathlib import Path

from shardwise import llm


def test_readme_examples_run(spark, sample_dir):
    namespace = {"spark": spark, "folder": sample_dir}
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    token_counts = dict(namespace["tokens"].collect())
    assert (
        set(token_counts) == {"src0", "src1"}
        and 2.5 < token_counts["src0"] / token_counts["src1"] < 3.5
    )
    assert "<|end|><|assistant|>" in namespace["segments"].first().text
