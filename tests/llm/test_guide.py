"""Tests that the corpus operators README example runs against the current code."""

import re
from pathlib import Path

import ordermill.llm


def test_readme_example_runs(spark, datasets, tmp_path):
    readme = (
        Path(ordermill.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    (code,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    code = code.replace('"dataset/', f'"{datasets["sf0.001"]}/')
    namespace = {"spark": spark}
    exec(code.replace('"shards/', f'"{tmp_path}/shards/'), namespace)
    assert (
        0
        < namespace["sequences"].count()
        < namespace["shards"].count()
        < namespace["good"].count()
    )
