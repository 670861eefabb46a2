"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from ordermill.registry import QUERIES
from tests.support import build_csv_body, order

ROOT = Path(__file__).parents[1]


def test_readme_examples_run(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "orders.csv").write_text(build_csv_body([order("S1")]))
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    namespace = {"spark": spark}
    exec(re.sub('"(exports|tables)/"', rf'"{tmp_path}/\1"', code), namespace)
    assert namespace["result"].passed


def test_every_query_is_listed():
    text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(QUERIES)
