"""Reference implementations of the queries in plain SQL that DuckDB can run.

The statements live in the ``sql`` folder next to each query's code, and the tests compare the two.
They favour obvious correctness over speed. In a file, ``${name}`` references the result of another
file, and ``${name on rows}`` references that result computed from ``rows`` instead of the extract.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?: on (\w+))?\}")
_EXTRACT_RELATION = "extract_rows"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_SQL_FILES)


def render_sql(name: str, on: str = _EXTRACT_RELATION) -> str:
    """Render a self-contained statement over a dataset's tables, reading orders from ``on``."""
    ctes: dict[str, str] = {}

    def register_cte(query_name: str, source: str) -> str:
        if query_name == _EXTRACT_RELATION and source != _EXTRACT_RELATION:
            return register_cte(source, _EXTRACT_RELATION)
        cte_name = (
            query_name if source == _EXTRACT_RELATION else f"{query_name}_on_{source}"
        )
        if cte_name not in ctes:
            sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
            ctes[cte_name] = _INCLUDE_PATTERN.sub(
                lambda match: register_cte(match[1], match[2] or source), sql
            )
        return cte_name

    final_cte = register_cte(name, on)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {final_cte}"
