"""DuckDB SQL reference implementations of the exact queries, used as an independent check and not tuned for scale.

Each file is named after its result. A first line ``-- uses: a, b`` declares the other files, here or in
``parts``, that it reads as tables. ``<WS>`` is a placeholder for a regex class matching all Unicode whitespace.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _collect_sql_fragments(name: str, fragments: dict[str, str]) -> None:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else ():
        _collect_sql_fragments(dependency, fragments)
    fragments.setdefault(name, sql)


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies included as CTEs."""
    fragments: dict[str, str] = {}
    _collect_sql_fragments(name, fragments)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in fragments.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace("<WS>", _WHITESPACE_PATTERN)
