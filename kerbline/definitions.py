"""Reference DuckDB SQL definitions of query results, stored in ``sql/`` next to each query's code.

The statements favour clarity over speed. A ``$name`` placeholder expands to the definition with that name.
"""

from __future__ import annotations

import re
from pathlib import Path


def _files(name: str, extra_roots: tuple[Path, ...]) -> list[Path]:
    return [
        path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]


def has_sql_definition(name: str, *extra_roots: Path) -> bool:
    """Return whether ``name`` has a SQL definition. Queries that cannot be expressed in SQL have none."""
    return bool(_files(name, extra_roots))


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load the definition of ``name`` from the library or ``extra_roots``, expanding placeholders recursively."""
    if not has_sql_definition(name, *extra_roots):
        raise KeyError(f"no SQL definition is called {name!r}")
    sql = _files(name, extra_roots)[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{load_sql_definition(match[1], *extra_roots)})",
        sql,
    )
