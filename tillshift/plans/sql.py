"""Load the DuckDB SQL files stored alongside the named queries."""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(query: Callable) -> bool:
    """Return whether the query has an equivalent SQL file."""
    return query.__name__ in _SQL_FILES


def get_sql(query: Callable) -> str:
    """Return the query's SQL equivalent as a self-contained statement over the input tables."""
    return _expand_ctes(query.__name__)


def _expand_ctes(name: str) -> str:
    """Read a SQL file and recursively prepend the files it references by name as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)) & _SQL_FILES.keys()
    )
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{_expand_ctes(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
