"""Equivalent DuckDB queries that the tests use to verify job output.

A job's SQL equivalent is the file ``<job name>.sql`` next to its code. It references input tables
by name, and ``{{ name }}`` inlines another SQL equivalent as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_sql_equivalent(name: str) -> bool:
    """Return whether a query with this name exists. Estimates and ML models have none."""
    return name in _find_sql_files()


def twin(name: str) -> str:
    """Load the named query and recursively expand its ``{{ name }}`` references."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{ (\w+) \}\}", lambda match: f"(\n{twin(match[1])})", template)
