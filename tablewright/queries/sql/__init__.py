"""DuckDB SQL reference implementations of the queries, over views named after the exported tables.

The library never runs these statements; the tests use them to verify query results. In a SQL file,
`{{ name }}` includes `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def list_statement_names() -> set[str]:
    """Return the names of all statements, including both reference queries and shared subqueries."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", template
    )
