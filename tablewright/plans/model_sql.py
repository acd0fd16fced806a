"""Generate readable SQL models for discovered tables, suitable for editing and version control."""

from __future__ import annotations

import re
from collections.abc import Iterable

from tablewright.functions.columns import quoted
from tablewright.plans.design import JSON, ColumnDesign, TableDesign

RECORDS_VIEW = "staging_records"


def model_sql(design: TableDesign, stems: Iterable[str]) -> str:
    """Build a query that selects a design's columns from unprocessed records with the given file name stems."""
    select_exprs = ["id AS source_id", "object_name AS source_object"]
    select_exprs += [
        f"{_build_column_sql(column)} AS {quoted(column.name)}"
        for column in design.columns
    ]
    stem_literals = ", ".join(map(_to_sql_literal, sorted(stems)))
    condition = f"stem IN ({stem_literals})" if stem_literals else "false"
    return (
        "SELECT\n  "
        + ",\n  ".join(select_exprs)
        + f"\nFROM {RECORDS_VIEW}\nWHERE {condition}\n"
    )


def _build_column_sql(column: ColumnDesign) -> str:
    sources = [
        f"{'jsons' if column.type == JSON else 'texts'}[{_to_sql_literal(key)}]"
        for key in column.keys
    ]
    expr = f"coalesce({', '.join(sources)})" if len(sources) > 1 else "".join(sources)
    return (
        f"CAST({expr or 'NULL'} AS {column.sql_type})"
        if column.is_integer or not expr
        else expr
    )


def _to_sql_literal(text: str) -> str:
    """Build a SQL literal, Unicode-escaping single quotes, backslashes, control characters and '$' (Spark variables)."""
    return (
        "'"
        + re.sub(r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )
