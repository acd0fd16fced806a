"""Helpers for referencing, combining and reusing `Column` expressions."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterable
from functools import reduce, wraps
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    get,
    isnotnull,
    lit,
    size,
    transform,
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots, backticks and reserved words are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Return text as a hex-encoded SQL constant so that quotes, backslashes and `${...}` are not interpreted."""
    return f"CAST(X'{text.encode().hex()}' AS string)"


def column_named(name: str) -> Column:
    """Reference a column by its literal name. Use this for every name that comes from a design or from data."""
    return col(quoted(name))


def null(sql_type: str) -> Column:
    """Return a NULL literal of the given type."""
    return lit(None).cast(sql_type)


def string_array(values: Iterable[str | Column]) -> Column:
    """Build an `array<string>` that keeps its type even when empty."""
    return array(*map(lit, values)).cast("array<string>")


def values_as_text(table: DataFrame, names: Iterable[str]) -> Column:
    """Combine the named columns of a table into one `array<string>`."""
    types = dict(table.dtypes)
    values = [
        quoted(name) if types[name] == "string" else column_named(name).cast("string")
        for name in names
    ]
    return array(*values).cast("array<string>")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the `conditions` that are true in each row. Conditions must not be NULL."""
    return size(array_remove(array(*conditions), False))


def count_non_null(names: Iterable[str]) -> Column:
    """Count the named columns that are not NULL in each row."""
    return count_true(isnotnull(quoted(name)) for name in names)


def reused(build: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Memoize a large expression per input `Column` object, since building each node requires JVM calls."""
    cache: dict[int, Column] = {}

    @wraps(build)
    def wrapper(column: Column) -> Column:
        if id(column) not in cache:
            cache[id(column)] = build(column)
            weakref.finalize(column, cache.pop, id(column), None)
        return cache[id(column)]

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, regardless of how often `body` references it."""
    return get(transform(array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap a select expression so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter it pushes down, which would
    repeat JSON parsing. A single-row generator blocks this predicate pushdown.
    """
    return explode(array(value))
