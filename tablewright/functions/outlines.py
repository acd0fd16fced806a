"""Rewrite JSON that exceeds Spark's parser limits into a parseable form, using built-in functions.

Regardless of its options, the parser cannot read a key longer than 50,000 characters or return a value
nested more than 1,000 levels deep. It can still skip such a value and read strings of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    get,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from tablewright.functions.columns import let

_STRING_BODY = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+'
)
_STRING = f'"{_STRING_BODY}"'
_SHORT_BODY = r'(?:[^"\\]|\\.){0,10000}+'
_MAX_KEY_BYTES = 50_000


def blank_strings(document: Column) -> Column:
    """Replace all keys and string values with empty strings, without changing whether the JSON is valid."""
    return regexp_replace(document, rf'\G([^"]*+){_STRING}', '$1""')


def blank_long_keys(document: Column) -> Column:
    """Replace keys that may exceed the parser limit with '', without changing whether the JSON is valid."""
    next_string_pattern = (
        rf'\G([^"]*+)"(?:({_SHORT_BODY})"|({_STRING_BODY})"(?!\s*+:)|{_STRING_BODY}")'
    )
    blanked = regexp_replace(document, next_string_pattern, '$1"$2$3"')
    return when(octet_length(document) > _MAX_KEY_BYTES, blanked).otherwise(document)


def flatten_container(container: Column) -> Column:
    """Flatten a valid, tokenized container into a JSON array of tokens. For objects, keys and tokens alternate."""

    def rewrite(lexeme: Column, depth: Column) -> Column:
        return (
            when((depth == 2) & lexeme.isin("[", "{"), concat(lit('"'), lexeme))
            .when(depth > 1, regexp_replace(lexeme, r'["\\]', r"\\$0"))
            .when((depth == 1) & lexeme.isin("]", "}"), concat(lexeme, lit('"')))
            .when(lexeme.startswith('"'), lexeme)
            .otherwise(translate(lexeme, "{}:", "[],"))
        )

    lexemes = regexp_extract_all(container, lit(_STRING + r"|[\[\]{},:]"), 0)
    return let(
        lexemes,
        lambda items: array_join(zip_with(items, _nesting_depths(items), rewrite), ""),
    )


def _nesting_depths(lexemes: Column) -> Column:
    """Compute the nesting depth after each lexeme, using a prefix sum whose stride doubles on each pass."""

    def prefix_sum_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums,
            lambda total, position: total + zeroifnull(get(sums, position - stride)),
        )

    depth_deltas = transform(
        lexemes,
        lambda lexeme: lexeme.isin("[", "{").cast("int")
        - lexeme.isin("]", "}").cast("int"),
    )
    return aggregate(
        sequence(lit(0), log2(size(lexemes)).cast("int")), depth_deltas, prefix_sum_step
    )
