"""Column type inference from incoming values. A single incompatible value is enough to widen a type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, count_if, get, lit, when

from tablewright.functions import numbers, tokens
from tablewright.functions.names import is_time_like
from tablewright.plans.design import BIGINT, INTEGER, INTEGER_TYPES, JSON, TEXT

# Bit flags for a value's type. `_QUOTED` is added to the first three for a JSON string.
_FITS_INT = 1
_FITS_BIGINT = 2
_NO_INTEGER = 4
_NESTED = 8
_QUOTED = 16


def type_evidence(token: Column) -> Column:
    """Return the type evidence bitmask for a value, or 0 for JSON null and ''.

    Evidence is combined with `bit_or`, across both values and batches.
    """
    # Reference the parsed number only once, because inside a lambda every reference would re-evaluate it.
    fits_int = numbers.fits_int(tokens.to_integer(token, "bigint"))
    width_bit = coalesce(
        get(lit([_FITS_BIGINT, _FITS_INT]), fits_int.cast("int")), lit(_NO_INTEGER)
    )
    quoted_bit = when(tokens.is_string(token), _QUOTED).otherwise(0)
    return (
        when(~tokens.is_populated(token), 0)
        .when(tokens.is_container(token), _NESTED)
        .otherwise(width_bit + quoted_bit)
    )


def inferred_type(key: Column, evidence: Column) -> Column:
    """Infer a new column's type: an integer type if all values are JSON integers, json if all are nested, else text."""
    return (
        when(evidence == _NESTED, JSON)
        .when(is_time_like(key), TEXT)
        .when(evidence == _FITS_INT, INTEGER)
        .when(evidence.isin(_FITS_BIGINT, _FITS_BIGINT | _FITS_INT), BIGINT)
        .otherwise(TEXT)
    )


def widen_type(stored_type: str, evidence: int) -> str:
    """Return an existing column's type, widening integer types as needed. Digit strings count as integers."""
    if stored_type not in INTEGER_TYPES:
        return stored_type
    if evidence & (_NO_INTEGER | _NESTED):
        return TEXT
    return BIGINT if evidence & _FITS_BIGINT else stored_type


def infer_types(fields: DataFrame) -> DataFrame:
    """Infer a column type for each key from (`field_key`, `token`) rows."""
    token = col("token")
    return fields.groupBy("field_key").agg(
        count_if(tokens.is_populated(token)).alias("value_count"),
        inferred_type(col("field_key"), bit_or(type_evidence(token))).alias(
            "column_type"
        ),
    )
