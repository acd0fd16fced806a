"""Parse numbers from strings without rounding, truncating or failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, when

_INTEGER_PATTERN = r"^\s*+[+-]?+[0-9]++\s*+\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,15}(\.[0-9]{1,15})?\z"


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace; return NULL if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def fits_int(number: Column) -> Column:
    """Check whether a bigint fits in an int. Unlike `between`, this evaluates the expression only once."""
    return shiftright(number, 31).isin(-1, 0)


def to_cents(text: Column) -> Column:
    """Convert a plain decimal amount to cents, rounding half away from zero; return NULL for other input."""
    return when(
        text.rlike(_AMOUNT_PATTERN),
        F.round(text.try_cast("decimal(30, 15)") * 100).cast("bigint"),
    )
