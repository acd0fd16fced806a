"""Normalise object names and payload keys. Case conversion applies only to ASCII letters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
)

_EXTENSION = r"\.[A-Za-z]++\z"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def name_stem(object_name: Column) -> Column:
    """Return the normalised stem of a file name, e.g. 'order' for 'daily/_Order-17.json'."""
    base_name = regexp_replace(substring_index(object_name, "/", -1), _EXTENSION, "")
    stem = rtrim(base_name, lit(digits + " -_"))
    return ascii_lower(ltrim(stem, lit("._")))


def name_words(key: Column) -> Column:
    """Split a key into lowercase ASCII alphanumeric words."""
    return regexp_extract_all(ascii_lower(key), lit("[a-z0-9]+"), 0)


def column_base(key: Column) -> Column:
    """Convert a key to a plain identifier: 'Full Name' becomes 'full_name' and '2fa' becomes 'f_2fa'."""
    return regexp_replace(array_join(name_words(key), "_"), "^(?![a-z])", "f_")


def is_time_like(key: Column) -> Column:
    """Check whether a key's name suggests a date or timestamp, so its numeric values are not measures."""
    return (key == "timestamp") | key.endswith("_at") | key.endswith("_date")
