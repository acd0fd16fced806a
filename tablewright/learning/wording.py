"""Generate a one-sentence description of a draft column from its name and value profile."""

from __future__ import annotations

import re

from pyspark.sql import Column, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    count,
    left,
    lit,
    regexp_count,
    when,
)

from tablewright.functions import tokens

_MAX_CATEGORIES = 30
_MIN_WORDS_IN_PROSE = 4
_EXAMPLE_LENGTH = 40
# Description templates by column name suffix. {0} is the rest of the name and {1} is the entity.
_SUFFIX_TEMPLATES = {
    "at": "When the {1} was {0}",
    "on": "When the {1} was {0}",
    "count": "How many {0}s the {1} has",
    "cents": "The {0} of the {1} in cents",
    "grams": "The {0} of the {1} in grams",
    "id": "Which {0} the {1} refers to",
    "no": "The {0} number of the {1}",
}


def build_profile_aggregates(token: Column, value_class: Column) -> list[Column]:
    """Build the aggregates that `describe_field` needs, computed over a key's tokens of one value class."""
    plain_text = when(value_class == "text", token)
    return [
        count("*").alias("values"),
        approx_count_distinct(plain_text).alias("distinct_values"),
        avg(regexp_count(plain_text, lit(r"\S+"))).alias("mean_words"),
    ]


def format_example(token: Column) -> Column:
    """Format a scalar token as the truncated `example` quoted by `describe_field`."""
    return left(tokens.to_scalar_text(token), lit(_EXAMPLE_LENGTH))


def describe_field(name: str, entity: str, profile: Row) -> str:
    """For instance "The carrier of the shipment: one of about 6 categories, such as 'post'." """
    *leading_words, suffix = name.removeprefix("f_").split("_")
    entity = entity.replace("_", " ")
    if leading_words and suffix in _SUFFIX_TEMPLATES:
        subject = _SUFFIX_TEMPLATES[suffix].format(" ".join(leading_words), entity)
    else:
        subject = f"The {' '.join([*leading_words, suffix]).strip() or 'unnamed field'} of the {entity}"
    return f"{subject}: {_describe_values(profile)}."


def _describe_values(profile: Row) -> str:
    """Describe a field's values. Examples are omitted for email addresses and free text, which often contain PII."""
    if profile.value_class in (None, "email", "json"):
        return {
            None: "no values yet",
            "email": "an e-mail address",
            "json": "nested JSON",
        }[profile.value_class]
    if profile.value_class == "date":
        description = "a date as it was sent"
    elif profile.example in ("true", "false"):
        return "true or false"
    elif profile.value_class == "integer":
        description = "a whole number"
    elif re.fullmatch(r"-?[0-9]+\.[0-9]+", profile.example):
        description = "a decimal number"
    elif profile.distinct_values <= min(_MAX_CATEGORIES, profile["values"] / 3):
        description = f"one of about {profile.distinct_values} categories"
    elif profile.mean_words >= _MIN_WORDS_IN_PROSE:
        return f"free text of about {profile.mean_words:.0f} words"
    else:
        description = "a code" if profile.mean_words < 1.5 else "a name or short phrase"
    return f"{description}, such as {profile.example!r}"
