"""Tokens: JSON values encoded as strings that preserve their type and original text.

Spark's JSON readers normalise numbers (`2.50` becomes `2.5`, and as a variant `2.0` becomes `2`). When
reading values as strings, they cannot distinguish `3` from `"3"` or JSON null from a missing key. Loads
and type inference depend on these distinctions, so before a document is parsed, `tokenize` converts
each scalar to a JSON string whose padding encodes the original type:

    JSON             token
    "three"          ' three'     a string: a space, then its content
    2.50             '2.50 '      a number, true, false or null: the original literal, then a space
    [1] or {...}     '["1 "]'     a container: compact JSON with tokenized scalars
    (missing key)    NULL

`documents` extracts tokens from JSON text; this module decodes tokens into values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, lit, regexp_replace, rtrim, substr, when

from tablewright.functions import numbers

JSON_NULL, EMPTY_STRING = "null ", " "
JSON_TYPES = ("string", "integer", "decimal", "boolean", "null", "array", "object")

_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
_BARE_SCALAR = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
_PUNCTUATION = r"[ \t\r\n,\[\]{}]*"
# The lookbehind is only for performance: a string that follows a colon cannot be a key.
_KEY = rf'(?<!: )"{_STRING_BODY}"\s*:'
# Each match starts at the end of the previous one and no group backtracks, so matching takes linear time.
_UP_TO_NEXT_SCALAR = rf"\G({_PUNCTUATION}(?:{_KEY}{_PUNCTUATION})*+)"
_NEXT_SCALAR = rf'{_UP_TO_NEXT_SCALAR}(?:"({_STRING_BODY})"|({_BARE_SCALAR})(?!\s*:))'
_NEXT_TOKEN = rf'{_UP_TO_NEXT_SCALAR}(?:(") ({_STRING_BODY}")|"([^ ]+) ")'


def tokenize(document: Column) -> Column:
    """Replace each scalar in a JSON document with its token. Invalid JSON remains invalid."""
    return regexp_replace(document, _NEXT_SCALAR, '$1"$3 $2"')


def _untokenize(container: Column) -> Column:
    return regexp_replace(container, _NEXT_TOKEN, "$1$2$3$4")


def of_string(text: str) -> str:
    """Encode `text` as a string token."""
    return " " + text


def is_string(token: Column) -> Column:
    """Check whether the token is a JSON string."""
    return token.startswith(" ")


def is_object(token: Column) -> Column:
    """Check whether the token is an object. Parsing it with `from_json` yields its members as tokens."""
    return token.startswith("{")


def is_array(token: Column) -> Column:
    """Check whether the token is an array. Parsing it with `from_json` yields its elements as tokens."""
    return token.startswith("[")


def is_container(token: Column) -> Column:
    """Check whether the token is an array or an object."""
    return is_array(token) | is_object(token)


def is_populated(token: Column) -> Column:
    """Check whether the token is neither JSON null nor an empty string."""
    return ~token.isin(JSON_NULL, EMPTY_STRING)


def may_be_number(token: Column) -> Column:
    """Prefilter without a regex: return true for every scalar that starts with a digit or a minus sign."""
    return token.between(" -", " :") | token.between("-", ":")


def json_type(token: Column) -> Column:
    """Return the token's type from `JSON_TYPES`. A number with a fraction or exponent is 'decimal', even `2.0`."""
    return (
        when(is_string(token), "string")
        .when(is_array(token), "array")
        .when(is_object(token), "object")
        .when(token == JSON_NULL, "null")
        .when(token.isin("true ", "false "), "boolean")
        .when(
            token.contains(".") | token.contains("e") | token.contains("E"), "decimal"
        )
        .when(token.isNotNull(), "integer")
    )


def to_scalar_text(token: Column) -> Column:
    """Return a string's content or the original number or boolean literal; otherwise NULL."""
    is_number_or_boolean = token.endswith(" ") & (token != JSON_NULL)
    return when(is_string(token), _string_content(token)).when(
        is_number_or_boolean, rtrim(token)
    )


def to_text(token: Column) -> Column:
    """Like `to_scalar_text`, but return compact JSON for an array or object."""
    return to_scalar_text(token).when(is_container(token), _untokenize(token))


def to_json(token: Column) -> Column:
    """Serialize the token as JSON. JSON null becomes 'null', so it stays distinct from a missing key."""
    return (
        when(is_string(token), json_string(_string_content(token)))
        .when(is_container(token), _untokenize(token))
        .otherwise(rtrim(token))
    )


def text_or_json(token: Column) -> list[Column]:
    """Return a `text_value` column for scalars and a `json_value` column for containers. At most one is non-NULL."""
    json_value = when(is_container(token), _untokenize(token))
    return [to_scalar_text(token).alias("text_value"), json_value.alias("json_value")]


def to_integer(token: Column, sql_type: str = "int") -> Column:
    """Parse a number or string token as an integer; return NULL if invalid or out of range."""
    # Integer parsing allows surrounding whitespace, so the token's padding need not be trimmed.
    return numbers.to_integer(token, sql_type)


def is_bad_integer(
    token: Column, sql_type: str = "int", *, strict: bool = False
) -> Column:
    """Check whether a value is present but is not a valid integer. '' counts as present only if `strict`."""
    has_value = token != JSON_NULL if strict else is_populated(token)
    return token.isNotNull() & has_value & to_integer(token, sql_type).isNull()


def json_string(text: Column) -> Column:
    """Quote and escape plain text as a JSON string, preserving NULL."""
    return when(text.isNotNull(), btrim(F.to_json(array(text)), lit("[]")))


def _string_content(token: Column) -> Column:
    return substr(token, lit(2))
