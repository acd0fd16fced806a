"""Strict JSON parsing: the input must be exactly one standard JSON value, or the result is NULL.

Values are returned as `tokens`. There is no limit on length or nesting depth. The rare document that
exceeds Spark's parser limits is parsed again through `outlines`; all other documents are parsed once.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    element_at,
    format_string,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    octet_length,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions import outlines, tokens
from tablewright.functions.columns import any_of, let, reused, string_array

_TEXT = StringType()
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Shorter documents cannot exceed the parser's nesting limit.
_MIN_OVERSIZED_BYTES = 1_900
# Randomized so that a document cannot spoof the end marker that `_parse` appends.
_MARKER = "m" + secrets.token_hex(5)
_MARKER_SCHEMA = StructType([StructField(_MARKER, _TEXT)])


@reused
def is_json(document: Column) -> Column:
    """Check whether the document is exactly one standard JSON value."""
    return (
        _parse(tokens.tokenize(document), _TEXT).isNotNull()
        | _flatten_oversized(document).isNotNull()
    )


def kind(document: Column) -> Column:
    """Classify valid JSON as 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    first_char = _first_character(document)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )


def is_empty_object(document: Column) -> Column:
    """Check whether the document is an empty JSON object."""
    return document.rlike(r"^\s*+\{\s*+\}\s*+\z")


def may_contain_any(document: Column, names: Iterable[str]) -> Column:
    """Prefilter without parsing: return false only if no key or string value matches any of the names.

    Documents containing a backslash always pass, because escape sequences could encode a name.
    """
    return any_of(
        document.contains(text)
        for text in [*(f'"{name}"' for name in dict.fromkeys(names)), "\\"]
    )


@reused
def written_keys(document: Column) -> Column:
    """Return the top-level keys in source order, including duplicates, or NULL for a non-object."""
    parsed_keys = map_keys(_parse(document, MapType(_TEXT, _TEXT)))
    return _when_starts_with(
        "{",
        document,
        coalesce(parsed_keys, _every_other(_flatten_oversized(document), 0)),
    )


def keys(document: Column) -> Column:
    """Return the distinct top-level keys in code point order, or NULL for a non-object."""
    return sort_array(array_distinct(written_keys(document)))


def has_duplicate_keys(written: Column) -> Column:
    """Check whether the result of `written_keys` contains duplicates."""
    return size(array_distinct(written)) < size(written)


@reused
def members(document: Column) -> Column:
    """Return a map of top-level keys to tokens, or NULL for a non-object.

    A duplicate key keeps its first position and its last value.
    """
    parsed = let(
        _parse(tokens.tokenize(document), MapType(_TEXT, _TEXT)), _deduplicate_keys
    )
    return _when_starts_with(
        "{", document, coalesce(parsed, _oversized_members(document))
    )


def to_json_object(members: Column) -> Column:
    """Serialize a map of keys to tokens as a JSON object."""
    serialized_members = transform(
        map_entries(members),
        lambda member: concat_ws(
            ":", tokens.json_string(member["key"]), tokens.to_json(member["value"])
        ),
    )
    return concat(lit("{"), array_join(serialized_members, ","), lit("}"))


def to_struct(document: Column, schema: StructType) -> Column:
    """Parse an object into a (nested) struct of tokens, or return NULL if it does not match the schema.

    Intended for fixed-schema messages whose fields have ordinary names and nest fewer than 1,000 levels deep.
    Members outside the schema are skipped regardless of size.
    """
    return _parse_token_struct(outlines.blank_long_keys(document), schema)


def extract_keys(document: Column, key_names: Sequence[str]) -> Column:
    """Extract the tokens of distinct keys into a struct with fields `k0`, `k1`, ..., or NULL for a non-object.

    The parser skips all other members. Fields are named by position, because JSON keys are
    case-sensitive and struct fields are not.
    """
    positional_schema = StructType(
        [StructField(f"k{position}", _TEXT) for position in range(len(key_names) + 1)]
    )
    extracted = _parse_token_struct(
        document, StructType([StructField(key, _TEXT) for key in key_names])
    ).cast(positional_schema)

    def extract_from_map(token_map: Column) -> Column:
        names = from_json(
            lit(json.dumps(list(key_names))),
            ArrayType(_TEXT),
            _UNLIMITED_PARSER_OPTIONS,
        )
        entries = transform(
            names,
            lambda key, position: struct(
                format_string("k%d", position), token_map[key]
            ),
        )
        return when(
            token_map.isNotNull(),
            from_json(
                to_json(map_from_entries(entries)),
                positional_schema,
                _UNLIMITED_PARSER_OPTIONS,
            ),
        )

    return coalesce(
        extracted,
        _when_starts_with(
            "{", document, let(_oversized_members(document), extract_from_map)
        ),
    )


@reused
def elements(document: Column) -> Column:
    """Return the elements of a JSON array as tokens, or NULL for a non-array."""
    parsed = _parse(tokens.tokenize(document), ArrayType(_TEXT))
    return _when_starts_with(
        "[", document, coalesce(parsed, _flatten_oversized(document))
    )


def nested_members(token: Column) -> Column:
    """Like `members`, but for a token. Short tokens are parsed directly, as they are already valid and tokenized."""
    parsed = let(from_json(token, MapType(_TEXT, _TEXT)), _deduplicate_keys)
    return when(
        tokens.is_object(token),
        when(_is_long(token), members(tokens.to_json(token))).otherwise(parsed),
    )


def nested_elements(token: Column) -> Column:
    """Like `elements`, but for a token. Short tokens are parsed directly, as in `nested_members`."""
    parsed = from_json(token, ArrayType(_TEXT))
    return when(
        tokens.is_array(token),
        when(_is_long(token), elements(tokens.to_json(token))).otherwise(parsed),
    )


def matches_any_name(document: Column, names: Sequence[str]) -> Column:
    """Check whether the document is a JSON string in `names`, or an array that directly contains one."""
    string_token = _when_starts_with(
        '"', document, _parse(tokens.tokenize(document), _TEXT)
    )
    candidates = coalesce(elements(document), array(string_token))
    return arrays_overlap(
        candidates, string_array(map(tokens.of_string, names))
    ).eqNullSafe(True)


def _parse_token_struct(document: Column, schema: StructType) -> Column:
    schema_with_marker = StructType([*schema, *_MARKER_SCHEMA])
    return _when_starts_with(
        "{", document, _parse(tokens.tokenize(document), schema_with_marker)
    )


def _parse(document: Column, value_type: DataType) -> Column:
    """Parse `document` as `value_type`, returning NULL unless it is exactly one standard JSON value.

    `from_json` ignores trailing content after the first value. To detect it, the document is wrapped
    in a two-element array with an end marker. The marker is parsed as the second element only if
    the document is one complete value with no trailing content.
    """
    is_string = isinstance(value_type, StringType)
    is_array = isinstance(value_type, ArrayType)
    marker = json.dumps(
        _MARKER if is_string else [_MARKER] if is_array else {_MARKER: _MARKER}
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        first = get(parsed[_MARKER], 0)
        second = get(parsed[_MARKER], 1)
        parsed_marker = (
            second if is_string else get(second, 0) if is_array else second[_MARKER]
        )
        return when(parsed["malformed"].isNull() & (parsed_marker == _MARKER), first)

    wrapped = concat(lit(f'{{"{_MARKER}":['), document, lit(f",{marker}]}}"))
    schema = StructType().add(_MARKER, ArrayType(value_type)).add("malformed", _TEXT)
    return let(
        from_json(wrapped, schema, _STRICT_PARSER_OPTIONS | _UNLIMITED_PARSER_OPTIONS),
        unwrap_if_valid,
    )


@reused
def _flatten_oversized(document: Column) -> Column:
    """Parse a long, valid container via `outlines.flatten_container`; return NULL for any other input."""
    validation_json = concat(lit('{"":'), outlines.blank_strings(document), lit("}"))
    is_long = _is_long(document)
    is_valid = _parse(validation_json, _MARKER_SCHEMA).isNotNull()
    return when(
        is_long & is_valid,
        _parse(outlines.flatten_container(tokens.tokenize(document)), ArrayType(_TEXT)),
    )


@reused
def _oversized_members(document: Column) -> Column:
    return let(
        _flatten_oversized(document),
        lambda flat: _keep_last_per_key(_every_other(flat, 0), _every_other(flat, 1)),
    )


def _is_long(document: Column) -> Column:
    return octet_length(document) >= _MIN_OVERSIZED_BYTES


def _every_other(items: Column, offset: int) -> Column:
    return F.filter(items, lambda _, position: position % 2 == offset)


def _deduplicate_keys(written: Column) -> Column:
    """Keep the last value per key. `from_json` retains duplicate map keys, and a lookup would return the first."""
    all_keys = map_keys(written)
    return when(
        has_duplicate_keys(all_keys), _keep_last_per_key(all_keys, map_values(written))
    ).otherwise(written)


def _keep_last_per_key(all_keys: Column, values: Column) -> Column:
    distinct_keys = array_distinct(all_keys)

    def get_last_values(reversed_arrays: Column) -> Column:
        positions_from_end = transform(
            distinct_keys,
            lambda key: array_position(reversed_arrays[0], key).cast("int"),
        )
        return transform(
            positions_from_end,
            lambda position: element_at(reversed_arrays[1], position),
        )

    return map_from_arrays(
        distinct_keys, let(array(reverse(all_keys), reverse(values)), get_last_values)
    )


def _first_character(document: Column) -> Column:
    return substring(ltrim(document, lit(" \t\n\r")), 1, 1)


def _when_starts_with(character: str, document: Column, value: Column) -> Column:
    """Skip documents of another JSON type, which `from_json` would reject with an expensive exception."""
    return when(_first_character(document) == character, value)
