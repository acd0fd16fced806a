"""Helpers for parsing JSON values and casting them to text or integers, using Python's built-in parser."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache

INVALID = object()
UNPROCESSED_STATUSES = ("pending", "processing")
MONTHS = "January February March April May June July August September October November December".split()


class JsonNumber(str):
    """A JSON number that preserves its original text representation."""


def _reject_json_constant(constant):
    raise ValueError(constant)


@cache
def parse(document):
    try:
        return json.loads(
            document,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return INVALID


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def json_type(value):
    if isinstance(value, JsonNumber):
        return "integer" if re.fullmatch(r"-?\d+", value) else "decimal"
    return {str: "string", bool: "boolean", list: "array", dict: "object"}.get(
        type(value), "null"
    )


def text(value):
    return (
        None
        if value is None
        else str(value) if isinstance(value, str) else compact(value)
    )


def integer(value, bits=32):
    if value is None or not re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII):
        return None
    return int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None


def is_bad(value, bits=32):
    return bool(value) and integer(value, bits) is None


def is_object(row):
    return isinstance(parse(row.raw_payload), dict)


def members(row):
    return parse(row.raw_payload) if is_object(row) else {}


def key_text(row, key):
    return text(members(row).get(key))


def key_json(row, key):
    return compact(members(row)[key]) if key in members(row) else None


def has_any(row, keys):
    payload = parse(row.raw_payload)
    names = payload if isinstance(payload, (dict, list)) else [payload]
    return any(type(name) is str and name in keys.split() for name in names)


def filter_by_status(tables, *statuses):
    return sorted(
        (row for row in tables["staging_raw"] if row.status in statuses),
        key=lambda row: row.id,
    )


def waiting(tables):
    return filter_by_status(tables, *UNPROCESSED_STATUSES)


def records(tables):
    return [
        row for row in waiting(tables) if members(row) and "_raw" not in members(row)
    ]


def group(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_values_by_key(rows):
    values_by_key = defaultdict(list)
    for row in rows:
        for key, value in members(row).items():
            values_by_key[key].append(value)
    return values_by_key


def most_common(counts):
    return min(counts, key=lambda name: (-counts[name], name))


def ascii_lower(name):
    return re.sub("[A-Z]", lambda match: match.group().lower(), name)
