"""Traverse arbitrarily nested JSON payloads in Arrow batches.

Built-in functions cannot recurse, and unnesting level by level would parse a value once for each level
above it. A path starts at '$'; a member adds '.' and its key, and an array element adds '[]'.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_PATH = "$"

_CHILD_ROW_SCHEMA = "table_path string, parent_path string, positions array<int>, cells map<string, string>"
_PATH_SPECIAL_CHARS = re.compile(r"[\\.\[]")
_BRACKETS = re.compile(
    r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?|(?P<open>[\[{])|(?P<close>[\]}])', re.DOTALL
)


class JsonInteger(str):
    """The source text of a JSON number with no fraction or exponent."""


class JsonDecimal(str):
    """The source text of a JSON number with a fraction or exponent."""


class JsonParser:
    """Parses standard JSON of any depth, preserving the source text of numbers."""

    def __init__(self) -> None:
        self._nested: list = []
        self._decoder = json.JSONDecoder(
            parse_int=JsonInteger,
            parse_float=JsonDecimal,
            parse_constant=self._next_nested,
        )

    def read(self, document: str) -> object:
        """Parse a document. Raises `ValueError` unless it is exactly one JSON value."""
        try:
            return self._assemble([document], [])
        except RecursionError:
            return self._read_inside_out(document)

    def _read_inside_out(self, document: str) -> object:
        stack, position = [([], [])], 0
        for match in _BRACKETS.finditer(document):
            if match["open"]:
                stack[-1][0].append(document[position : match.start()])
                stack.append(([], []))
                position = match.start()
            elif match["close"] and len(stack) > 1:
                fragments, nested_values = stack.pop()
                stack[-1][1].append(
                    self._assemble(
                        [*fragments, document[position : match.end()]], nested_values
                    )
                )
                position = match.end()
        if len(stack) > 1:
            raise ValueError("a bracket is not closed")
        fragments, nested_values = stack.pop()
        return self._assemble([*fragments, document[position:]], nested_values)

    def _assemble(self, fragments: Sequence[str], nested_values: Sequence) -> object:
        """Decode fragments with a NaN placeholder per parsed nested value. A literal NaN exhausts the values and raises."""
        self._nested = list(reversed(nested_values))
        return self._decoder.decode(" NaN ".join(fragments))

    def _next_nested(self, constant: str) -> object:
        if not self._nested:
            raise ValueError(f"{constant} is not JSON")
        return self._nested.pop()


def build_member_path(path: str, key: str) -> str:
    """Return the path of an object member, escaping any backslash, '.' or '[' in the key with a backslash."""
    return path + "." + _PATH_SPECIAL_CHARS.sub(r"\\\g<0>", key)


def explode_nested(records_df: DataFrame, *id_columns: str) -> DataFrame:
    """Explode the nested values of object payloads into child rows, passing `id_columns` through.

    Each array element and each top-level member that is an object becomes a row. Other objects are
    flattened into the enclosing row. Each row has its `table_path`, the `parent_path` of the enclosing row,
    its 1-based `positions` in the enclosing arrays, and `cells`, a map from path to token for each populated scalar.
    """
    child_schema = StructType.fromDDL(_CHILD_ROW_SCHEMA)
    arrow_fields = list(to_arrow_schema(child_schema))

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = JsonParser()
        for batch in batches:
            payloads = enumerate(map(parser.read, batch["raw_payload"].to_pylist()))
            if rows := [
                (record_index, *row)
                for record_index, payload in payloads
                for row in _flatten_payload(payload)
            ]:
                record_indices, *columns = zip(*rows)
                output_batch = batch.select(list(id_columns)).take(list(record_indices))
                for field, values in zip(arrow_fields, columns):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    output_schema = StructType([*records_df.select(*id_columns).schema, *child_schema])
    return records_df.select(*id_columns, "raw_payload").mapInArrow(
        explode_batches, output_schema
    )


def _flatten_payload(payload: dict) -> list[tuple]:
    rows = []
    queue = [
        (build_member_path(ROOT_PATH, key), value, ROOT_PATH, (), None)
        for key, value in payload.items()
    ]
    for path, value, table_path, positions, cells in queue:
        if isinstance(value, list):
            for position, item in enumerate(value, start=1):
                rows.append((path + "[]", table_path, (*positions, position), []))
                queue.append((path + "[]", item, path + "[]", *rows[-1][2:]))
        elif isinstance(value, dict):
            if cells is None:
                table_path, cells = path, []
                rows.append((path, ROOT_PATH, positions, cells))
            queue += [
                (build_member_path(path, key), item, table_path, positions, cells)
                for key, item in value.items()
            ]
        elif cells is not None and value not in (None, ""):
            cells.append((encode_utf8(path), encode_utf8(_scalar_to_token(value))))
    return [
        (encode_utf8(table_path), encode_utf8(parent_path), *rest)
        for table_path, parent_path, *rest in rows
    ]


def encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, replacing unpaired surrogates with '?' to match Spark."""
    return text.encode(errors="replace")


def _scalar_to_token(scalar: str | bool) -> str:
    if isinstance(scalar, bool):
        return f"{json.dumps(scalar)} "
    return (
        f"{scalar} " if isinstance(scalar, (JsonInteger, JsonDecimal)) else f" {scalar}"
    )
