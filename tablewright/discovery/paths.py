"""JSON path profiling for nested payloads of any depth."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Hashable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.nested import (
    ROOT_PATH,
    JsonDecimal,
    JsonInteger,
    JsonParser,
    encode_utf8,
    build_member_path,
)

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTS_SCHEMA = (
    "path string, json_type string, depth int, value_count bigint, row_count bigint"
)
_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "json_type": pa.string(),
        "depth": pa.int32(),
        "value_count": pa.int64(),
        "row_count": pa.int64(),
    }
)
_PATHS_PER_BATCH = 1_000
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonInteger: "integer",
    JsonDecimal: "decimal",
    bool: "boolean",
    type(None): "null",
}


def profile_paths(rows: DataFrame) -> DataFrame:
    """Count values and the rows containing them per path (like `$.items[].qty`) and JSON type.

    Each task traverses its payloads and emits partial counts.
    """
    return (
        rows.select("raw_payload")
        .dropna()
        .mapInArrow(_count_paths, _COUNTS_SCHEMA)
        .groupBy("path", "json_type", "depth")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("row_count").alias("row_count"),
        )
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, row_counts = Counter(), Counter()
        for payload, frequency in _deduplicate_by_structure(
            batch["raw_payload"].to_pylist()
        ):
            for path_key, count in Counter(_walk_paths(payload)).items():
                value_counts[path_key] += count * frequency
                row_counts[path_key] += frequency
        counts = (
            (
                encode_utf8(path),
                json_type,
                depth,
                count,
                row_counts[path, json_type, depth],
            )
            for (path, json_type, depth), count in value_counts.items()
        )
        for chunk in batched(counts, _PATHS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=_COUNTS_ARROW_SCHEMA)


def _deduplicate_by_structure(documents: list[str]) -> Iterator[tuple[object, int]]:
    """Return an example and a count per structure, skipping invalid JSON. Most documents repeat a structure."""
    parser = JsonParser()
    examples = {}
    counts = Counter()
    for document in documents:
        try:
            payload = parser.read(document)
        except ValueError:
            continue
        signature = _structure_signature(payload)
        examples[signature] = payload
        counts[signature] += 1
    return ((examples[signature], count) for signature, count in counts.items())


def _structure_signature(payload: object) -> Hashable:
    """Return a hashable signature of the payload's keys, types and nesting, ignoring scalar values."""
    signature, containers = [], [[payload]]
    for container in containers:
        keys, items = (
            (tuple(container), container.values())
            if type(container) is dict
            else ((), container)
        )
        types = tuple(map(type, items))
        signature += keys, types
        if dict in types or list in types:
            containers += [item for item in items if type(item) in (dict, list)]
    return tuple(signature)


def _walk_paths(payload: object) -> Iterator[tuple[str, str, int]]:
    stack = [(ROOT_PATH, 0, payload)]
    while stack:
        path, depth, value = stack.pop()
        yield path, _TYPE_NAMES[type(value)], depth
        if isinstance(value, dict):
            stack += [
                (build_member_path(path, key), depth + 1, item)
                for key, item in value.items()
            ]
        elif isinstance(value, list):
            stack += [(path + "[]", depth + 1, item) for item in value]
