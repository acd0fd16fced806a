"""Helpers to write Python rows to a Parquet dataset folder, read them back and compare results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.brute_force.values import INVALID, compact, parse

_TYPES = {
    "": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "bool": pa.bool_(),
    "bytes": pa.binary(),
    "time": pa.timestamp("us", "UTC"),
    "list": pa.list_(pa.string()),
}
_COLUMNS = {
    "staging_raw": "id:long bucket object_name received_at:time status raw_payload",
    "bucket_objects": "bucket object_name updated_at:time content:bytes",
    "push_envelopes": "delivery_id:long delivered_at:time body",
    "prod_orders": """source_id:long source_object customer_email item quantity:int price_cents:int
        ordered_at notes items""",
    "prod_users": """source_id:long source_object email name full_name plan signed_up signup_date
        age:int company referral_code tags""",
    "prod_feedback": """source_id:long source_object email user rating:int score comment feedback
        submitted_at timestamp""",
    "settle_marks": "staging_id:long mark",
    "record_labels": "staging_id:long entity is_test:bool",
    "spec_columns": """entity column_name column_no:int column_type source_keys:list is_selector:bool
        is_required:bool""",
}
_JSON_COLUMNS = {"json_value", "raw_payload", "items", "tags", "feature_flags"}


class Tables:
    """A dataset folder. `tables["name"]` returns a table's rows, with columns as attributes."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)

    @cache
    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]


def column_names(table: str) -> list[str]:
    return [column.partition(":")[0] for column in _COLUMNS[table].split()]


def write_table(path: Path, table: str, rows: Iterable[tuple | dict]) -> None:
    """Write rows to Parquet. Rows are tuples in column order, or dicts whose missing keys become NULL."""
    columns = [column.partition(":") for column in _COLUMNS[table].split()]
    schema = pa.schema((name, _TYPES[type_name]) for name, _, type_name in columns)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: Iterable[tuple | dict]) -> Tables:
    """Write a complete dataset; omitted tables are written empty."""
    for table in _COLUMNS:
        write_table(folder / f"{table}.parquet", table, rows.get(table, ()))
    return Tables(folder)


def staged(
    row_id: int, payload: object, status: str = "pending", name: str | None = None
) -> tuple:
    """Build a staging row with the payload serialized as JSON."""
    return (
        row_id,
        "inbox",
        name or f"file-{row_id}.json",
        None,
        status,
        json.dumps(payload),
    )


def envelope(
    bucket: object,
    name: object,
    message_id: object = "",
    event_type: object = "OBJECT_FINALIZE",
) -> str:
    attributes = {"bucketId": bucket, "objectId": name, "eventType": event_type}
    return json.dumps({"message": {"attributes": attributes, "messageId": message_id}})


def collect_rows(df: DataFrame) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Compare rows as multisets, ignoring JSON formatting and floating-point noise."""

    def normalize_value(name: str, value: object) -> object:
        if name in _JSON_COLUMNS and value is not None and parse(value) is not INVALID:
            return compact(parse(value))
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    def count_rows(rows: Iterable[Iterable]) -> Counter:
        return Counter(
            tuple(normalize_value(*cell) for cell in zip(columns, row, strict=True))
            for row in rows
        )

    columns = df.columns
    actual = count_rows(row.values() for row in df.toArrow().to_pylist())
    expected = count_rows(expected_rows)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{columns}\nunexpected: {unexpected[:4]}\nmissing: {missing[:4]}"
