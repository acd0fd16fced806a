"""Helpers to populate a test warehouse and inject failures into jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest

from tablewright.jobs.staging import append_rows, read_buffer
from tablewright.runtime import create_local_df
from tablewright.sources import schemas
from tablewright.sources.dataset import Dataset
from tablewright.sources.warehouse import Transaction, Warehouse
from tests.support.tables import collect_rows, staged, write_tables


class SimulatedCrash(BaseException):
    """Simulates the process being killed; no job handles this exception."""


def fill(warehouse: Warehouse, *, live: bool = True, **tables: Iterable) -> Dataset:
    """Attach staging and live tables containing the given rows, and return the backing dataset."""
    folder = write_tables(
        Path(urlsplit(warehouse.root).path).with_name(uuid.uuid4().hex), **tables
    ).folder
    dataset = Dataset(warehouse.spark, folder)
    dataset.attach_to(warehouse, live=live)
    return dataset


def append_staging_rows(warehouse: Warehouse, rows: Iterable[tuple]) -> None:
    txn = warehouse.begin()
    append_rows(txn, create_local_df(warehouse.spark, rows, schemas.STAGING_SCHEMA))
    txn.commit("arrival")


def write_uploads(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def orders(
    ids: Iterable[int], status: str = "pending", **fields: object
) -> list[tuple]:
    payloads = {
        n: {"customer_email": f"c{n}@shop.example", "item": "lamp", **fields}
        for n in ids
    }
    return [
        staged(n, payload, status, f"order-{n}.json") for n, payload in payloads.items()
    ]


def column(warehouse: Warehouse, table: str, column_name: str = "source_id") -> list:
    return [
        getattr(row, column_name)
        for row in collect_rows(warehouse.read(table).orderBy(column_name))
    ]


def read_statuses(warehouse: Warehouse) -> dict[int, str]:
    return {
        row.id: row.status for row in collect_rows(read_buffer(warehouse.snapshot()))
    }


@contextmanager
def failing(method: str, call: int, error: BaseException) -> Iterator[None]:
    """Patch a `Transaction` method to raise `error` on the given call (1-based)."""
    original = getattr(Transaction, method)
    call_counter = count(1)

    def maybe_fail(*args, **kwargs):
        if next(call_counter) == call:
            raise error
        return original(*args, **kwargs)

    with patch.object(Transaction, method, maybe_fail):
        yield


@contextmanager
def stopped_at(method: str, call: int) -> Iterator[None]:
    """Simulate a crash on the given call of a `Transaction` method and assert that it propagates."""
    with failing(method, call, SimulatedCrash()), pytest.raises(SimulatedCrash):
        yield
