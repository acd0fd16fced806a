"""Versioned Parquet tables with atomic multi-table commits.

Spark writes all data, using a new directory for each write. A numbered commit file then maps tables
to their directories. Readers see only committed data, so a job that fails midway has no effect,
and copying or renaming a table is a metadata-only operation. Nothing is overwritten or deleted,
so all earlier versions remain readable. Supports a single writer and any number of concurrent readers.

    <root>/data/<random name>/part-*.parquet
    <root>/commits/0000000007.json
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tablewright.folders import Folder
from tablewright.runtime import run_in_parallel, observe_metrics, make_scratch_path

log = logging.getLogger(__name__)


class CommitConflictError(RuntimeError):
    """Raised when a concurrent job committed first. No changes were applied; retry the job."""


class TableNotFoundError(LookupError):
    """Raised when a required table or model does not exist."""


@dataclass(frozen=True)
class Table:
    """A table's schema and Parquet data directories. Columns missing from a directory are read as NULL."""

    schema: StructType
    parts: tuple[str, ...] = ()

    def plus(self, other: Table) -> Table:
        """Return the union of both tables, using this table's schema."""
        return Table(self.schema, self.parts + other.parts)

    def only(self, parts: Iterable[str]) -> Table:
        """Return a table restricted to the given data directories."""
        selected_parts = set(parts)
        return Table(
            self.schema, tuple(part for part in self.parts if part in selected_parts)
        )

    def without(self, parts: Iterable[str]) -> Table:
        """Return a table excluding the given data directories."""
        return self.only(set(self.parts).difference(parts))


class Warehouse:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root).path
        self._commits = Folder(spark, f"{self.root}/commits")
        # Cached row counts by data directory. Directories are immutable, so each is counted at most once.
        self.part_rows: dict[str, int] = {}
        self._known_version = 0

    def latest_version(self) -> int:
        """Return the latest commit version, using exponential search to avoid listing a long commit log."""
        version, step = self._known_version, 1
        while step:
            if self._commits.exists(_format_commit_filename(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables as of `version`, which defaults to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        commit = self._read_commit(version)
        self.part_rows.update(commit["part_rows"])
        tables = {
            name: Table(StructType.fromJson(table["schema"]), tuple(table["parts"]))
            for name, table in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["notes"])

    def begin(self) -> Transaction:
        """Begin a transaction from the latest snapshot."""
        return Transaction(self.snapshot())

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(name)

    def history(self, last: int = 20) -> list[dict[str, Any]]:
        """Return summaries of the most recent commits, oldest first."""
        latest_version = self.latest_version()
        versions = range(max(1, latest_version - last + 1), latest_version + 1)
        return [{"version": v, **self._read_commit(v)["summary"]} for v in versions]

    def publish(self, snapshot: Snapshot, summary: dict[str, Any]) -> bool:
        """Write a snapshot's commit file. Returns False if another job already committed that version."""
        parts = [part for table in snapshot.tables.values() for part in table.parts]
        commit = {
            "summary": summary,
            "notes": snapshot.notes,
            "tables": {
                name: {"schema": table.schema.jsonValue(), "parts": table.parts}
                for name, table in snapshot.tables.items()
            },
            "part_rows": {
                part: self.part_rows[part] for part in parts if part in self.part_rows
            },
        }
        return self._commits.publish_text(
            _format_commit_filename(snapshot.version), json.dumps(commit)
        )

    def _read_commit(self, version: int) -> dict[str, Any]:
        return json.loads(self._commits.read_text(_format_commit_filename(version)))


class Snapshot:
    """A point-in-time view of a warehouse.

    `notes` holds small JSON values for job state stored alongside the tables, such as the last
    assigned ID or the last processed micro-batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        version: int,
        tables: dict[str, Table],
        notes: dict[str, Any],
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.tables = tables
        self.notes = notes

    def with_prefix(self, prefix: str) -> dict[str, Table]:
        """Return the tables whose names start with `prefix`, sorted and keyed by name without the prefix."""
        names = sorted(name for name in self.tables if name.startswith(prefix))
        return {name.removeprefix(prefix): self.tables[name] for name in names}

    def table(self, name: str) -> Table:
        """Look up a table by name, raising TableNotFoundError if it does not exist."""
        if name not in self.tables:
            raise TableNotFoundError(f"no table {name!r} in {self.warehouse.root}")
        return self.tables[name]

    def read(self, table: str | Table) -> DataFrame:
        """Read a table, given its name or a `Table` returned by a write."""
        table = self.table(table) if isinstance(table, str) else table
        return self.spark.read.schema(table.schema).parquet(*table.parts)

    def read_all(self, prefix: str) -> dict[str, DataFrame]:
        """Read all tables whose names start with `prefix`, keyed as in `with_prefix`."""
        return {
            name: self.read(table) for name, table in self.with_prefix(prefix).items()
        }

    def count_rows(self, table: Table) -> int:
        """Return a table's row count. Counts are recorded on write, so only attached directories are scanned."""
        cached_counts = self.warehouse.part_rows
        for part in table.parts:
            if part not in cached_counts:
                cached_counts[part] = self.read(Table(table.schema, (part,))).count()
        return sum(cached_counts[part] for part in table.parts)

    def count_all(self, tables: Iterable[Table]) -> list[int]:
        """Return the row count of each table, computing uncached counts in parallel."""
        return run_in_parallel(
            self.spark, [partial(self.count_rows, table) for table in tables]
        )


class Transaction(Snapshot):
    """An isolated copy of a snapshot whose `tables` and `notes` are modified and then committed."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base.warehouse, base.version, dict(base.tables), dict(base.notes)
        )
        self.base = base

    def write(self, frame: DataFrame) -> Table:
        """Write a DataFrame to a new, unreferenced data directory. If it is empty, the returned table has no parts."""
        path = f"{self.warehouse.root}/data/{uuid.uuid4().hex}"
        observed_df, observation = observe_metrics(frame, row_count=count("*"))
        observed_df.write.parquet(path)
        row_count = self.warehouse.part_rows[path] = observation.get["row_count"]
        return Table(frame.schema.toNullable(), (path,) if row_count else ())

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(name, Table(schema))

    def replace(self, name: str, frame: DataFrame) -> Table:
        """Overwrite a table with `frame`."""
        self.tables[name] = self.write(frame)
        return self.tables[name]

    def append(self, name: str, frame: DataFrame) -> Table:
        """Append rows by column name, creating the table if needed, and return the appended part."""
        self.create(name, frame.schema.toNullable())
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in self.tables[name].schema
        }
        if mismatched_columns := [
            column
            for column, dtype in frame.dtypes
            if expected_types.get(column) != dtype
        ]:
            raise ValueError(
                f"columns {mismatched_columns} do not fit the table {name!r}"
            )
        return self.extend(name, self.write(frame))

    def extend(self, name: str, source_table: Table) -> Table:
        """Append already written data, creating the table if needed, and return the appended parts."""
        self.create(name, source_table.schema)
        self.tables[name] = self.tables[name].plus(source_table)
        return self.tables[name].only(source_table.parts)

    def commit(self, operation: str, **details: Any) -> Snapshot:
        """Commit all changes atomically and record `details` in the warehouse history."""
        summary = {
            "operation": operation,
            "at": datetime.now(timezone.utc).isoformat(),
            **details,
        }
        head = Snapshot(
            self.warehouse,
            self.version + 1,
            dict(sorted(self.tables.items())),
            dict(self.notes),
        )
        if not self.warehouse.publish(head, summary):
            raise CommitConflictError(
                f"another job wrote to {self.warehouse.root} during {operation}"
            )
        log.info("version %d: %s %s", head.version, operation, details)
        return head


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the checkpoint directory."""
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"
