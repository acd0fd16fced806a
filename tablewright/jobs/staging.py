"""Read and write the warehouse's staging buffer. Jobs access the buffer only through this module.

Two metadata entries keep a cycle's cost proportional to the rows it processes. Pending rows in
*claimed* folders are read as processing, so claiming them rewrites no payloads. *Settled* folders
contain no waiting rows, so rows rejected by earlier cycles are not rescanned or rewritten.
All folders that are not settled make up the *backlog*.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit
from pyspark.sql.types import StructType

from tablewright.operators.buffer import (
    WAITING_STATUSES,
    claim,
    has_status,
    filter_by_status,
)
from tablewright.runtime import observe_metrics, repartition_small_scan, union_all
from tablewright.sources import schemas
from tablewright.sources.layout import STAGING_TABLE, LIVE_PREFIX, PROPOSED_PREFIX
from tablewright.sources.warehouse import Transaction, Snapshot, Table

_CLAIMED = "claimed_folders"
_SETTLED = "settled_folders"
_LAST_ID = "last_id"
FOLDER_METADATA_KEYS = (_CLAIMED, _SETTLED)


class Backlog(NamedTuple):
    """A newly written replacement backlog and whether it contains any waiting rows."""

    table: Table
    has_waiting: bool


def get_buffer_table(snapshot: Snapshot) -> Table:
    """Return the buffer table, or an empty table if nothing has been staged yet."""
    return snapshot.tables.get(STAGING_TABLE) or Table(
        StructType.fromDDL(schemas.BUFFER_SCHEMA)
    )


def read_buffer(snapshot: Snapshot) -> DataFrame:
    """Read all buffer rows with their current status."""
    return _read_with_status(snapshot, get_buffer_table(snapshot))


def read_backlog(snapshot: Snapshot) -> DataFrame:
    """Read the backlog, which contains all waiting rows and may include rows with other statuses."""
    return _read_with_status(snapshot, _get_backlog_table(snapshot))


def read_rows_to_parse(snapshot: Snapshot, *statuses: str) -> DataFrame:
    """Read the rows with any of the given statuses, in enough partitions to use all cores."""
    rows = (
        read_backlog(snapshot)
        if set(statuses) <= set(WAITING_STATUSES)
        else read_buffer(snapshot)
    )
    return repartition_small_scan(filter_by_status(rows, *statuses), "id")


def append_rows(change: Transaction, rows: DataFrame) -> Table:
    """Append rows to the buffer, creating it if needed. The rows must already have unique ids."""
    change.create(STAGING_TABLE, get_buffer_table(change).schema)
    appended = change.append(STAGING_TABLE, rows)
    if appended.parts:
        reserve_ids(change, change.read(appended).select(F.max("id")).first()[0])
    return appended


def last_id(change: Transaction) -> int:
    """Return the highest id in use, saving it as a high-water mark because accepted rows leave the buffer."""
    if _LAST_ID not in change.notes:
        loaded_tables = [
            *change.with_prefix(LIVE_PREFIX).values(),
            *change.with_prefix(PROPOSED_PREFIX).values(),
        ]
        id_dfs = [
            change.read(table).select(col("source_id").alias("id"))
            for table in loaded_tables
        ]
        id_dfs.append(change.read(get_buffer_table(change)).select("id"))
        change.notes[_LAST_ID] = (
            union_all(id_dfs).select(greatest(F.max("id"), lit(0))).first()[0]
        )
    return change.notes[_LAST_ID]


def reserve_ids(change: Transaction, max_id: int) -> None:
    """Reserve all ids up to `max_id` to prevent reuse. Every job that adds ids to the warehouse must call this."""
    if _LAST_ID in change.notes:
        change.notes[_LAST_ID] = max(change.notes[_LAST_ID], max_id)


def claim_backlog(change: Transaction) -> None:
    """Mark all pending rows as processing without rewriting any data files."""
    change.notes[_CLAIMED] = list(_get_backlog_table(change).parts)


def replace_backlog(change: Transaction, rows: DataFrame) -> None:
    """Overwrite the backlog, as returned by `read_backlog`, with `rows`."""
    set_backlog(change, write_backlog(change, rows))


def write_backlog(change: Transaction, rows: DataFrame) -> Backlog:
    """Write a replacement backlog without modifying the buffer. This is the first step of `replace_backlog`."""
    observed_df, metrics = observe_metrics(
        rows, waiting=count_if(has_status(*WAITING_STATUSES))
    )
    return Backlog(change.write(observed_df), metrics.get["waiting"] > 0)


def set_backlog(change: Transaction, backlog: Backlog) -> None:
    """Swap a written backlog into the buffer. This is the second step of `replace_backlog`."""
    settled_table = get_buffer_table(change).only(change.notes.get(_SETTLED, ()))
    change.tables[STAGING_TABLE] = settled_table.plus(backlog.table)
    change.notes[_SETTLED] = list(
        (settled_table if backlog.has_waiting else change.tables[STAGING_TABLE]).parts
    )
    change.notes.pop(_CLAIMED, None)


def replace_buffer(change: Transaction, rows: DataFrame) -> None:
    """Overwrite the entire buffer, as returned by `read_buffer`, with `rows`."""
    change.notes.pop(_SETTLED, None)
    replace_backlog(change, rows)


def _get_backlog_table(snapshot: Snapshot) -> Table:
    return get_buffer_table(snapshot).without(snapshot.notes.get(_SETTLED, ()))


def _read_with_status(snapshot: Snapshot, table: Table) -> DataFrame:
    claimed_table = table.only(snapshot.notes.get(_CLAIMED, ()))
    unclaimed_df = snapshot.read(table.without(claimed_table.parts))
    return (
        unclaimed_df.unionByName(claim(snapshot.read(claimed_table)))
        if claimed_table.parts
        else unclaimed_df
    )
