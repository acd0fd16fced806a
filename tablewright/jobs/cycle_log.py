"""Track cycle state and history: the open cycle, and each cycle's claims, row outcomes and report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tablewright.functions.columns import null
from tablewright.jobs.proposed import get_current_tables
from tablewright.jobs.staging import read_backlog
from tablewright.operators.buffer import PENDING, filter_by_status
from tablewright.operators.migrate import get_loaded_ids
from tablewright.runtime import create_local_df, union_all
from tablewright.sources.layout import CYCLE_CLAIMS, CYCLE_VERDICTS
from tablewright.sources.warehouse import Transaction, Snapshot

_LAST_CYCLE = "last_cycle"
_OPEN_CYCLE = "open_cycle"


def next_cycle_id(snapshot: Snapshot) -> int:
    """Return the id of the open cycle, or of the next cycle if none is open. Ids start at 1."""
    return snapshot.notes.get(_LAST_CYCLE, 0) + 1


def has_open_cycle(snapshot: Snapshot) -> bool:
    """Check whether a cycle has claimed its rows but not yet finalized them."""
    return _OPEN_CYCLE in snapshot.notes


def mark_open(change: Transaction) -> None:
    """Mark the next cycle as open."""
    change.notes[_OPEN_CYCLE] = next_cycle_id(change)


def mark_closed(change: Transaction) -> None:
    """Mark the current cycle as closed, whether it succeeded or failed."""
    change.notes[_LAST_CYCLE] = next_cycle_id(change)
    change.notes.pop(_OPEN_CYCLE, None)


def with_cycle_id(rows: DataFrame, cycle_id: int) -> DataFrame:
    """Prepend a `cycle_id` column."""
    return rows.select(lit(cycle_id).cast("bigint").alias("cycle_id"), "*")


def record(change: Transaction, table: str, rows: DataFrame) -> None:
    """Append rows to a log table, tagged with the current cycle id."""
    change.append(table, with_cycle_id(rows, next_cycle_id(change)))


def read_cycle_rows(snapshot: Snapshot, table: str, cycle_id: int) -> DataFrame:
    """Read the given cycle's rows from a log table."""
    return snapshot.read(table).where(col("cycle_id") == cycle_id).drop("cycle_id")


def claimed_rows(snapshot: Snapshot, cycle_id: int) -> DataFrame:
    """Return the rows claimed by a cycle, with `newly_claimed` marking those that were previously pending."""
    return read_cycle_rows(snapshot, CYCLE_CLAIMS, cycle_id)


def get_row_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each row's outcome per cycle and the number of tables now containing it. Pending rows are 'waiting'."""
    outcomes_df = filter_by_status(read_backlog(snapshot), PENDING).select(
        "id",
        null("bigint").alias("cycle_no"),
        lit("waiting").alias("verdict"),
        null("string").alias("reason"),
    )
    if CYCLE_VERDICTS in snapshot.tables:
        outcomes_df = outcomes_df.union(
            snapshot.read(CYCLE_VERDICTS).select("id", "cycle_id", "verdict", "reason")
        )
    loaded_id_dfs = [
        get_loaded_ids(snapshot.read(table))
        for table in get_current_tables(snapshot).values()
    ]
    table_counts_df = (
        union_all(
            [create_local_df(snapshot.spark, [], "source_id bigint"), *loaded_id_dfs]
        )
        .groupBy(col("source_id").alias("id"))
        .agg(count("*").cast("int").alias("tables_loaded"))
    )
    return outcomes_df.join(table_counts_df, "id", "left").fillna({"tables_loaded": 0})
