"""Shared operations on proposed tables. They modify a transaction, which the calling job commits.

A proposal is only a draft. If its design drops or narrows a column, the source rows are retained as the
copy's *original* table until promotion, and the next design is backfilled from that original.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewright.operators import migrate
from tablewright.operators.extract import Extraction, ExtractionCounts, ExtractionTarget
from tablewright.plans.design import TableDesign
from tablewright.plans.evolution import (
    covering,
    is_lossless_change,
    find_narrowed_columns,
    is_read_compatible,
)
from tablewright.runtime import rebalance_for_write, run_in_parallel, union_all
from tablewright.sources import layout
from tablewright.sources.layout import LIVE_PREFIX, PROPOSED_PREFIX
from tablewright.sources.warehouse import Transaction, Snapshot, Table

# Key in `notes` listing the entities whose proposed table was created empty and still needs the live rows.
_AWAITING_BACKFILL_KEY = "awaiting_backfill"


class UnsafeRelease(ValueError):
    """Raised when a release would lose rows or differs from the reviewed one. No changes are committed."""


@dataclass(frozen=True)
class TableLoad:
    """A table's existing rows before a load and the rows added by the load."""

    entity: str
    before: Table
    added: Table


def get_current_tables(snapshot: Snapshot) -> dict[str, Table]:
    """Return each entity's proposed table, falling back to its live table."""
    return snapshot.with_prefix(LIVE_PREFIX) | snapshot.with_prefix(PROPOSED_PREFIX)


def get_backfill_sources(snapshot: Snapshot, entity: str) -> list[Table]:
    """Return the tables that hold an entity's live and unpublished rows, with all original values intact.

    Backfills, reviews and releases all use this function so that they stay consistent.
    """
    live, draft = (
        snapshot.tables.get(prefix + entity)
        for prefix in (LIVE_PREFIX, PROPOSED_PREFIX)
    )
    needs_live_rows = draft is None or entity in snapshot.notes.get(
        _AWAITING_BACKFILL_KEY, ()
    )
    return ([live] if live and needs_live_rows else []) + (
        _resolve_original_tables(snapshot, draft) if draft else []
    )


def get_current_schemas(snapshot: Snapshot) -> dict[str, StructType]:
    """Return the merged schema of each entity's backfill sources, with the latest table's columns first."""

    def merge_source_schemas(entity: str) -> StructType:
        latest, *older = (
            table.schema for table in reversed(get_backfill_sources(snapshot, entity))
        )
        return (
            reduce(covering, [latest, *older], TableDesign(entity, ())).schema
            if older
            else latest
        )

    return {
        entity: merge_source_schemas(entity) for entity in get_current_tables(snapshot)
    }


def count_unpublished_rows(snapshot: Snapshot, entity: str) -> int:
    """Count an entity's rows that are not yet in its live table. These are usually no longer in the buffer."""
    live = snapshot.tables.get(LIVE_PREFIX + entity)
    return max(
        sum(snapshot.count_all(get_backfill_sources(snapshot, entity)))
        - (snapshot.count_rows(live) if live else 0),
        0,
    )


def get_original_table_name(part: str) -> str:
    """Return the name of a part directory's original table, which exists only if the part is a lossy copy."""
    return layout.ORIGINAL_PREFIX + part.rpartition("/")[2]


def get_or_create_table(change: Transaction, design: TableDesign) -> Table:
    """Return an entity's proposed table, creating it if needed as a copy of the live table or as an empty table."""
    initial_table = change.tables.get(LIVE_PREFIX + design.entity, Table(design.schema))
    return change.tables.setdefault(PROPOSED_PREFIX + design.entity, initial_table)


def create_empty_tables(change: Transaction, designs: Sequence[TableDesign]) -> None:
    """Create an empty proposed table for each design if it does not exist."""
    awaiting_backfill = set(change.notes.get(_AWAITING_BACKFILL_KEY, ()))
    for design in designs:
        name = PROPOSED_PREFIX + design.entity
        if name not in change.tables and LIVE_PREFIX + design.entity in change.tables:
            awaiting_backfill.add(design.entity)
        change.create(name, design.schema)
    change.notes[_AWAITING_BACKFILL_KEY] = sorted(awaiting_backfill)


def backfill(change: Transaction, designs: Sequence[TableDesign]) -> None:
    """Initialize each design's proposed table from the tables returned by `get_backfill_sources`.

    If a design only adds columns or widens integers, the new table reuses the existing files. Other tables
    are rewritten and their row counts verified. Values that fail to cast are recorded in `backfill_misfits`.
    """
    sources = [
        (design, table)
        for design in designs
        for table in get_backfill_sources(change, design.entity)
    ]
    copy_tasks = [
        partial(_copy_to_design, change, design, table) for design, table in sources
    ]
    _, *copies = run_in_parallel(
        change.spark, [partial(_record_copy_losses, change, sources), *copy_tasks]
    )

    for design in designs:
        for part in change.tables.get(
            PROPOSED_PREFIX + design.entity, Table(design.schema)
        ).parts:
            change.tables.pop(get_original_table_name(part), None)
        change.tables[PROPOSED_PREFIX + design.entity] = Table(design.schema)
    for (design, table), copy in zip(sources, copies):
        change.extend(PROPOSED_PREFIX + design.entity, copy)
        if not is_lossless_change(design, table.schema):
            change.tables |= {
                get_original_table_name(part): table for part in copy.parts
            }
    awaiting_backfill = set(change.notes.get(_AWAITING_BACKFILL_KEY, ()))
    change.notes[_AWAITING_BACKFILL_KEY] = sorted(
        awaiting_backfill.difference(design.entity for design in designs)
    )


def prepare_designs(
    change: Transaction, designs: Sequence[TableDesign]
) -> list[TableDesign]:
    """Create any missing proposed tables and widen each design to cover its table's current schema."""
    return [
        covering(design, get_or_create_table(change, design).schema)
        for design in designs
    ]


def load_new_rows(
    change: Transaction,
    extraction: Extraction,
    tally: ExtractionCounts,
    target: ExtractionTarget,
) -> TableLoad:
    """Append a target's rows to its proposed table, skipping source ids that are already loaded."""
    name = PROPOSED_PREFIX + target.entity
    existing_table = change.tables[name]
    if not tally.routed[target.entity]:
        return TableLoad(target.entity, existing_table, Table(existing_table.schema))
    return TableLoad(
        target.entity,
        existing_table,
        append_new(change, name, extraction.rows(target), tally),
    )


def quarantine_rows(
    change: Transaction,
    extraction: Extraction,
    tally: ExtractionCounts,
    target: ExtractionTarget,
) -> None:
    """Quarantine rows rejected from a proposed table for an invalid integer, skipping those already quarantined."""
    name = layout.QUARANTINE_PREFIX + PROPOSED_PREFIX + target.entity
    rows = extraction.quarantine(target)
    change.create(name, rows.schema.toNullable())
    if tally.failed[target.entity]:
        append_new(change, name, rebalance_for_write(rows), tally)


def append_new(
    change: Transaction, name: str, rows: DataFrame, tally: ExtractionCounts
) -> Table:
    """Append the extracted rows whose source id is not already in the table."""
    change.create(name, rows.schema.toNullable())
    if tally.id_range and change.tables[name].parts:
        rows = migrate.exclude_loaded_rows(rows, change.read(name), tally.id_range)
    return change.append(name, rows)


def promote_to_live(change: Transaction) -> list[str]:
    """Replace all live and scratch tables with the proposed tables, if any exist, and return the promoted entities."""
    proposed = change.with_prefix(PROPOSED_PREFIX)
    if awaiting_backfill := sorted(
        proposed.keys() & change.notes.pop(_AWAITING_BACKFILL_KEY, ())
    ):
        raise UnsafeRelease(
            f"backfill {awaiting_backfill} first: their live rows would be lost"
        )
    if proposed:
        replaced_prefixes = (
            LIVE_PREFIX,
            PROPOSED_PREFIX,
            layout.ORIGINAL_PREFIX,
            *layout.SCRATCH_PREFIXES,
        )
        retained_tables = {
            name: table
            for name, table in change.tables.items()
            if not name.startswith(replaced_prefixes)
        }
        change.tables = retained_tables | {
            LIVE_PREFIX + entity: table for entity, table in proposed.items()
        }
    return list(proposed)


def _resolve_original_tables(snapshot: Snapshot, draft: Table) -> list[Table]:
    lossy_parts = [
        part for part in draft.parts if get_original_table_name(part) in snapshot.tables
    ]
    return [
        *(snapshot.tables[get_original_table_name(part)] for part in lossy_parts),
        draft.without(lossy_parts),
    ]


def _copy_to_design(change: Transaction, design: TableDesign, table: Table) -> Table:
    if is_read_compatible(design, table.schema):
        return table
    expected_count = change.count_rows(table)
    if expected_count == 0:
        return Table(design.schema)
    copy = change.write(migrate.backfill(change.read(table), design))
    if (copied_count := change.count_rows(copy)) != expected_count:
        raise RuntimeError(
            f"the backfill of {design.entity!r} has {copied_count} of {expected_count} rows"
        )
    return copy


def _record_copy_losses(
    change: Transaction, sources: Sequence[tuple[TableDesign, Table]]
) -> None:
    """Record the backfill's cast failures, replacing those from previous drafts of the same entities."""
    failure_dfs = [
        migrate.find_cast_failures(change.read(table), design.entity, column)
        for design, table in sources
        for column in find_narrowed_columns(design, table.schema)
    ]
    replaced_entities = [
        design.entity
        for design, _ in sources
        if PROPOSED_PREFIX + design.entity in change.tables
    ]
    if failure_dfs and layout.BACKFILL_CAST_FAILURES in change.tables:
        failure_dfs.append(
            change.read(layout.BACKFILL_CAST_FAILURES).where(
                ~col("entity").isin(replaced_entities)
            )
        )
    if failure_dfs:
        change.replace(
            layout.BACKFILL_CAST_FAILURES, rebalance_for_write(union_all(failure_dfs))
        )
