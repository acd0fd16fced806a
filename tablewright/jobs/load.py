"""Load waiting rows into proposed tables. These jobs do not modify the buffer or the live tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tablewright.functions.columns import quoted
from tablewright.jobs import proposed, staging
from tablewright.jobs.proposed import TableLoad
from tablewright.operators.buffer import WAITING_STATUSES
from tablewright.operators.extract import (
    Extraction,
    ExtractionCounts,
    ExtractionTarget,
    extract_routed,
)
from tablewright.operators.migrate import get_loaded_ids, without_conflicts
from tablewright.plans.design import TableDesign, get_column_types
from tablewright.plans.evolution import covering, adapt_to_stored_schema
from tablewright.runtime import run_in_parallel, create_local_df
from tablewright.sources.layout import PROPOSED_PREFIX
from tablewright.sources.warehouse import Transaction, Snapshot, Warehouse

TableWriter = Callable[
    [Transaction, Extraction, ExtractionCounts, ExtractionTarget], TableLoad
]

_REPORT_SCHEMA = """table_name string, rows_before bigint, rows_affected bigint, bad_rows bigint, repeated_ids bigint,
    rows_after bigint"""


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the committed snapshot, the rows added to each table and the routed row counts."""

    snapshot: Snapshot
    loads: list[TableLoad]
    tally: ExtractionCounts

    def table(self, entity: str) -> DataFrame:
        """Read an entity's proposed table."""
        return self.snapshot.read(PROPOSED_PREFIX + entity)

    def report(self) -> DataFrame:
        """Return each table's row counts: before and after the load, added, rejected and with an already loaded id."""
        spark = self.snapshot.spark
        report_rows = run_in_parallel(
            spark, [partial(self._report_line, load) for load in self.loads]
        )
        return create_local_df(spark, report_rows, _REPORT_SCHEMA)

    def _report_line(self, load: TableLoad) -> tuple:
        before = self.snapshot.count_rows(load.before)
        added = self.snapshot.count_rows(load.added)
        loaded_ids_df = get_loaded_ids(
            self.snapshot.read(load.before), self.tally.id_range
        )
        duplicates = (
            self.snapshot.read(load.added)
            .join(loaded_ids_df, "source_id", "left_semi")
            .count()
        )
        return (
            PROPOSED_PREFIX + load.entity,
            before,
            added,
            self.tally.failed[load.entity],
            duplicates,
            before + added,
        )


def create_tables(warehouse: Warehouse, designs: Sequence[TableDesign]) -> Snapshot:
    """Create an empty proposed table for each design if it does not exist."""
    txn = warehouse.begin()
    proposed.create_empty_tables(txn, designs)
    return txn.commit(
        "create_tables", created=sorted(txn.tables.keys() - txn.base.tables)
    )


def append_loads(warehouse: Warehouse, designs: Sequence[TableDesign]) -> LoadResult:
    """Append all valid rows. The tables have no unique key, so a rerun appends duplicates."""
    txn = warehouse.begin()
    loads, counts = _load_tables(
        txn,
        proposed.prepare_designs(txn, designs),
        _make_append_writer(lambda df, _: df),
    )
    return LoadResult(
        txn.commit("append_loads", **_summarize_counts(counts)), loads, counts
    )


def evolve_tables(warehouse: Warehouse, designs: Sequence[TableDesign]) -> LoadResult:
    """Evolve each table's schema, preserving all existing rows and values, then load the new rows."""
    txn = warehouse.begin()
    current_schemas = proposed.get_current_schemas(txn)
    designs = [
        covering(design, current_schemas.get(design.entity)) for design in designs
    ]
    proposed.backfill(txn, designs)
    loads, counts = _load_tables(txn, designs, proposed.load_new_rows)
    return LoadResult(
        txn.commit("evolve_tables", **_summarize_counts(counts)), loads, counts
    )


def insert_ignore(
    warehouse: Warehouse, design: TableDesign, keys: Sequence[str]
) -> LoadResult:
    """Insert the first waiting row for each key not already in the table, ignoring duplicates."""
    txn = warehouse.begin()
    writer = _make_append_writer(partial(without_conflicts, keys=keys))
    (load,), counts = _load_tables(txn, proposed.prepare_designs(txn, [design]), writer)
    inserted = txn.count_rows(load.added)
    snapshot = txn.commit(
        "insert_ignore", inserted=inserted, ignored=counts.accepted_rows - inserted
    )
    return LoadResult(snapshot, [load], counts)


def repair_load(warehouse: Warehouse, design: TableDesign) -> LoadResult:
    """Append to a table whose columns differ from the design, without altering its schema."""
    txn = warehouse.begin()
    schema = proposed.get_or_create_table(txn, design).schema
    design_types = get_column_types(design.schema)
    stored_types = get_column_types(schema)
    writer = _make_append_writer(
        lambda df, existing_df: df.select(*map(quoted, existing_df.columns))
    )
    loads, counts = _load_tables(txn, [adapt_to_stored_schema(design, schema)], writer)
    snapshot = txn.commit(
        "repair_load",
        dropped_columns=[name for name in design_types if name not in stored_types],
        retyped_columns=[
            name
            for name, dtype in design_types.items()
            if stored_types.get(name, dtype) != dtype
        ],
        **_summarize_counts(counts),
    )
    return LoadResult(snapshot, loads, counts)


def _make_append_writer(
    transform: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableWriter:
    """Return a writer that appends the result of `transform(extracted_df, existing_df)`."""

    def append(
        txn: Transaction,
        extraction: Extraction,
        _: ExtractionCounts,
        target: ExtractionTarget,
    ) -> TableLoad:
        existing_table = proposed.get_or_create_table(txn, target.design)
        df = transform(extraction.rows(target), txn.read(existing_table))
        return TableLoad(
            target.entity,
            existing_table,
            txn.append(PROPOSED_PREFIX + target.entity, df),
        )

    return append


def _load_tables(
    txn: Transaction, designs: Sequence[TableDesign], writer: TableWriter
) -> tuple[list[TableLoad], ExtractionCounts]:
    """Parse the waiting rows once, then write all target and quarantine tables in parallel."""
    with extract_routed(
        staging.read_rows_to_parse(txn, *WAITING_STATUSES), designs
    ).stashed() as (extraction, counts):
        write_tasks = [
            partial(write, txn, extraction, counts, target)
            for write in (writer, proposed.quarantine_rows)
            for target in extraction.targets
        ]
        return run_in_parallel(txn.spark, write_tasks)[: len(designs)], counts


def _summarize_counts(counts: ExtractionCounts) -> dict[str, dict[str, int]]:
    valid_counts = {
        entity: routed - counts.failed[entity]
        for entity, routed in counts.routed.items()
    }
    return {"fitting_rows": valid_counts, "quarantined_rows": counts.failed}
