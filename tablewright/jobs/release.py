"""Release jobs that take a schema proposal to live tables: propose, review, backfill, merge and promote."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.discovery.proposal import propose_schema
from tablewright.jobs import cycle_log, design_log, proposed, staging
from tablewright.jobs.cycle import BUILT_IN_PLANNER, Planner, run_cycle
from tablewright.jobs.ingest import ingest_notified
from tablewright.jobs.proposed import TableLoad, UnsafeRelease
from tablewright.operators import review
from tablewright.operators.buffer import (
    DEFAULT_THRESHOLD,
    WAITING_STATUSES,
    exclude_by_status,
)
from tablewright.operators.extract import ExtractionTarget, extract, extract_routed
from tablewright.operators.migrate import build_next_version
from tablewright.plans.design import TableDesign
from tablewright.runtime import run_in_parallel, create_local_df, union_all
from tablewright.sources.layout import (
    LIVE_PREFIX,
    PROPOSAL_REVIEW,
    PROPOSED_PREFIX,
    RELEASE_SUMMARIES,
    SCHEMA_PROPOSAL,
)
from tablewright.sources.object_stores import ObjectSource
from tablewright.sources.warehouse import Transaction, Snapshot, Warehouse

_REVIEWED_TABLES_KEY = "reviewed_tables"
_TABLE_SIZES_SCHEMA = "table_name string, row_count bigint, column_count int"
_LIVE_SIZES_SCHEMA = "table_name string, entity string, row_count bigint, total_rows bigint, live_state string"


def get_table_sizes(snapshot: Snapshot, prefixes: tuple[str, ...] = ("",)) -> DataFrame:
    """Return the row and column counts of each table whose name starts with one of the prefixes."""
    tables = {
        name: table
        for name, table in snapshot.tables.items()
        if name.startswith(prefixes)
    }
    counts = snapshot.count_all(tables.values())
    rows = [
        (name, count, len(tables[name].schema)) for name, count in zip(tables, counts)
    ]
    return create_local_df(snapshot.spark, rows, _TABLE_SIZES_SCHEMA)


def get_live_table_sizes(snapshot: Snapshot) -> tuple[str, DataFrame]:
    """Return the live state (whether there is data to backfill) and the row count of each live table."""
    live_tables = snapshot.with_prefix(LIVE_PREFIX)
    counts = snapshot.count_all(live_tables.values())
    state = review.live_state(counts)
    rows = [
        (LIVE_PREFIX + entity, entity, count, sum(counts), state)
        for entity, count in zip(live_tables, counts)
    ]
    return state, create_local_df(snapshot.spark, rows, _LIVE_SIZES_SCHEMA)


def propose_tables(warehouse: Warehouse) -> DataFrame:
    """Infer a schema proposal from the waiting rows, save it and create its empty tables."""
    txn = warehouse.begin()
    current_schemas = proposed.get_current_schemas(txn)
    proposal = propose_schema(
        staging.read_rows_to_parse(txn, *WAITING_STATUSES),
        current_schemas,
        design_log.load_key_registry(txn),
    )
    design_log.record_proposal(txn, proposal, current_schemas)
    proposed.create_empty_tables(txn, proposal.designs)
    return txn.commit(
        "propose_tables", tables=[design.entity for design in proposal.designs]
    ).read(SCHEMA_PROPOSAL)


def review_proposal(warehouse: Warehouse) -> DataFrame:
    """Compare the stored proposed tables with the live tables and report any data `promote` would lose.

    The result is saved as `proposal_review`; no other table changes. It is empty if there are no proposed tables.
    """
    txn = warehouse.begin()
    proposed_tables = txn.with_prefix(PROPOSED_PREFIX)
    live_tables = txn.with_prefix(LIVE_PREFIX) if proposed_tables else {}
    backfill_sources = {
        entity: proposed.get_backfill_sources(txn, entity)
        for entity in live_tables | proposed_tables
    }
    tables = list(
        {
            *live_tables.values(),
            *proposed_tables.values(),
            *(table for sources in backfill_sources.values() for table in sources),
        }
    )
    counts = run_in_parallel(
        txn.spark, [partial(review.count_values, txn.read(table)) for table in tables]
    )
    counts_by_table = dict(zip(tables, counts))
    comparison_df = review.compare_stored(
        txn.spark,
        live={entity: counts_by_table[table] for entity, table in live_tables.items()},
        proposed={
            entity: counts_by_table[table] for entity, table in proposed_tables.items()
        },
        earlier={
            entity: [counts_by_table[table] for table in sources]
            for entity, sources in backfill_sources.items()
        },
    )
    txn.replace(PROPOSAL_REVIEW, comparison_df.coalesce(1))
    txn.notes[_REVIEWED_TABLES_KEY] = _fingerprint(txn)
    return txn.commit("review_proposal", tables=list(proposed_tables)).read(
        PROPOSAL_REVIEW
    )


def review_release(warehouse: Warehouse, designs: Sequence[TableDesign]) -> DataFrame:
    """Summarise what `merge_release` would do and save the summary under the next cycle id."""
    txn = warehouse.begin()
    cycle_id = cycle_log.next_cycle_id(txn)
    orphaned_counts = _count_orphaned_rows(txn, designs)
    stats = extract(
        staging.read_rows_to_parse(txn, *WAITING_STATUSES),
        [design.deciding_part() for design in designs],
    ).tally()
    backfill_counts = {
        design.entity: sum(
            txn.count_all(proposed.get_backfill_sources(txn, design.entity))
        )
        for design in designs
    }
    replaced_tables = {
        entity: txn.tables[PROPOSED_PREFIX + entity] for entity in orphaned_counts
    } | txn.with_prefix(LIVE_PREFIX)
    schemas = {entity: table.schema for entity, table in replaced_tables.items()}
    summary_df = review.summarize_release(
        txn.spark, schemas, backfill_counts, orphaned_counts, designs, stats
    )

    summaries_df = cycle_log.with_cycle_id(summary_df, cycle_id)
    if RELEASE_SUMMARIES in txn.tables:
        summaries_df = summaries_df.unionByName(
            txn.read(RELEASE_SUMMARIES).where(col("cycle_id") != cycle_id)
        )
    txn.replace(RELEASE_SUMMARIES, summaries_df.coalesce(1))
    return cycle_log.read_cycle_rows(
        txn.commit("review_release", cycle_id=cycle_id), RELEASE_SUMMARIES, cycle_id
    )


def build_data_dictionary(
    snapshot: Snapshot, designs: Sequence[TableDesign]
) -> DataFrame:
    """Build the data dictionary for the tables `merge_release` would publish, without modifying any table."""
    with extract_routed(
        staging.read_rows_to_parse(snapshot, *WAITING_STATUSES), designs
    ).stashed() as (extraction, stats):

        def document_table(target: ExtractionTarget) -> DataFrame:
            backfill_dfs = [
                snapshot.read(source)
                for source in proposed.get_backfill_sources(snapshot, target.entity)
            ]
            next_version_df = build_next_version(
                backfill_dfs, extraction.rows(target), target.design, stats.id_range
            )
            return review.document_columns(next_version_df, target.design)

        return union_all(
            run_in_parallel(
                snapshot.spark,
                [partial(document_table, target) for target in extraction.targets],
            )
        )


def backfill_tables(warehouse: Warehouse, designs: Sequence[TableDesign]) -> Snapshot:
    """Create a proposed table for each design and backfill it with the live rows."""
    txn = warehouse.begin()
    proposed.backfill(txn, designs)
    return txn.commit("backfill_tables", tables=[design.entity for design in designs])


def promote(warehouse: Warehouse, *, reviewed: bool = False) -> list[str]:
    """Replace all live tables with the proposed tables and return the promoted entities.

    Scratch tables and live tables without a proposal are dropped. This is a no-op if nothing is
    proposed. The swap is atomic and metadata-only: readers see either the old tables or the new ones.
    If `reviewed` is set, the tables must be unchanged since the last `review_proposal` run.
    """
    txn = warehouse.begin()
    if reviewed and txn.notes.get(_REVIEWED_TABLES_KEY) != _fingerprint(txn):
        raise UnsafeRelease("the tables have changed since they were last reviewed")
    entities = proposed.promote_to_live(txn)
    if entities:
        txn.commit("promote", tables=entities)
    return entities


def merge_release(
    warehouse: Warehouse,
    designs: Sequence[TableDesign],
    *,
    discard_unpublished: bool = False,
) -> list[TableLoad]:
    """Apply approved designs: backfill, load and promote their tables, then clean up the buffer.

    Rows are validated per table, so a row with an invalid integer for one table can still be loaded
    into another. Rows that no table accepts stay in the buffer unchanged. Raises `UnsafeRelease` if
    the designs omit a table with unpublished rows from earlier cycles, unless `discard_unpublished` is set.
    """
    release_txn = warehouse.begin()
    base_snapshot = release_txn.base
    orphaned_counts = _count_orphaned_rows(release_txn, designs)
    if any(orphaned_counts.values()) and not discard_unpublished:
        raise UnsafeRelease(
            f"the design has no table for these unpublished rows: {orphaned_counts}"
        )
    for entity in orphaned_counts:
        del release_txn.tables[PROPOSED_PREFIX + entity]
    proposed.backfill(release_txn, designs)

    with extract(
        staging.read_rows_to_parse(base_snapshot, *WAITING_STATUSES), designs
    ).stashed() as (extraction, stats):
        write_tasks = [
            partial(write_fn, release_txn, extraction, stats, target)
            for write_fn in (proposed.load_new_rows, proposed.quarantine_rows)
            for target in extraction.targets
        ]
        non_waiting_df = exclude_by_status(
            staging.read_backlog(base_snapshot), *WAITING_STATUSES
        )
        unloaded_df = extraction.kept_nowhere().frame.select(*non_waiting_df.columns)
        write_tasks.append(
            partial(
                staging.write_backlog,
                release_txn,
                non_waiting_df.unionByName(unloaded_df),
            )
        )
        *write_results, backlog = run_in_parallel(warehouse.spark, write_tasks)

    cleanup_txn = Transaction(
        release_txn.commit(
            "merge_release",
            tables=proposed.promote_to_live(release_txn),
            quarantined_rows=stats.failed,
        )
    )
    staging.set_backlog(cleanup_txn, backlog)
    cleanup_txn.commit("clean_buffer")
    return write_results[: len(designs)]


def release_uploads(
    warehouse: Warehouse,
    envelopes_df: DataFrame,
    object_source: ObjectSource,
    planner: Planner = BUILT_IN_PLANNER,
    threshold: int = DEFAULT_THRESHOLD,
) -> list[str]:
    """Stage uploads from notifications, run a cycle if enough are pending, and promote the proposed tables.

    Each step skips work that is already committed, so the job is safe to rerun after an interruption.
    """
    ingest_notified(warehouse, envelopes_df, object_source)
    run_cycle(warehouse, planner, threshold=threshold, reject_on_failure=False)
    return promote(warehouse)


def _count_orphaned_rows(
    snapshot: Snapshot, designs: Sequence[TableDesign]
) -> dict[str, int]:
    """Count the unpublished rows in each proposed table that is missing from `designs`."""
    orphaned_entities = snapshot.with_prefix(PROPOSED_PREFIX).keys() - {
        design.entity for design in designs
    }
    return {
        entity: proposed.count_unpublished_rows(snapshot, entity)
        for entity in sorted(orphaned_entities)
    }


def _fingerprint(snapshot: Snapshot) -> str:
    """Hash the live and proposed table metadata. Folders are immutable, so their names identify their contents."""
    table_sets = (
        snapshot.with_prefix(prefix) for prefix in (LIVE_PREFIX, PROPOSED_PREFIX)
    )
    metadata = [
        [(entity, table.schema.json(), table.parts) for entity, table in tables.items()]
        for tables in table_sets
    ]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()
