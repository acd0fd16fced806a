"""Run a load cycle: claim pending rows, plan the tables, backfill, load, finalize the buffer and report.

A cycle consists of two commits. The first records the claim. The second atomically writes the proposed
tables, row outcomes, updated buffer and report, so a loaded row is never left claimed.
A cycle interrupted between the commits stays open, and the next run resumes it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewright.discovery.proposal import KeyRegistry, Proposal
from tablewright.functions.columns import string_array
from tablewright.jobs import cycle_log, design_log, proposed, staging
from tablewright.jobs.proposed import TableLoad
from tablewright.operators import buffer
from tablewright.operators.buffer import (
    BUFFERED,
    DEFAULT_THRESHOLD,
    PENDING,
    PROCESSING,
    REJECTED,
)
from tablewright.operators.extract import Extraction, ExtractionCounts, extract
from tablewright.operators.overflow import overflow_values
from tablewright.plans.design import TableDesign
from tablewright.plans.evolution import covering
from tablewright.plans.presets import LOADS
from tablewright.runtime import run_in_parallel, create_local_df
from tablewright.sources import layout
from tablewright.sources.warehouse import (
    Transaction,
    CommitConflictError,
    Snapshot,
    Table,
    Warehouse,
)

log = logging.getLogger(__name__)

NO_ROWS = "no_rows"
COMPLETE = "complete"
DESIGN_FAILED = "design_failed"
LOAD_FAILED = "load_failed"

_REPORT_SCHEMA = """entity string, backfilled_rows bigint, loaded_rows bigint, conflict_rows bigint, total_rows bigint,
    claimed_rows bigint, accepted_rows bigint, rejected_rows bigint, buffer_rows bigint, cycle_status string"""


@dataclass(frozen=True)
class CycleResult:
    """The outcome of a cycle. `cycle_id` is None if no cycle was started."""

    snapshot: Snapshot
    status: str
    cycle_id: int | None = None
    loads: Sequence[TableLoad] = ()
    error: str | None = None

    def report(self) -> DataFrame:
        """Return stored row counts, one row per table. If no load completed, report on the current tables."""
        if self.status == COMPLETE:
            return cycle_log.read_cycle_rows(
                self.snapshot, layout.CYCLE_REPORTS, self.cycle_id
            )
        tables = proposed.get_current_tables(self.snapshot).items()
        loads = [
            TableLoad(entity, table, Table(table.schema)) for entity, table in tables
        ]
        return _build_report(
            self.snapshot, self.status, loads, ExtractionCounts(0, 0, None, {}, {}, {})
        )


Planner = Callable[[DataFrame, Mapping[str, StructType], KeyRegistry], Proposal]
Loader = Callable[[Warehouse, Proposal], CycleResult]


def make_fixed_planner(designs: Sequence[TableDesign]) -> Planner:
    """Create a planner that uses the given designs, widened to cover the existing table schemas."""

    def plan(
        df: DataFrame,
        current_schemas: Mapping[str, StructType],
        key_registry: KeyRegistry,
    ) -> Proposal:
        return Proposal(
            [covering(design, current_schemas.get(design.entity)) for design in designs]
        )

    return plan


BUILT_IN_PLANNER = make_fixed_planner(LOADS)


def run_cycle(
    warehouse: Warehouse,
    planner: Planner = BUILT_IN_PLANNER,
    *,
    threshold: int = DEFAULT_THRESHOLD,
    loader: Loader | None = None,
    reject_on_failure: bool = True,
) -> CycleResult:
    """Finish the open cycle or, if at least `threshold` rows are pending, run a new one.

    Args:
        planner: Designs the tables from the claimed rows, the current schemas and the key registry.
            Pass `propose_schema` or `propose_first_tables` to infer the schemas.
        loader: Loads and finalizes the claimed rows. Defaults to `load_and_settle`.
        reject_on_failure: Controls error handling. If True, a planning failure rejects the rows
            newly claimed by this cycle, and a load failure rejects all rows still processing.
            Otherwise the error is re-raised and the cycle stays open.
    """
    change = warehouse.begin()
    if not cycle_log.has_open_cycle(change):
        threshold_check = buffer.check_pending_threshold(
            staging.read_backlog(change), threshold
        ).first()
        if threshold_check.gate_status == BUFFERED:
            return CycleResult(
                change.base, BUFFERED if threshold_check.pending_count else NO_ROWS
            )
        _open_cycle(change)
        change.commit("open_cycle", cycle_id=cycle_log.next_cycle_id(change))

    failure_status = DESIGN_FAILED
    try:
        proposal = _plan_tables(warehouse.snapshot(), planner)
        failure_status = LOAD_FAILED
        return (loader or load_and_settle)(warehouse, proposal)
    except Exception as error:
        if isinstance(error, CommitConflictError) or not reject_on_failure:
            raise
        log.error(
            "cycle %d ended with %s: %s",
            cycle_log.next_cycle_id(change),
            failure_status,
            error,
        )
        return _finalize_failed_cycle(warehouse, failure_status, str(error))


def resume_cycle(
    warehouse: Warehouse, planner: Planner = BUILT_IN_PLANNER
) -> CycleResult:
    """Finish the cycle for rows in processing status, regardless of who claimed them. Pending rows are unaffected."""
    snapshot = warehouse.snapshot()
    processing_df = buffer.filter_by_status(staging.read_backlog(snapshot), PROCESSING)
    if not cycle_log.has_open_cycle(snapshot) and processing_df.isEmpty():
        return CycleResult(snapshot, NO_ROWS)
    return load_and_settle(warehouse, _plan_tables(snapshot, planner))


def claim_pending(warehouse: Warehouse) -> int:
    """Open a cycle over all pending and processing rows for an external loader, and return its id.

    Unlike `run_cycle`, this writes the new statuses to the buffer's files, making them visible to any
    reader. It is a no-op while a cycle is open, so rows that arrive later wait for the next cycle.
    """
    change = warehouse.begin()
    cycle_id = cycle_log.next_cycle_id(change)
    if not cycle_log.has_open_cycle(change):
        _open_cycle(change)
        staging.replace_backlog(change, staging.read_backlog(change))
        change.commit("claim_pending", cycle_id=cycle_id)
    return cycle_id


def load_and_settle(warehouse: Warehouse, proposal: Proposal) -> CycleResult:
    """Load the rows in processing status according to the proposal, and close the cycle.

    A row that matches no table, or has an invalid integer for any table, is not loaded and stays in
    the buffer as rejected. Live tables missing from the proposal are carried forward.
    """
    change = warehouse.begin()
    cycle_id = cycle_log.next_cycle_id(change)
    current_schemas = proposed.get_current_schemas(change)
    omitted_entities = sorted(
        current_schemas.keys() - {design.entity for design in proposal.designs}
    )
    retained_designs = [
        covering(TableDesign(entity, ()), current_schemas[entity])
        for entity in omitted_entities
    ]
    proposed.backfill(change, [*proposal.designs, *retained_designs])

    claimed_df = proposal.assign(staging.read_rows_to_parse(change, PROCESSING))
    with extract(claimed_df, proposal.designs).stashed() as (extraction, counts):
        load = partial(proposed.load_new_rows, change, extraction.accepted(), counts)
        write_tasks = [
            *(partial(load, target) for target in extraction.targets),
            partial(_finalize_claimed_rows, change, extraction),
            partial(
                cycle_log.record, change, layout.CYCLE_VERDICTS, extraction.verdicts()
            ),
        ]
        if proposal.is_discovered:
            write_tasks.append(
                lambda: change.extend(
                    layout.CYCLE_DESIGNS,
                    design_log.record_proposal(change, proposal, current_schemas),
                )
            )
        if proposal.rare_fields is not None:
            overflow_df = overflow_values(
                claimed_df, proposal.designs, proposal.rare_fields
            )
            write_tasks.append(
                partial(
                    proposed.append_new,
                    change,
                    layout.OVERFLOW_VALUES,
                    overflow_df,
                    counts,
                )
            )
        loads = run_in_parallel(change.spark, write_tasks)[: len(extraction.targets)]
    cycle_log.record(
        change,
        layout.CYCLE_REPORTS,
        _build_report(change, COMPLETE, loads, counts).coalesce(1),
    )
    cycle_log.mark_closed(change)
    snapshot = change.commit(
        "finish_cycle",
        cycle_id=cycle_id,
        claimed=counts.rows,
        accepted=counts.accepted_rows,
    )
    return CycleResult(snapshot, COMPLETE, cycle_id, loads)


def _open_cycle(change: Transaction) -> None:
    newly_claimed = buffer.has_status(PENDING).alias("newly_claimed")
    claims_df = buffer.waiting(staging.read_backlog(change)).select(
        "id", "bucket", "object_name", newly_claimed
    )
    cycle_log.record(change, layout.CYCLE_CLAIMS, claims_df)
    staging.claim_backlog(change)
    cycle_log.mark_open(change)


def _plan_tables(snapshot: Snapshot, planner: Planner) -> Proposal:
    claimed_df = staging.read_rows_to_parse(snapshot, PROCESSING)
    return planner(
        claimed_df,
        proposed.get_current_schemas(snapshot),
        design_log.load_key_registry(snapshot),
    )


def _finalize_claimed_rows(change: Transaction, extraction: Extraction) -> None:
    """Replace the claimed rows in the backlog with their rejected subset, which avoids a join on id."""
    unclaimed_df = buffer.exclude_by_status(staging.read_backlog(change), PROCESSING)
    rejected_df = buffer.reject_processing_rows(
        extraction.rejected().frame.select(*unclaimed_df.columns)
    )
    staging.replace_backlog(change, unclaimed_df.unionByName(rejected_df))


def _finalize_failed_cycle(
    warehouse: Warehouse, failure_status: str, error: str
) -> CycleResult:
    change = warehouse.begin()
    cycle_id = cycle_log.next_cycle_id(change)
    backlog_df = staging.read_backlog(change)
    if failure_status == DESIGN_FAILED:
        failed_df = cycle_log.claimed_rows(change, cycle_id).where("newly_claimed")
        updated_backlog_df = buffer.settle(
            backlog_df.join(
                failed_df.select("id", lit(False).alias("is_accepted")), "id", "left"
            )
        )
    else:
        failed_df = buffer.filter_by_status(backlog_df, PROCESSING)
        updated_backlog_df = buffer.reject_processing_rows(backlog_df)
    outcomes_df = failed_df.select(
        "id",
        lit(REJECTED).alias("verdict"),
        lit(failure_status).alias("reason"),
        lit(0).alias("entity_count"),
        string_array([]).alias("entities"),
    )
    run_in_parallel(
        change.spark,
        [
            partial(staging.replace_backlog, change, updated_backlog_df),
            partial(cycle_log.record, change, layout.CYCLE_VERDICTS, outcomes_df),
        ],
    )
    cycle_log.mark_closed(change)
    snapshot = change.commit(
        "fail_cycle", cycle_id=cycle_id, status=failure_status, error=error
    )
    return CycleResult(snapshot, failure_status, cycle_id, error=error)


def _build_report(
    snapshot: Snapshot,
    status: str,
    loads: Sequence[TableLoad],
    counts: ExtractionCounts,
) -> DataFrame:
    buffer_count, *existing_counts = snapshot.count_all(
        [staging.get_buffer_table(snapshot), *(load.before for load in loads)]
    )
    totals = (
        counts.rows,
        counts.accepted_rows,
        counts.rows - counts.accepted_rows,
        buffer_count,
        status,
    )
    report_rows = []
    for load, existing_count in zip(loads, existing_counts):
        added_count = snapshot.count_rows(load.added)
        conflict_count = counts.accepted.get(load.entity, 0) - added_count
        report_rows.append(
            (
                load.entity,
                existing_count,
                added_count,
                conflict_count,
                existing_count + added_count,
                *totals,
            )
        )
    return create_local_df(snapshot.spark, report_rows, _REPORT_SCHEMA)
