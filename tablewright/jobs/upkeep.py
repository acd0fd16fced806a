"""Maintenance jobs for the buffer, buckets and live tables, run between cycles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tablewright.jobs import staging
from tablewright.jobs.compaction import compact_all_folders
from tablewright.operators.buffer import (
    PENDING,
    REJECTED,
    resolve_decisions,
    set_status,
    settle,
    exclude_by_status,
)
from tablewright.operators.duplicates import count_duplicates, deduplicate_by_source_id
from tablewright.operators.extract import OK, extract
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.order_lines import order_lines
from tablewright.operators.reconcile import LEFTOVER, UNANNOUNCED, object_states
from tablewright.plans.design import TableDesign
from tablewright.runtime import (
    rebalance_for_write,
    run_in_parallel,
    observe_metrics,
    stashed,
    union_all,
)
from tablewright.sources import layout
from tablewright.sources.layout import LIVE_PREFIX
from tablewright.sources.notifications import decode_deliveries, filter_upload_events
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS
from tablewright.sources.warehouse import TableNotFoundError, Warehouse


def settle_buffer(warehouse: Warehouse, marks_df: DataFrame) -> dict[str, int]:
    """Apply (`staging_id`, `mark`) decisions to the buffer and return the removed and rejected row counts."""
    txn = warehouse.begin()
    marked_df = staging.read_buffer(txn).join(
        broadcast_if_small(resolve_decisions(marks_df)), "id", "left"
    )
    is_accepted = col("is_accepted")
    marked_df, metrics = observe_metrics(
        marked_df, removed=count_if(is_accepted), rejected=count_if(~is_accepted)
    )
    staging.replace_buffer(txn, settle(marked_df))
    txn.commit("settle_buffer", **metrics.get)
    return metrics.get


def retry_rejected(warehouse: Warehouse, designs: Sequence[TableDesign]) -> DataFrame:
    """Revalidate rejected rows against the designs, reset valid ones to pending, and return each row's outcome."""
    txn = warehouse.begin()
    non_rejected_df = exclude_by_status(staging.read_buffer(txn), REJECTED)
    extraction = extract(
        staging.read_rows_to_parse(txn, REJECTED),
        [design.deciding_part() for design in designs],
    )
    is_recovered = col("reason") == OK
    outcome = when(is_recovered, "recovered").otherwise(col("reason"))
    revalidated_df = set_status(extraction.frame, PENDING, where=is_recovered).select(
        *non_rejected_df.columns,
        extraction.entities.alias("entities"),
        outcome.alias("outcome"),
    )
    with stashed(revalidated_df) as retried_df:
        staging.replace_buffer(
            txn,
            non_rejected_df.unionByName(retried_df.select(*non_rejected_df.columns)),
        )
        outcomes_df = retried_df.select(
            "id", "entities", "outcome", col("status").alias("new_status")
        )
        txn.replace(layout.RETRY_OUTCOMES, outcomes_df)
    return txn.commit("retry_rejected").read(layout.RETRY_OUTCOMES)


def deduplicate_live_tables(warehouse: Warehouse) -> DataFrame:
    """Keep the most complete row per source id in each live table; return each id's prior copy and version counts."""
    txn = warehouse.begin()
    live_dfs = txn.read_all(LIVE_PREFIX)
    if not live_dfs:
        raise TableNotFoundError(f"no live tables in {warehouse.root}")

    def deduplicate_table(entity: str) -> None:
        txn.replace(
            LIVE_PREFIX + entity,
            deduplicate_by_source_id(live_dfs[entity]).to(live_dfs[entity].schema),
        )

    run_in_parallel(
        warehouse.spark, [partial(deduplicate_table, entity) for entity in live_dfs]
    )
    txn.commit("deduplicate_live_tables", tables=list(live_dfs))
    return union_all(
        count_duplicates(df).select(lit(entity).alias("entity"), "*")
        for entity, df in live_dfs.items()
    )


def reconcile_buckets(
    warehouse: Warehouse, envelopes_df: DataFrame, objects_df: DataFrame
) -> DataFrame:
    """Return each object's state and save lists of the objects that still need to be deleted or staged."""
    txn = warehouse.begin()
    reconciled_df = object_states(
        objects_df,
        filter_upload_events(decode_deliveries(envelopes_df)),
        staging.read_buffer(txn),
    )
    states_df = txn.read(txn.replace(layout.OBJECT_STATES, reconciled_df))

    def write_object_list(name: str, state: str) -> None:
        txn.replace(
            name,
            rebalance_for_write(
                states_df.where(col("object_state") == state).select(
                    *OBJECT_KEY_COLUMNS
                )
            ),
        )

    state_by_table = {
        layout.LEFTOVER_OBJECTS: LEFTOVER,
        layout.UNANNOUNCED_OBJECTS: UNANNOUNCED,
    }
    run_in_parallel(
        warehouse.spark,
        [
            partial(write_object_list, name, state)
            for name, state in state_by_table.items()
        ],
    )
    txn.commit(
        "reconcile_buckets",
        **{name: txn.count_rows(txn.tables[name]) for name in state_by_table},
    )
    return states_df


def write_order_lines(warehouse: Warehouse) -> DataFrame:
    """Rebuild the `order_lines` child table from the live orders, and return it."""
    txn = warehouse.begin()
    lines_table = txn.replace(
        layout.ORDER_LINES, order_lines(txn.read(LIVE_PREFIX + "orders"))
    )
    return txn.commit("write_order_lines", rows=txn.count_rows(lines_table)).read(
        lines_table
    )


def compact_table(warehouse: Warehouse, table_name: str) -> None:
    """Compact the small files left by repeated appends to a table into evenly sized files."""
    txn = warehouse.begin()
    compact_all_folders(txn, table_name)
    txn.commit("compact_table", table=table_name)
