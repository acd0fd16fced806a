"""Queries for the staging table and the load cycles that process it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.discovery.bootstrap import propose_first_tables
from tablewright.discovery.proposal import propose_schema
from tablewright.functions.columns import count_non_null
from tablewright.jobs import cycle, upkeep
from tablewright.jobs.batches import run_batches
from tablewright.jobs.cycle_log import claimed_rows
from tablewright.jobs.design_log import read_field_values
from tablewright.operators.buffer import check_pending_threshold, sample
from tablewright.operators.numbering import with_row_number
from tablewright.operators.reconcile import reconcile_loads
from tablewright.plans.design import get_column_types
from tablewright.runtime import aggregate_to_rows, create_local_df, union_all
from tablewright.sources import schemas
from tablewright.sources.dataset import Dataset
from tablewright.sources.layout import STAGING_TABLE, CYCLE_VERDICTS


def pending_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether enough rows are pending to start a cycle."""
    return check_pending_threshold(
        Dataset(spark, data_dir).read(STAGING_TABLE, schemas.STAGING_SCHEMA)
    )


def staging_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 oldest unprocessed rows as a preview of incoming data."""
    return sample(Dataset(spark, data_dir).read(STAGING_TABLE, schemas.STAGING_SCHEMA))


def staging_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim every pending row and return all rows in processing status, numbered in ID order."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(live=False)
    cycle_id = cycle.claim_pending(warehouse)
    return with_row_number(
        claimed_rows(warehouse.snapshot(), cycle_id), ["id"], "claim_no"
    )


def staging_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a loader's accepted and rejected IDs and return the updated staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(live=False)
    upkeep.settle_buffer(warehouse, dataset.marks())
    return warehouse.read(STAGING_TABLE).drop("size_bytes", "is_json", "payload_type")


def rejected_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry rejected rows with the user-defined design and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    return upkeep.retry_rejected(dataset.trial_warehouse(live=False), dataset.designs())


def cycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle with the built-in loads and return its report."""
    return cycle.run_cycle(
        Dataset(spark, data_dir).trial_warehouse(), reject_on_failure=False
    ).report()


def cycle_run_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle with schema discovery and return load metrics for each table."""
    warehouse = Dataset(spark, data_dir).trial_warehouse()
    result = cycle.run_cycle(
        warehouse, propose_schema, threshold=0, reject_on_failure=False
    )
    cell_counts_df = union_all(
        aggregate_to_rows(
            result.snapshot.read(load.added),
            [
                (
                    load.entity,
                    len(load.added.schema),
                    F.sum(count_non_null(get_column_types(load.added.schema))),
                )
            ],
            "entity string, column_count int, loaded_cells bigint",
        )
        for load in result.loads
    )
    report_df = (
        result.report().join(cell_counts_df, "entity").fillna({"loaded_cells": 0})
    )
    return report_df.select(
        col("entity").alias("table_name"),
        "column_count",
        "backfilled_rows",
        "loaded_rows",
        "conflict_rows",
        "loaded_cells",
        "rejected_rows",
    )


def cycle_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and load initial tables from staging data alone, merging aliases, and return all stored values."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(live=False)
    return read_field_values(
        cycle.run_cycle(
            warehouse, propose_first_tables, threshold=0, reject_on_failure=False
        ).snapshot
    )


def cycle_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted cycle and return the outcome of each row it left in processing status."""
    result = cycle.resume_cycle(Dataset(spark, data_dir).trial_warehouse())
    if result.status == cycle.NO_ROWS:
        return create_local_df(
            spark, [], "id bigint, entity string, outcome string, copies bigint"
        )
    read_table = result.snapshot.read
    return reconcile_loads(
        read_table(CYCLE_VERDICTS),
        before={load.entity: read_table(load.before) for load in result.loads},
        added={load.entity: read_table(load.added) for load in result.loads},
    )


def cycle_batch_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in atomic batches of 10 and count the rows lost under this policy."""
    return run_batches(Dataset(spark, data_dir).trial_warehouse(live=False))
