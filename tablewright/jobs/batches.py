"""Process a backlog in fixed-size batches with all-or-nothing table loads.

One invalid integer fails a table's load for the whole batch, but the batch is still accepted unless
every load failed. Accepted rows that were not loaded into any table are therefore lost, and the
report counts them. `run_cycle` validates each row individually and avoids this data loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from tablewright.functions.columns import string_array
from tablewright.jobs import proposed, staging
from tablewright.operators.buffer import (
    ACCEPTED,
    DEFAULT_THRESHOLD,
    PENDING,
    REJECTED,
    has_status,
    settle,
)
from tablewright.operators.extract import Extraction, ExtractionTarget, extract
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.numbering import with_row_number
from tablewright.plans.design import TableDesign
from tablewright.plans.presets import LOADS
from tablewright.runtime import run_in_parallel, stashed
from tablewright.sources.layout import BATCH_REPORTS, PROPOSED_PREFIX
from tablewright.sources.warehouse import Transaction, Warehouse


def run_batches(
    warehouse: Warehouse,
    designs: Sequence[TableDesign] = LOADS,
    size: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Load and finalize all full batches of pending rows, in id order, and return a per-batch report.

    Batches are independent, so they are all processed together. Rows in a partial batch remain pending.
    """
    change = warehouse.begin()
    designs = proposed.prepare_designs(change, designs)
    with (
        extract(staging.read_rows_to_parse(change, PENDING), designs).stashed() as (
            extraction,
            _,
        ),
        stashed(_validate_batches(extraction, size)) as validated_df,
    ):
        run_in_parallel(
            change.spark,
            [
                *(
                    partial(_load_target, change, extraction, validated_df, target)
                    for target in extraction.targets
                ),
                partial(_finalize_batches, change, validated_df),
                partial(
                    change.replace, BATCH_REPORTS, _build_report(validated_df, designs)
                ),
            ],
        )
    return change.commit("run_batches", size=size).read(BATCH_REPORTS)


def _validate_batches(extraction: Extraction, size: int) -> DataFrame:
    """Return each row of a full batch with its `entities` and the batch's `cycle_no`, `failed_loads` and `is_accepted`.

    Only ids and flags are sorted, which avoids shuffling the payloads.
    """
    targets = extraction.targets
    batch_window = Window.partitionBy("cycle_no")
    flags_df = extraction.frame.select(
        "id",
        extraction.entities.alias("entities"),
        array(*(target.failed for target in targets)).alias("failed"),
    )
    failed_loads = string_array(
        when(bool_or(col("failed")[target.slot]).over(batch_window), target.entity)
        for target in targets
    )
    return (
        with_row_number(flags_df, ["id"], "position")
        .withColumn("cycle_no", ceil(col("position") / size))
        .withColumns(
            {"failed_loads": failed_loads, "batch_rows": count("*").over(batch_window)}
        )
        .where(col("batch_rows") == size)
        .select(
            "id",
            "entities",
            "cycle_no",
            array_compact("failed_loads").alias("failed_loads"),
        )
        .withColumn("is_accepted", F.size("failed_loads") < len(targets))
    )


def _load_target(
    change: Transaction,
    extraction: Extraction,
    judged: DataFrame,
    target: ExtractionTarget,
) -> None:
    should_load = array_contains(
        array_except("entities", "failed_loads"), target.entity
    )
    source_ids_df = broadcast_if_small(
        judged.where(should_load).select(col("id").alias("source_id"))
    )
    change.append(
        PROPOSED_PREFIX + target.entity,
        extraction.rows(target).join(source_ids_df, "source_id", "left_semi"),
    )


def _finalize_batches(change: Transaction, judged: DataFrame) -> None:
    """Apply the batch validation results to the backlog.

    Batches cover all pending rows up to the last batched id, so only the rare rejected rows need a join.
    """
    (last_id,) = judged.select(F.max("id")).first()
    rejected_df = broadcast_if_small(
        judged.where(~col("is_accepted")).select("id", "is_accepted")
    )
    is_batched = has_status(PENDING) & (col("id") <= last_id)
    is_accepted = when(is_batched, coalesce("is_accepted", lit(True)))
    flagged_df = (
        staging.read_backlog(change)
        .join(rejected_df, "id", "left")
        .withColumn("is_accepted", is_accepted)
    )
    staging.replace_backlog(change, settle(flagged_df))


def _build_report(judged: DataFrame, designs: Sequence[TableDesign]) -> DataFrame:
    loaded_entities = array_except("entities", "failed_loads")
    return judged.groupBy("cycle_no").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        *(
            count_if(array_contains(loaded_entities, design.entity)).alias(
                f"{design.entity}_loaded"
            )
            for design in designs
        ),
        F.max(F.size("failed_loads")).alias("failed_loads"),
        when(bool_or("is_accepted"), ACCEPTED).otherwise(REJECTED).alias("verdict"),
        count_if(col("is_accepted") & (F.size(loaded_entities) == 0)).alias(
            "lost_rows"
        ),
    )
