"""Extraction metrics: row counts per target table, rejection reasons and fields dropped by a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_filter,
    map_keys,
    struct,
    try_divide,
    when,
)

from tablewright.functions import tokens
from tablewright.functions.columns import any_of, null
from tablewright.operators.buffer import (
    ACCEPTED,
    MODELLED_STATUSES,
    REJECTED,
    WAITING_STATUSES,
    has_status,
    filter_by_status,
)
from tablewright.operators.extract import (
    CAST_FAILED,
    OK,
    UNROUTED,
    Extraction,
    ExtractionTarget,
    extract,
    extract_routed,
)
from tablewright.operators.fields import payload_members
from tablewright.operators.joins import join_lookup
from tablewright.plans.design import TableDesign
from tablewright.runtime import aggregate_to_rows, materialize

_ROUTE_COUNTS_SCHEMA = "entity string, row_count bigint, shared_rows bigint"
_VERDICT_COUNTS_SCHEMA = "verdict string, reason string, row_count bigint, total_rows bigint, share double, example_id bigint"


def count_routes(extraction: Extraction) -> DataFrame:
    """Count unrouted rows and rows per target table, including how many are also routed to another table."""
    entity_count = col("entity_count")
    routes = {target.entity: target.routed for target in extraction.targets} | {
        UNROUTED: entity_count == 0
    }
    row_exprs = [
        (entity, count_if(is_routed), count_if(is_routed & (entity_count > 1)))
        for entity, is_routed in routes.items()
    ]
    return aggregate_to_rows(extraction.frame, row_exprs, _ROUTE_COUNTS_SCHEMA)


def count_verdicts(extraction: Extraction) -> DataFrame:
    """Count rows per verdict and reason, with their share of the total and an example id. Unused reasons report 0."""
    row_exprs = []
    for verdict, reason in (
        (ACCEPTED, OK),
        (REJECTED, UNROUTED),
        (REJECTED, CAST_FAILED),
    ):
        has_reason = col("reason") == reason
        row_count = count_if(has_reason)
        total = count("*")
        row_exprs.append(
            (
                verdict,
                reason,
                row_count,
                total,
                try_divide(row_count, total),
                F.min(when(has_reason, col("id"))),
            )
        )
    return aggregate_to_rows(extraction.frame, row_exprs, _VERDICT_COUNTS_SCHEMA)


def find_unmapped_fields(df: DataFrame, designs: Sequence[TableDesign]) -> DataFrame:
    """Count values in accepted rows that none of their target tables map, per table combination and key.

    Accepted rows are removed from the buffer, so these values are lost once a cycle has run.
    """
    accepted = extract_routed(
        df, [design.deciding_part() for design in designs]
    ).accepted()

    def is_unmapped_value(key: Column, token: Column) -> Column:
        is_mapped = any_of(
            target.routed & key.isin(*designs[target.slot].source_keys)
            for target in accepted.targets
        )
        return ~is_mapped & tokens.is_populated(token)

    unmapped_keys = map_keys(map_filter(payload_members(), is_unmapped_value))
    # Append a NULL sentinel key to every row to get each route's row count in the same pass.
    unmapped_df = accepted.frame.select(
        "id",
        array_join(accepted.entities, "+").alias("route"),
        explode(array_append(unmapped_keys, null("string"))).alias("field_key"),
    )
    counts_df = materialize(
        unmapped_df.groupBy("route", "field_key").agg(
            count("*").alias("lost_values"), F.min("id").alias("example_id")
        )
    )
    is_total = col("field_key").isNull()
    route_totals_df = counts_df.where(is_total).select(
        "route", col("lost_values").alias("route_rows")
    )
    joined_df = join_lookup(
        counts_df.where(~is_total), route_totals_df, ["route"], weight="route_rows"
    )
    return joined_df.select(
        "route", "field_key", "lost_values", "route_rows", "example_id"
    )


def compare_loads_with_models(
    buffer_df: DataFrame,
    loads: Sequence[TableDesign],
    models: Sequence[TableDesign],
    email_columns: Mapping[str, str],
) -> DataFrame:
    """Return rows that appear in only a load or only its model, or whose email addresses differ between the two.

    Both sides are derived from the same buffer row, so they are compared without a join.
    """
    extraction = extract(
        filter_by_status(buffer_df, *MODELLED_STATUSES), (*loads, *models)
    )
    models_by_entity = {
        target.entity: target for target in extraction.targets[len(loads) :]
    }
    comparisons = [
        _compare_load_with_model(
            load, models_by_entity[load.entity], email_columns[load.entity]
        )
        for load in extraction.targets[: len(loads)]
    ]
    difference = (
        when(~col("in_model"), "load_only")
        .when(~col("in_load"), "model_only")
        .when(~col("load_email").eqNullSafe(col("model_email")), "email_differs")
    )
    return (
        extraction.frame.select(
            col("id").alias("source_id"), inline(array_compact(array(*comparisons)))
        )
        .select(
            "entity",
            "source_id",
            difference.alias("difference"),
            "load_email",
            "model_email",
        )
        .where(col("difference").isNotNull())
    )


def _compare_load_with_model(
    load: ExtractionTarget, model: ExtractionTarget, email_column: str
) -> Column:
    """Return a struct of a row's inclusion flags and emails for a load and its model, or NULL if neither includes it."""
    in_load = load.kept & has_status(*WAITING_STATUSES)
    comparison = struct(
        lit(load.entity).alias("entity"),
        in_load.alias("in_load"),
        model.kept.alias("in_model"),
        when(in_load, load.text(email_column)).alias("load_email"),
        when(model.kept, model.text(email_column)).alias("model_email"),
    )
    return when(in_load | model.kept, comparison)
