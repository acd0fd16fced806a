"""Persisted metadata for discovered designs: the key-to-column mapping and the column history per cycle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, broadcast, col, max_by, size, when
from pyspark.sql.types import StructType

from tablewright.discovery.proposal import KeyRegistry, Proposal, describe_proposal
from tablewright.jobs import cycle_log, proposed
from tablewright.operators.migrate import unpivot_table
from tablewright.operators.overflow import NESTED, SHADOWED
from tablewright.operators.review import count_values
from tablewright.plans.design import MAX_DESIGN_COLUMNS
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    create_local_df,
    union_all,
)
from tablewright.sources.layout import (
    CYCLE_DESIGNS,
    KEY_NAMES,
    OVERFLOW_VALUES,
    SCHEMA_PROPOSAL,
)
from tablewright.sources.warehouse import Transaction, Snapshot, Table

_MERGED_COLUMNS = "merged_columns"


def load_key_registry(snapshot: Snapshot) -> KeyRegistry:
    """Load the column name assignments and key merges that the next discovered design must preserve."""
    schemas = proposed.get_current_schemas(snapshot)
    stored_merges = snapshot.notes.get(_MERGED_COLUMNS, {})
    merged_columns = {
        table: {
            name: keys
            for name, keys in stored_merges[table].items()
            if name in schemas[table].names
        }
        for table in stored_merges.keys() & schemas.keys()
    }
    return KeyRegistry(
        snapshot.read(KEY_NAMES) if KEY_NAMES in snapshot.tables else None,
        merged_columns,
    )


def record_proposal(
    txn: Transaction, proposal: Proposal, previous_schemas: Mapping[str, StructType]
) -> Table:
    """Store a proposal as `schema_proposal`, register its new key names and return the table with its cycle id."""
    proposal_df = describe_proposal(
        txn.spark, proposal.designs, previous_schemas
    ).coalesce(1)
    write_design = partial(
        txn.write, cycle_log.with_cycle_id(proposal_df, cycle_log.next_cycle_id(txn))
    )
    written, _ = run_in_parallel(
        txn.spark, [write_design, partial(txn.append, KEY_NAMES, proposal.new_names)]
    )
    txn.tables[SCHEMA_PROPOSAL] = Table(proposal_df.schema, written.parts)
    txn.notes[_MERGED_COLUMNS] = {
        design.entity: {
            column.name: list(column.keys)
            for column in design.columns
            if len(column.keys) > 1
        }
        for design in proposal.designs
    }
    return written


def get_column_history(snapshot: Snapshot) -> DataFrame:
    """Return the source key, cycle added, change kind and fill count of each column in the latest discovered cycle."""
    designs_df = snapshot.read(CYCLE_DESIGNS)
    cycle_id = col("cycle_id")
    history_df = designs_df.groupBy("table_name", "column_name").agg(
        F.max(cycle_id).alias("last_cycle"),
        *(max_by(name, cycle_id).alias(name) for name in ("column_no", "column_type")),
        max_by(array_min("source_keys"), when(size("source_keys") > 0, cycle_id)).alias(
            "field_key"
        ),
        F.max(when(col("earlier_type").isNull(), cycle_id).otherwise(0))
        .cast("int")
        .alias("since_cycle"),
        max_by("earlier_type", cycle_id).alias("first_type"),
    )
    old_type = col("first_type")
    change_kind = (
        when(old_type.isNull(), "added")
        .when(old_type == col("column_type"), "same")
        .otherwise("widened")
    )

    tables = proposed.get_current_tables(snapshot)
    table_stats = run_in_parallel(
        snapshot.spark,
        [partial(count_values, snapshot.read(table)) for table in tables.values()],
    )
    fill_counts = [
        (name, *column, stats.rows)
        for name, stats in zip(tables, table_stats)
        for column in stats.values.items()
    ]
    schema = (
        "table_name string, column_name string, filled_count bigint, table_rows bigint"
    )
    return (
        history_df.where(
            col("last_cycle") == designs_df.select(F.max(cycle_id)).scalar()
        )
        .drop("last_cycle")
        .withColumn("change_kind", change_kind)
        .join(
            create_local_df(snapshot.spark, fill_counts, schema),
            ["table_name", "column_name"],
        )
    )


def read_field_values(snapshot: Snapshot) -> DataFrame:
    """Return one row per record and populated field, from both table columns and overflow.

    Requires a design that stores its overflow values.
    """
    design_df = snapshot.read(SCHEMA_PROPOSAL)
    columns_df = design_df.select(
        "table_name", "column_name", array_min("source_keys"), "column_type"
    )
    schema = "entity string, column_name string, field_key string, column_type string"
    fields_df = broadcast(
        create_local_df(
            snapshot.spark,
            collect_bounded(columns_df, MAX_DESIGN_COLUMNS, "columns"),
            schema,
        )
    )

    overflow_df = snapshot.read(OVERFLOW_VALUES)
    value_dfs = [
        overflow_df.where(col("reason") != SHADOWED).join(
            fields_df, ["entity", "field_key"], "left"
        )
    ]
    if tables := proposed.get_current_tables(snapshot):
        unpivoted_df = union_all(
            unpivot_table(snapshot.read(table), entity)
            for entity, table in tables.items()
        )
        nested_df = overflow_df.where(col("reason") == NESTED)
        join_keys = ["entity", "source_id", "field_key"]
        value_dfs.append(
            unpivoted_df.join(fields_df, ["entity", "column_name"]).join(
                nested_df, join_keys, "left_anti"
            )
        )
    output_columns = [
        "entity",
        "source_id",
        "field_key",
        "column_type",
        "text_value",
        "json_value",
    ]
    return union_all(df.select(output_columns) for df in value_dfs).fillna(
        {"column_type": "overflow"}
    )
