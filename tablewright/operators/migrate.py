"""Schema migration helpers: backfills, conflict-free inserts and unpivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, min_by, posexplode, struct, when

from tablewright.functions.columns import (
    all_of,
    column_named,
    null,
    string_array,
    values_as_text,
)
from tablewright.functions.numbers import to_integer
from tablewright.functions.tokens import json_string
from tablewright.plans.design import (
    JSON,
    LINEAGE,
    ColumnDesign,
    TableDesign,
    get_column_types,
)
from tablewright.runtime import union_all

IdRange = tuple[int, int]


def cast_stored_column(column: ColumnDesign, stored_type: str | None) -> Column:
    """Cast the stored column of the same name to the type of `column`, or return NULL if it does not exist."""
    if stored_type is None:
        return null(column.sql_type)
    stored_value = column_named(column.name)
    if stored_type == column.type:
        return stored_value
    text = stored_value.cast("string")
    if column.is_integer:
        return to_integer(text, column.sql_type)
    return json_string(text) if column.type == JSON else text


def backfill(live_df: DataFrame, design: TableDesign) -> DataFrame:
    """Convert all live rows to the design's schema. New columns and values that fail to cast become NULL."""
    stored_types = get_column_types(live_df.schema)
    cast_columns = [
        cast_stored_column(column, stored_types.get(column.name))
        for column in design.columns
    ]
    return live_df.select(
        col("source_id").cast("bigint"), "source_object", *cast_columns
    ).toDF(*design.schema.names)


def find_cast_failures(
    live_df: DataFrame, entity: str, column: ColumnDesign
) -> DataFrame:
    """Return the live values that become NULL when cast to the column's narrower type."""
    stored_value = column_named(column.name)
    cast_value = cast_stored_column(
        column, get_column_types(live_df.schema)[column.name]
    )
    return live_df.where(stored_value.isNotNull() & cast_value.isNull()).select(
        lit(entity).alias("entity"),
        *LINEAGE,
        lit(column.name).alias("column_name"),
        stored_value.cast("string").alias("text_value"),
    )


def get_loaded_ids(table: DataFrame, id_range: IdRange | None = None) -> DataFrame:
    """Return the distinct source ids in a table.

    Ids increase in arrival order, so filtering on a batch's id range lets Parquet skip most of a large table.
    """
    source_id = col("source_id")
    return (
        table.where(source_id.between(*id_range) if id_range else source_id.isNotNull())
        .select(source_id)
        .distinct()
    )


def exclude_loaded_rows(
    incoming: DataFrame, table: DataFrame, id_range: IdRange | None = None
) -> DataFrame:
    """Return the incoming rows whose source id is not already in the table."""
    return incoming.join(get_loaded_ids(table, id_range), "source_id", "left_anti")


def build_next_version(
    backfill_sources: Sequence[DataFrame],
    incoming: DataFrame,
    design: TableDesign,
    id_range: IdRange | None = None,
) -> DataFrame:
    """Build the post-release table from the backfilled rows plus any incoming rows not already loaded."""
    if not backfill_sources:
        return incoming
    backfilled_df = union_all(backfill(table, design) for table in backfill_sources)
    return backfilled_df.unionByName(
        exclude_loaded_rows(incoming, backfilled_df, id_range)
    )


def without_conflicts(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate incoming rows on `keys` and drop those whose key is already in `existing`.

    Keeps the row with the lowest source id per key. Partial aggregation reduces a hot key to
    one row per task before the shuffle. A key containing a NULL never conflicts.
    """
    key_columns = [column_named(key) for key in keys]
    has_key = all_of(column.isNotNull() for column in key_columns)
    key = when(has_key, struct(*key_columns)).alias("key")
    deduplicated_df = (
        incoming.select(
            struct("*").alias("candidate"),
            key,
            when(~has_key, col("source_id")).alias("keyless"),
        )
        .groupBy("key", "keyless")
        .agg(min_by("candidate", "candidate.source_id").alias("winner"))
    )
    return deduplicated_df.join(
        existing.select(key).distinct(), "key", "left_anti"
    ).select("winner.*")


def unpivot_columns(
    table: DataFrame, value_columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot `value_columns` into one row per non-null value, with `id_columns`, `column_name` and `text_value`."""
    return (
        table.select(
            *id_columns,
            posexplode(values_as_text(table, value_columns)).alias(
                "position", "text_value"
            ),
        )
        .where(col("text_value").isNotNull())
        .select(
            *id_columns,
            get(string_array(value_columns), "position").alias("column_name"),
            "text_value",
        )
    )


def unpivot_table(table: DataFrame, entity: str, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-null cell so tables of any schema can be unioned. `id_columns` pass through."""
    column_types = {
        name: data_type
        for name, data_type in get_column_types(table.schema).items()
        if name not in id_columns
    }
    is_json = col("column_name").isin(
        [name for name, data_type in column_types.items() if data_type == JSON]
    )
    return unpivot_columns(table, list(column_types), *LINEAGE, *id_columns).select(
        lit(entity).alias("entity"),
        *LINEAGE,
        *id_columns,
        "column_name",
        when(~is_json, col("text_value")).alias("text_value"),
        when(is_json, col("text_value")).alias("json_value"),
    )
