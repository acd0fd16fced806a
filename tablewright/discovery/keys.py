"""Profile payload keys and their types, detect schema drift and assign column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    struct,
    when,
)

from tablewright.functions import tokens
from tablewright.functions.names import column_base
from tablewright.functions.times import utc_day
from tablewright.operators.fields import with_members
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.operators.numbering import with_group_row_number
from tablewright.plans.design import LINEAGE
from tablewright.runtime import materialize

# SQL keywords that appear as payload keys and require quoting in most databases.
RESERVED_WORDS = ("user", "order", "table", "group", "select", "where", "from")


def profile_keys(df: DataFrame) -> DataFrame:
    """Return each key's frequency, its counts by JSON type and the range of its integer values."""
    token = col("token")
    json_type = col("json_type")
    fields = _explode_typed_fields(df).withColumn(
        "number", when(json_type == "integer", token.try_cast("bigint"))
    )
    metrics = {
        **{
            f"{type_name}_count": count_if(json_type == type_name)
            for type_name in tokens.JSON_TYPES
        },
        "empty_count": count_if(token == tokens.EMPTY_STRING),
        "min_integer": F.min("number"),
        "max_integer": F.max("number"),
    }
    profile = materialize(
        fields.groupBy("field_key").agg(
            count_if("is_first").alias("payloads"),
            count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    frequency = col("row_count") / profile.select(F.sum("payloads")).scalar()
    return profile.where(col("field_key").isNotNull()).select(
        "field_key", "row_count", frequency.alias("share"), *metrics
    )


def profile_daily_drift(df: DataFrame) -> DataFrame:
    """Return each key's frequency and dominant type per UTC day, flagging new keys and type changes."""
    dated_df = df.where(col("received_at").isNotNull()).withColumn(
        "arrival_day", utc_day(col("received_at"))
    )
    daily_stats = materialize(
        _explode_typed_fields(dated_df, "arrival_day")
        .groupBy("arrival_day", "field_key", "json_type")
        .agg(count_if("is_first").alias("payloads"), count("*").alias("n"))
        .groupBy("arrival_day", "field_key")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.sum("n").alias("row_count"),
            min_by("json_type", struct(-col("n"), "json_type")).alias("main_type"),
        )
    )
    daily_totals = daily_stats.groupBy("arrival_day").agg(
        F.sum("payloads").alias("day_rows")
    )
    previous_type = lag("main_type").over(
        Window.partitionBy("field_key").orderBy("arrival_day")
    )
    return join_lookup(
        daily_stats.where(col("field_key").isNotNull()),
        daily_totals,
        ["arrival_day"],
        weight="day_rows",
    ).select(
        "arrival_day",
        "field_key",
        "row_count",
        (col("row_count") / col("day_rows")).alias("share"),
        previous_type.isNull().alias("is_new"),
        "main_type",
        (col("main_type") != coalesce(previous_type, "main_type")).alias(
            "type_changed"
        ),
    )


def distinct_keys(shapes: DataFrame) -> DataFrame:
    """Return the distinct keys in the `keys` array column as `field_key`."""
    return shapes.select(explode("keys").alias("field_key")).distinct()


def assign_column_names(
    keys: DataFrame, existing_names: DataFrame | None = None
) -> DataFrame:
    """Assign a safe, unique `column_name` to each distinct `field_key` not already in `existing_names`.

    Keys that collide after normalisation get the suffixes `__2`, `__3` and so on. A key that already equals
    its normalised name gets priority, unless that name was assigned earlier. Lineage column names are reserved.
    """
    key, base = col("field_key"), col("base")
    new_keys = (
        keys
        if existing_names is None
        else keys.join(existing_names, "field_key", "left_anti")
    )
    normalised_keys = new_keys.select(key, column_base(key).alias("base")).withColumn(
        "is_respelled", key != base
    )
    ranked_keys = with_group_row_number(
        normalised_keys, ["base"], ["is_respelled", "field_key"], "place"
    )
    offset = base.isin(*LINEAGE)
    if existing_names is not None:
        suffix = regexp_extract("column_name", r"__(\d+)\z", 1).try_cast("bigint")
        max_suffixes = existing_names.groupBy(column_base(key).alias("base")).agg(
            greatest(F.max(suffix), lit(1)).alias("taken")
        )
        ranked_keys = ranked_keys.join(broadcast_if_small(max_suffixes), "base", "left")
        offset = coalesce("taken", offset.cast("int"))
    rank = col("place") + offset.cast("bigint")
    name = when(rank == 1, base).otherwise(concat_ws("__", base, rank))
    return ranked_keys.select(
        key, name.alias("column_name"), name.isin(*RESERVED_WORDS).alias("needs_quotes")
    )


def _explode_typed_fields(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode payloads into one row per field with its JSON type. An empty object yields one row with a NULL key.

    `is_first` is true for exactly one row per payload, so payloads can be counted without a second scan.
    """
    return (
        with_members(df)
        .select(
            *passthrough_cols,
            posexplode_outer("members").alias("position", "field_key", "token"),
        )
        .withColumns(
            {
                "is_first": coalesce("position", lit(0)) == 0,
                "json_type": tokens.json_type(col("token")),
            }
        )
    )
