"""Find values in loaded records that the target table's columns do not preserve in their original form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    explode,
    map_keys,
    when,
)

from tablewright.functions import tokens
from tablewright.functions.columns import string_array
from tablewright.operators.extract import ASSIGNED_TABLE
from tablewright.operators.fields import is_record, with_members
from tablewright.plans.design import LINEAGE, TEXT, TableDesign
from tablewright.runtime import create_local_df

RARE = "rare"
SHADOWED = "shadowed"
NESTED = "nested"

_KEYS_SCHEMA = "entity string, source_key string, field_key string, column_type string, better array<string>"


def overflow_values(
    buffer_df: DataFrame,
    designs: Sequence[TableDesign],
    rare_fields: Mapping[str, Sequence[tuple[str, ...]]],
) -> DataFrame:
    """Return one row per overflow value, with its lineage, for buffer rows that have an `assigned_table`.

    The `reason` is 'rare' if the field has no column, 'shadowed' if a higher-priority key for the same field
    is also populated, and 'nested' if the value is an array or object serialized into a text column.
    """
    fields = [
        (design.entity, column.keys, column.type)
        for design in designs
        for column in design.columns
    ]
    fields += [
        (entity, keys, None)
        for entity, key_groups in rare_fields.items()
        for keys in key_groups
    ]
    key_mappings = [
        (entity, key, min(keys), data_type, keys[:i])
        for entity, keys, data_type in fields
        for i, key in enumerate(keys)
    ]
    shadowing_keys = string_array(
        {
            key
            for *_, higher_priority_keys in key_mappings
            for key in higher_priority_keys
        }
    )

    token, members = col("token"), col("members")
    reason = (
        when(arrays_overlap("better", "filled_winners"), SHADOWED)
        .when(col("column_type").isNull(), RARE)
        .when((col("column_type") == TEXT) & tokens.is_container(token), NESTED)
    )
    return (
        with_members(buffer_df.dropna(subset=ASSIGNED_TABLE))
        .where(is_record(map_keys(members)))
        .withColumn(
            "filled_winners",
            F.filter(shadowing_keys, lambda key: tokens.is_populated(members[key])),
        )
        .select(ASSIGNED_TABLE, "id", "object_name", "filled_winners", explode(members))
        .toDF("entity", *LINEAGE, "filled_winners", "source_key", "token")
        .join(
            broadcast(
                create_local_df(buffer_df.sparkSession, key_mappings, _KEYS_SCHEMA)
            ),
            ["entity", "source_key"],
            "left",
        )
        .where(tokens.is_populated(token) & reason.isNotNull())
        .select(
            *LINEAGE,
            "entity",
            coalesce("field_key", "source_key").alias("field_key"),
            "source_key",
            reason.alias("reason"),
            *tokens.text_or_json(token),
        )
    )
