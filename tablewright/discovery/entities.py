"""Cluster mixed records into entity types and match them to the live tables.

Keys alone cannot identify an entity: two kinds of feedback may have no keys in common. Records are
therefore grouped by file name stem first, and stems with similar keys are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablewright.discovery.stems import (
    count_stem_shapes,
    label_by_stem,
    profile_stems,
    with_stem,
)
from tablewright.operators.fields import is_record, records_with_keys
from tablewright.operators.joins import join_lookup, materialize_lookup
from tablewright.operators.link_rules import Containment
from tablewright.operators.set_groups import group_sets
from tablewright.plans.design import get_column_types
from tablewright.runtime import materialize, stashed

NEW_TABLE_PREFIX = "new_"

MIN_STEM_ROWS = 10
SMALL_STEM_PERCENT = 10
CORE_KEY_PERCENT = 25
SHARED_KEY_PERCENT = 50


def discover_entities(shapes: DataFrame, *, small_stems: bool = False) -> DataFrame:
    """Merge stems whose core keys overlap, and name each group after its largest stem.

    Takes payload counts by stem and shape. Returns a materialized DataFrame with the `entity`, `stem_rows`
    and `core_keys` of each `stem` that has at least ten records or, with `small_stems`, 10% of all records.
    """
    min_rows = MIN_STEM_ROWS
    if small_stems:
        (record_count,) = (
            shapes.where(is_record(col("keys"))).select(F.sum("n")).first()
        )
        min_rows = min(
            min_rows, math.ceil((record_count or 0) * SMALL_STEM_PERCENT / 100)
        )
    # A stem's core key count is bounded by four times its mean number of keys per record.
    is_core = col("key_rows") * 100 >= col("stem_rows") * CORE_KEY_PERCENT
    stem_core_keys = materialize(
        profile_stems(shapes, min_rows)
        .groupBy("stem", "stem_rows")
        .agg(sort_array(collect_list(when(is_core, col("field_key")))).alias("keys"))
    )
    distinct_key_sets = stem_core_keys.groupBy("keys").agg(
        F.min(struct(-col("stem_rows"), "stem")).alias("largest"),
        count("*").alias("stems"),
    )
    clusters = group_sets(
        distinct_key_sets,
        Containment(SHARED_KEY_PERCENT),
        F.min("largest")["stem"].alias("entity"),
    )
    # Empty core key sets compare equal but have no overlap, so each such stem is a separate entity.
    entity = when(size("keys") == 0, col("stem")).otherwise(col("entity"))
    stems = join_lookup(stem_core_keys, clusters, ["keys"], weight="stems")
    stem_entities = stems.select(
        "stem", entity.alias("entity"), "stem_rows", col("keys").alias("core_keys")
    )
    return materialize_lookup(stem_entities)


def label_records(df: DataFrame) -> DataFrame:
    """Label each record with its `stem` and discovered `entity`. The entity is NULL for rare stems."""
    with stashed(
        with_stem(records_with_keys(df)).select("id", "stem", "keys")
    ) as records:
        stems = discover_entities(count_stem_shapes(records))
        return materialize(
            label_by_stem(records, stems, "entity", how="left").select(
                "id", "stem", "entity"
            )
        )


def match_live_tables(
    stems: DataFrame, live_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Match each entity to the live table that shares the most core keys, or assign it a new table name."""
    match_scores = array(
        *(_score_table_match(table, schema) for table, schema in live_schemas.items())
    )
    # Count each stem once: on its first key, or on the NULL placeholder row if it has no core keys.
    is_first = zeroifnull("position") == 0
    entities = (
        stems.select(
            "entity",
            "stem_rows",
            posexplode_outer("core_keys").alias("position", "key"),
        )
        .groupBy("entity", "key")
        .agg(
            count_if(is_first).alias("stems"),
            F.sum(when(is_first, col("stem_rows"))).alias("records"),
        )
        .groupBy("entity")
        .agg(
            array_min(
                match_scores.cast("array<struct<rank: int, name: string>>")
            ).alias("fit"),
            F.sum("stems").alias("stem_count"),
            F.sum("records").alias("record_count"),
        )
    )
    return entities.select(
        "entity",
        coalesce("fit.name", concat(lit(NEW_TABLE_PREFIX), "entity")).alias(
            "table_name"
        ),
        col("fit").isNotNull().alias("is_live"),
        coalesce(-col("fit.rank"), lit(0)).alias("shared_keys"),
        "stem_count",
        "record_count",
    )


def _score_table_match(table: str, schema: StructType) -> Column:
    """Aggregate an entity's keys into a match score for `table` (lowest is best), or NULL if too few overlap."""
    column_names = list(get_column_types(schema))
    overlap_count = count_if(col("key").isin(column_names))
    min_set_size = least(count("key"), lit(len(column_names)))
    return when(
        (overlap_count > 0)
        & (overlap_count * 100 >= min_set_size * SHARED_KEY_PERCENT),
        struct(-overlap_count, lit(table)),
    )
