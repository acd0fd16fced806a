"""Payload aggregation by file name stem and shape.

This aggregation is the only pass that discovery makes over the payloads. Entities, aliases and
column types are all derived from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    map_entries,
    sort_array,
    struct,
    transform,
)

from tablewright.functions.names import name_stem
from tablewright.operators.fields import is_record
from tablewright.operators.joins import join_lookup
from tablewright.runtime import materialize


def with_stem(rows: DataFrame) -> DataFrame:
    """Add the `stem` of each row's object name."""
    return rows.withColumn("stem", name_stem(col("object_name")))


def count_stem_shapes(payloads: DataFrame) -> DataFrame:
    """Count payloads per (`stem`, `keys`) as `n`."""
    return materialize(payloads.groupBy("stem", "keys").agg(count("*").alias("n")))


def count_typed_shapes(
    payloads: DataFrame, **features: Callable[[Column], Column]
) -> DataFrame:
    """Count payloads with `members` like `count_stem_shapes`, also grouping by features of their values.

    The result has a `fields` array with each `field_key` and the `features` computed from its
    token. Features should have low cardinality, or the summary grows as large as its input.
    """

    def to_field_struct(member: Column) -> Column:
        feature_cols = (
            feature(member["value"]).alias(name) for name, feature in features.items()
        )
        return struct(member["key"].alias("field_key"), *feature_cols)

    typed = payloads.select(
        "stem",
        sort_array(transform(map_entries("members"), to_field_struct)).alias("fields"),
    )
    shape_counts = materialize(
        typed.groupBy("stem", "fields").agg(count("*").alias("n"))
    )
    return shape_counts.withColumn("keys", col("fields.field_key"))


def profile_stems(shapes: DataFrame, min_rows: int = 1) -> DataFrame:
    """Count the records containing each key per stem, for stems with at least `min_rows` records."""
    records = shapes.where(is_record(col("keys")))
    stem_counts = (
        records.groupBy("stem")
        .agg(F.sum("n").alias("stem_rows"))
        .where(col("stem_rows") >= min_rows)
    )
    key_counts = (
        records.select("stem", "n", explode("keys").alias("field_key"))
        .groupBy("stem", "field_key")
        .agg(F.sum("n").alias("key_rows"))
    )
    joined = join_lookup(key_counts, stem_counts, ["stem"], weight="stem_rows")
    return joined.withColumn("share", col("key_rows") / col("stem_rows"))


def label_by_stem(
    payloads: DataFrame, stems: DataFrame, label_col: str, how: str = "inner"
) -> DataFrame:
    """Filter payloads or shapes to records and add `label_col` by joining to `stems` on `stem`."""
    records = payloads.where(is_record(col("keys")))
    return join_lookup(records, stems, ["stem"], weight="stem_rows", how=how).select(
        *records.columns, label_col
    )
