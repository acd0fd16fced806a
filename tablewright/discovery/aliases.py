"""Detect keys that are aliases of the same field, such as `email` and `email_address`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_list,
    explode,
    floor,
    inline,
    min_by,
    sequence,
    struct,
    when,
)

from tablewright.discovery.entities import discover_entities
from tablewright.discovery.stems import count_typed_shapes, label_by_stem, with_stem
from tablewright.discovery.values import value_class
from tablewright.functions.names import name_words
from tablewright.operators.fields import with_members
from tablewright.operators.joins import join_lookup
from tablewright.runtime import materialize

MIN_KEY_PERCENT = 5
MAX_COOCCURRENCE_PERCENT = 2
COVERAGE_PERCENT = 95


def discover_aliases(df: DataFrame) -> DataFrame:
    """Discover the entities in buffer rows and return the `alias_pairs` of each."""
    shapes = count_typed_shapes(with_stem(with_members(df)), value_class=value_class)
    return alias_pairs(label_by_stem(shapes, discover_entities(shapes), "entity"))


def alias_pairs(shapes: DataFrame) -> DataFrame:
    """Find key pairs that share a value class, rarely co-occur and together cover nearly all of an entity's records.

    A pair is flagged for merging if its values are email addresses or its names share a word. `shapes`
    must be typed shapes with a `value_class` per field and an `entity` column.
    """
    candidates = _find_alias_candidates(_get_frequent_keys(shapes))
    exploded_keys = shapes.select("entity", "keys", "n", explode("keys").alias("key_a"))
    pair_counts = (
        join_lookup(exploded_keys, candidates, ["entity", "key_a"], weight="a_rows")
        .select("*", inline("partners"))
        .groupBy("entity", "key_a", "key_b", "value_class", "a_rows", "b_rows", "total")
        .agg(
            F.sum(
                when(array_contains("keys", col("key_b")), col("n")).otherwise(0)
            ).alias("both_rows")
        )
    )
    overlap_count = col("both_rows")
    total = col("total")
    union_count = col("a_rows") + col("b_rows") - overlap_count
    are_aliases = (overlap_count * 100 <= total * MAX_COOCCURRENCE_PERCENT) & (
        union_count * 100 >= total * COVERAGE_PERCENT
    )
    has_common_word = arrays_overlap(name_words(col("key_a")), name_words(col("key_b")))
    return pair_counts.where(are_aliases).select(
        "entity",
        "key_a",
        "key_b",
        "value_class",
        "both_rows",
        (union_count / total).alias("coverage"),
        ((col("value_class") == "email") | has_common_word).alias("should_merge"),
    )


def _get_frequent_keys(shapes: DataFrame) -> DataFrame:
    """Return each entity's frequent keys (at most 20x its mean keys per record) with their dominant value class."""
    entity_counts = shapes.groupBy("entity").agg(F.sum("n").alias("total"))
    class_sort_key = struct(col("value_class").isNull(), -col("n"), "value_class")
    key_stats = (
        shapes.select("entity", "n", inline("fields"))
        .groupBy("entity", "field_key", "value_class")
        .agg(F.sum("n").alias("n"))
        .groupBy("entity", "field_key")
        .agg(
            F.sum("n").alias("key_rows"),
            min_by("value_class", class_sort_key).alias("value_class"),
        )
    )
    return materialize(
        join_lookup(key_stats, entity_counts, ["entity"], weight="total")
        .withColumn("percent", floor(col("key_rows") * 100 / col("total")))
        .where(col("percent") >= MIN_KEY_PERCENT)
    )


def _find_alias_candidates(keys: DataFrame) -> DataFrame:
    """Collect each key's candidate aliases in `partners`.

    The frequencies of two aliases sum to about 100%, so only a few percentage buckets are searched.
    """
    join_keys = ["entity", "value_class", "total"]
    percent_buckets = sequence(
        COVERAGE_PERCENT - 1 - col("percent"),
        100 + MAX_COOCCURRENCE_PERCENT - col("percent"),
    )
    left_df = keys.withColumn("percent", explode(percent_buckets))
    right_df = keys.withColumnsRenamed({"field_key": "key_b", "key_rows": "b_rows"})
    return (
        left_df.withColumnsRenamed({"field_key": "key_a", "key_rows": "a_rows"})
        .join(right_df, [*join_keys, "percent"])
        .where(col("key_a") < col("key_b"))
        .groupBy(*join_keys, "key_a", "a_rows")
        .agg(collect_list(struct("key_b", "b_rows")).alias("partners"))
    )
