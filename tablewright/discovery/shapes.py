"""Analysis of payload shapes (key sets). Rows are aggregated by shape before any pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tablewright.operators.fields import records_with_keys, with_keys
from tablewright.operators.joins import join_lookup
from tablewright.operators.link_rules import Jaccard
from tablewright.operators.set_groups import group_sets
from tablewright.runtime import materialize, on_all_cores, stashed

_KEYS_PER_CHUNK = 64


def describe_shapes(rows: DataFrame) -> DataFrame:
    """Return each distinct shape with its row count, an example ID and first and last seen timestamps."""
    return (
        with_keys(rows)
        .groupBy(col("keys").alias("shape_keys"))
        .agg(
            F.min("id").alias("example_id"),
            count("*").alias("row_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("key_count", size("shape_keys"))
        .select(
            "example_id",
            "shape_keys",
            "key_count",
            "row_count",
            "first_seen",
            "last_seen",
        )
    )


def count_shapes(payloads: DataFrame) -> DataFrame:
    """Count payloads per shape (`keys`) as `n`, using the lowest payload ID as the `shape_id`."""
    return materialize(
        payloads.groupBy("keys").agg(
            count("*").alias("n"), F.min("id").alias("shape_id")
        )
    )


def count_keys(shapes: DataFrame) -> DataFrame:
    """Sum shape counts into `key_rows`, the number of payloads containing each `key`."""
    exploded_keys = shapes.select(explode("keys").alias("key"), "n")
    return exploded_keys.groupBy("key").agg(F.sum("n").alias("key_rows"))


def count_key_cooccurrences(rows: DataFrame) -> DataFrame:
    """Count how often each pair of keys occurs in the same payload and compute its Jaccard similarity.

    The output requires every pair. Pairs are generated once per shape, not per row, and the keys of
    a very wide shape are first split into chunks and distributed across tasks.
    """
    shapes = count_shapes(with_keys(rows))
    chunk_starts = sequence(lit(1), size("keys"), lit(_KEYS_PER_CHUNK))
    remaining_keys = F.slice("keys", col("start") + col("step") + 1, size("keys"))
    pairs = (
        shapes.where(size("keys") > 1)
        .withColumn("start", explode(chunk_starts))
        .transform(on_all_cores, "shape_id", "start")
        .select(
            "keys",
            "n",
            "start",
            posexplode(F.slice("keys", "start", _KEYS_PER_CHUNK)).alias(
                "step", "key_a"
            ),
        )
        .select("key_a", explode(remaining_keys).alias("key_b"), "n")
        .groupBy("key_a", "key_b")
        .agg(F.sum("n").alias("both_rows"))
    )
    key_counts = materialize(count_keys(shapes))
    for side in "ab":
        key_col, count_col = f"key_{side}", f"{side}_rows"
        pairs = join_lookup(
            pairs, key_counts.toDF(key_col, count_col), [key_col], weight=count_col
        )
    jaccard = col("both_rows") / (col("a_rows") + col("b_rows") - col("both_rows"))
    return pairs.select(
        "key_a", "key_b", "both_rows", "a_rows", "b_rows", jaccard.alias("jaccard")
    )


def cluster_by_shape(
    rows: DataFrame, min_key_rows: int = 10, min_jaccard_pct: int = 70
) -> DataFrame:
    """Cluster records into connected components of similar key sets, each identified by its lowest record ID.

    Keys in fewer than `min_key_rows` records are ignored. Two records are linked if the Jaccard
    similarity of their key sets is at least `min_jaccard_pct` percent.
    """
    with stashed(records_with_keys(rows).select("id", "keys")) as records:
        pruned = materialize(_drop_rare_keys(count_shapes(records), min_key_rows))
        key_sets = pruned.groupBy("keys").agg(
            F.min("shape_id").alias("first_id"), F.sum("n").alias("set_rows")
        )
        aggs = F.min("first_id").alias("cluster_id"), F.sum("set_rows").alias(
            "cluster_rows"
        )
        clustered = join_lookup(
            pruned,
            group_sets(key_sets, Jaccard(min_jaccard_pct), *aggs),
            ["keys"],
            weight="set_rows",
        )
        by_shape = clustered.select(
            col("all_keys").alias("keys"), "n", "cluster_id", "cluster_rows"
        )
        labelled = join_lookup(
            records, by_shape, ["keys"], weight="n", how="left"
        ).fillna({"cluster_rows": 1})
        return materialize(
            labelled.select(
                "id", coalesce("cluster_id", "id").alias("cluster_id"), "cluster_rows"
            )
        )


def _drop_rare_keys(shapes: DataFrame, min_key_rows: int) -> DataFrame:
    """Remove rare keys from `keys`, keeping the original shape as `all_keys`. Shapes left empty are dropped."""
    exploded_keys = shapes.select("shape_id", "n", explode("keys").alias("key"))
    common_key = when(col("key_rows") >= min_key_rows, col("key"))
    return (
        join_lookup(exploded_keys, count_keys(shapes), ["key"], weight="key_rows")
        .groupBy("shape_id", "n")
        .agg(
            sort_array(collect_list("key")).alias("all_keys"),
            sort_array(collect_list(common_key)).alias("keys"),
        )
        .where(size("keys") > 0)
    )
