"""Discover entity types by clustering payload keys, without labels or file names.

Uses k-modes with Jaccard similarity, where a centroid is the set of a cluster's frequent keys. It runs
on distinct shapes (key sets) weighted by row count and uses only counts and hashes, so the result does
not depend on partitioning or floating-point summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from tablewright.discovery.shapes import count_shapes
from tablewright.functions.columns import let, null, evaluate_once
from tablewright.operators.fields import records_with_keys
from tablewright.operators.joins import join_lookup
from tablewright.plans.design import MAX_DESIGN_COLUMNS
from tablewright.runtime import collect_bounded, materialize, create_local_df, stashed
from tablewright.sources.layout import CLUSTER_PROFILES, RECORD_CLUSTERS
from tablewright.sources.warehouse import Warehouse

Centroid = tuple[str, ...]

MAX_CLUSTERS = 16

_SEED_SHAPES = 400
_CENTROID_KEY_PERCENT = 40
_SAMPLING_RANGE = 2**48
_LOOKUP_SHAPES = 10_000
_LOOKUP_SHAPE_BYTES = 1_000


@dataclass(frozen=True)
class Clustering:
    """The centroid and size of each cluster. The last cluster is a catch-all for unmatched records."""

    centres: list[Centroid]
    sizes: list[int]

    def assign(self, shapes_df: DataFrame) -> DataFrame:
        """Add the `cluster_no` of the centroid most similar to each row's `keys`."""
        return _assign_clusters(shapes_df, self.centres[:-1])

    def assign_records(self, records_df: DataFrame) -> DataFrame:
        """Like `assign`, but optimised for stored records that often share `keys`. The records are not shuffled.

        The most frequent shapes are assigned once and broadcast as a lookup table; the rest are assigned row by row.
        """
        shapes_df = (
            records_df.where(
                octet_length(array_join("keys", ",")) <= _LOOKUP_SHAPE_BYTES
            )
            .groupBy("keys")
            .count()
        )
        lookup_df = self.assign(
            shapes_df.orderBy(desc("count")).limit(_LOOKUP_SHAPES).select("keys")
        )
        joined_df = records_df.join(broadcast(materialize(lookup_df)), "keys", "left")
        return joined_df.withColumn(
            "cluster_no", coalesce("cluster_no", _nearest_centroid(self.centres[:-1]))
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty cluster, with its size and typical keys."""
        clusters = enumerate(zip(self.sizes, self.centres))
        rows = [
            (cluster_no, size, list(keys))
            for cluster_no, (size, keys) in clusters
            if size
        ]
        return create_local_df(
            spark, rows, "cluster_no int, row_count bigint, typical_keys array<string>"
        )


def cluster_records(
    warehouse: Warehouse, buffer_df: DataFrame, max_clusters: int = MAX_CLUSTERS
) -> DataFrame:
    """Cluster the records, write `record_clusters` and `cluster_profiles`, and return each record's `cluster_no`."""
    txn = warehouse.begin()
    with stashed(records_with_keys(buffer_df).select("id", "keys")) as records_df:
        shapes_df = count_shapes(records_df)
        clustering = fit_clusters(shapes_df, max_clusters)
        clustered_df = join_lookup(
            records_df, clustering.assign(shapes_df), ["keys"], weight="n"
        )
        txn.replace(RECORD_CLUSTERS, clustered_df.select("id", "cluster_no"))
    txn.replace(CLUSTER_PROFILES, clustering.describe(warehouse.spark).coalesce(1))
    return txn.commit("cluster_records", sizes=clustering.sizes).read(RECORD_CLUSTERS)


def fit_clusters(shapes_df: DataFrame, max_clusters: int = MAX_CLUSTERS) -> Clustering:
    """Fit clusters to materialized, distinct shapes with `keys` and a row count `n`.

    Records that share no key with any centroid seed new clusters, replacing the smallest cluster if the
    limit is reached. This repeats until the number of unmatched records stops decreasing.
    """
    max_centroids = max_clusters - 1
    best = _iterate_until_converged(
        shapes_df, _init_centroids(shapes_df, max_centroids)
    )
    while unmatched_count := best.sizes[-1]:
        centroids = best.centres[:-1]
        sizes = best.sizes[:-1]
        if len(centroids) == max_centroids:
            if min(sizes, default=unmatched_count) >= unmatched_count:
                break
            del centroids[sizes.index(min(sizes))]
        unmatched_df = best.assign(shapes_df).where(col("cluster_no") == len(sizes))
        candidate = _iterate_until_converged(
            shapes_df,
            centroids + _init_centroids(unmatched_df, max_centroids - len(centroids)),
        )
        if candidate.sizes[-1] >= unmatched_count:
            break
        best = candidate
    return best


def _iterate_until_converged(
    shapes_df: DataFrame, centroids: list[Centroid]
) -> Clustering:
    """Update the centroids until they converge or repeat an earlier state."""
    history = [centroids]
    while True:
        new_centroids, sizes = _update_centroids(shapes_df, history[-1])
        if new_centroids in history:
            return Clustering([*history[-1], ()], sizes)
        history.append(new_centroids)


def _assign_clusters(shapes_df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    return shapes_df.withColumn(
        "cluster_no", evaluate_once(_nearest_centroid(centroids))
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def jaccard_similarity(intersection_size: Column, centroid_size: Column) -> Column:
        return intersection_size / (F.size("keys") + centroid_size - intersection_size)

    def count_shared_keys(centroid: Centroid) -> Column:
        return F.size(F.filter("keys", lambda key: key.isin(*centroid)))

    def select_cluster(scores: Column) -> Column:
        max_score = array_max(scores)
        return when(
            max_score > 0, array_position(scores, max_score).cast("int") - 1
        ).otherwise(len(centroids))

    centroid_sizes = lit([len(centroid) for centroid in centroids])
    scores = zip_with(
        array(*map(count_shared_keys, centroids)), centroid_sizes, jaccard_similarity
    )
    return let(scores, select_cluster)


def _init_centroids(shapes_df: DataFrame, max_centroids: int) -> list[Centroid]:
    """Greedily select initial centroids from a sample of shapes to maximise row-weighted similarity.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). Sampled shapes are weighted to represent similar
    unsampled ones, so an entity keeps its full weight even if each of its records has a different key set.
    """
    priority = (
        col("n").cast("double")
        * _SAMPLING_RANGE
        / (pmod(xxhash64("keys"), lit(_SAMPLING_RANGE)) + 1)
    ).alias("priority")
    sample = (
        shapes_df.select("keys", "n", priority)
        .orderBy(desc("priority"), "keys")
        .take(_SEED_SHAPES + 1)
    )
    threshold = sample.pop().priority if len(sample) > _SEED_SHAPES else 0
    key_sets = [frozenset(shape["keys"]) for shape in sample]
    weights = np.array(
        [max(shape.n, round(threshold)) for shape in sample], dtype=np.int64
    )
    similarity_matrix = np.array(
        [[1000 * len(a & b) // len(a | b) for b in key_sets] for a in key_sets],
        np.int64,
    )

    centroids = []
    best_similarity = np.zeros_like(weights)
    while key_sets and len(centroids) < max_centroids:
        gains = np.maximum(similarity_matrix - best_similarity, 0) @ weights
        if not gains.any():
            break
        centroids.append(tuple(sorted(key_sets[gains.argmax()])))
        best_similarity = np.maximum(best_similarity, similarity_matrix[gains.argmax()])
    return centroids


def _update_centroids(
    shapes_df: DataFrame, centroids: list[Centroid]
) -> tuple[list[Centroid], list[int]]:
    """Assign each shape to its nearest centroid and return the updated centroids and all cluster sizes."""
    # Append a NULL sentinel key to every row so that its count gives the cluster size.
    key_counts_df = materialize(
        _assign_clusters(shapes_df, centroids)
        .select(
            "cluster_no",
            "n",
            explode(array_append("keys", null("string"))).alias("key"),
        )
        .groupBy("cluster_no", "key")
        .agg(F.sum("n").alias("n"))
    )
    cluster_sizes_df = key_counts_df.where(col("key").isNull()).select(
        "cluster_no", col("n").alias("total")
    )
    is_frequent = col("n") * 100 >= col("total") * _CENTROID_KEY_PERCENT
    frequent_df = key_counts_df.join(broadcast(cluster_sizes_df), "cluster_no").where(
        is_frequent
    )

    sizes = [0] * (len(centroids) + 1)
    frequent_keys: list[list[str]] = [[] for _ in sizes]
    for row in collect_bounded(
        frequent_df, MAX_DESIGN_COLUMNS, "keys in the cluster centres"
    ):
        sizes[row.cluster_no] = row.total
        if row.key is not None:
            frequent_keys[row.cluster_no].append(row.key)
    return [
        tuple(sorted(keys)) or centroid
        for keys, centroid in zip(frequent_keys, centroids)
    ], sizes
