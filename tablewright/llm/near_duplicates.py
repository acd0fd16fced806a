"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures and exact verification.

1. Exact duplicates are collapsed into one node. Nodes with a matching signature band share a bucket.
2. The node with the lowest ID is the bucket's leader; the rest are followers. All followers of a leader are
   compared with it and with each other in tiles of bounded size. Each tile emits only the edges needed to
   connect its similar nodes.
3. When followers span multiple tiles, cross-tile edges may be missing. A node can have such an edge only if it
   shares most of its shingle weight with other clusters, so texts that share just a passage are pruned. The
   remaining candidates are compared with the rest of their buckets, one tile pair at a time.

Bucket sizes are not capped, and large clusters do not require an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tablewright.llm.batches import MEGABYTE, TextMetrics, compute_text_metrics
from tablewright.llm.documents import prepare_documents, select_unique_documents
from tablewright.llm.shingles import Shingles, label_components, compute_jaccard_matrix
from tablewright.operators.components import connected_components
from tablewright.operators.joins import join_salted
from tablewright.operators.numbering import with_unique_id
from tablewright.runtime import Materializer, stash, workspace

# DartMinHash generates over a thousand darts per text, so many short texts use as much memory as a few long ones.
_TEXTS_PER_SKETCH = 128
_UNITS_PER_SLOT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity between the shingle counts of two near duplicates.
        bands, band_length: A pair with similarity s shares no bucket with probability (1 - s ** band_length) ** bands.
            With the defaults, this is 3 in a million at the threshold.
        tile_seats: Tile capacity in slots. A text uses one slot per 512 shingles, up to a whole tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_length: int = 5
    tile_seats: int = 512


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to a cluster: its connected component in the near-duplicate graph.

    Texts are lowercased and split on ASCII whitespace. Texts shorter than a shingle match only if all their
    words match, so null, empty and blank texts form one cluster. The row with the lowest `doc_id` represents
    the cluster; null IDs sort last, and ties are broken by lowest `text_hash`. Duplicate rows get the same result.
    Texts are not truncated, other columns are ignored, and empty input produces no rows.

    Returns:
        `doc_id`, `class_id` (the representative's ID), `class_size` (row count), `is_representative`, `text_hash`.
    """
    prepared_df = prepare_documents(documents).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    with workspace(documents.sparkSession) as materialize:
        sketches_df = materialize(_compute_sketches(prepared_df, config))
        nodes_df = materialize(_build_text_nodes(sketches_df))
        followers_df = materialize(_get_bucket_followers(nodes_df, materialize))
        units_df = materialize(
            _compute_shingle_units(prepared_df, nodes_df, followers_df, config)
        )

        pairs_df = materialize(
            followers_df.select("leader", "node", "seats").distinct()
        )
        leaders_df = materialize(
            pairs_df.groupBy("leader").agg(
                count("*").alias("n"), _count_tiles(F.sum("seats"), config)
            )
        )
        components_df = connected_components(
            _links(_assign_tiles_by_leader(pairs_df, leaders_df), units_df, config),
            max_collected=0,
        )
        multi_tile_leaders_df = leaders_df.where(col("tiles") > 1)
        if not multi_tile_leaders_df.isEmpty():
            candidates_df = _with_component(
                join_salted(
                    followers_df,
                    multi_tile_leaders_df,
                    ["leader"],
                    weight="n",
                    how="left_semi",
                ),
                components_df,
            )
            assignments_df = _assign_cross_cluster_tiles(
                materialize(
                    _prune_candidates(
                        materialize(candidates_df), units_df, config, materialize
                    )
                ),
                config,
                materialize,
            )
            components_df = connected_components(
                _links(assignments_df, units_df, config).union(components_df),
                max_collected=0,
            )
        return stash(
            _join_clusters_to_documents(
                sketches_df,
                materialize(_with_component(nodes_df.drop("buckets"), components_df)),
                materialize,
            )
        )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`, preserving all columns."""
    return select_unique_documents(
        documents, cluster_near_duplicates(documents, config).where("is_representative")
    )


def _compute_sketches(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_batches = [
            Shingles.of(
                batch["text"][start : start + _TEXTS_PER_SKETCH], config.shingle_words
            )
            for start in range(0, batch.num_rows, _TEXTS_PER_SKETCH)
        ]
        sizes = np.concatenate([shingles.sizes() for shingles in shingle_batches])
        slots = np.minimum(-(-sizes // _UNITS_PER_SLOT), config.tile_seats)
        return slots, pa.concat_arrays(
            [
                shingles.band_keys(config.bands, config.band_length)
                for shingles in shingle_batches
            ]
        )

    return compute_text_metrics(
        df,
        "text",
        TextMetrics("seats bigint, buckets array<bigint>", sketch_batch),
        block_bytes=MEGABYTE // 4,
    )


def _rank() -> Column:
    return struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")


def _build_text_nodes(sketches_df: DataFrame) -> DataFrame:
    distinct_texts_df = sketches_df.groupBy("digest").agg(
        F.min(_rank()).alias("first"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("seats", "buckets")),
    )
    return with_unique_id(distinct_texts_df, "node")


def _get_bucket_followers(nodes_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (`bucket`, `node`, `seats`, `leader`) for every bucket member except the leader (lowest node ID)."""
    members_df = nodes_df.select(explode("buckets").alias("bucket"), "node", "seats")
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    collisions_df = join_salted(
        members_df, materialize(buckets_df.where(col("n") > 1)), ["bucket"], weight="n"
    )
    return collisions_df.where(col("node") != col("leader")).drop("n")


def _compute_shingle_units(
    df: DataFrame,
    nodes_df: DataFrame,
    followers_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compute `units` for nodes that share a bucket. Joining on the first row's ID avoids skew from exact duplicates."""
    candidate_ids_df = followers_df.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    first_rows_df = nodes_df.select("node", "first", "digest").join(
        candidate_ids_df, "node"
    )
    texts_df = df.select(_rank().alias("first"), "digest", "text").join(
        first_rows_df, ["first", "digest"]
    )
    metrics = TextMetrics(
        "units array<bigint>",
        lambda batch: [Shingles.of(batch["text"], config.shingle_words).units()],
    )
    return compute_text_metrics(
        texts_df.select("node", "text").dropDuplicates(["node"]), "text", metrics
    )


def _count_tiles(
    slots: Column, config: SimilarityConfig, name: str = "tiles"
) -> Column:
    return ceil(slots / config.tile_seats).alias(name)


def _assign_tiles_by_leader(pairs_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Assign each follower to one of its leader's tiles, and replicate the leader to all of them."""
    tile = pmod(xxhash64("node", "leader"), "tiles")
    follower_tiles_df = join_salted(
        pairs_df, leaders_df, ["leader"], weight="n"
    ).select("leader", tile.alias("tile"), "node")
    leader_tiles_df = leaders_df.select(
        "leader",
        explode(sequence(lit(0), col("tiles") - 1)),
        col("leader").alias("node"),
    )
    return follower_tiles_df.union(leader_tiles_df).select(
        xxhash64("leader", "tile").alias("task"), "node"
    )


def _links(
    assignments_df: DataFrame, units_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the nodes within each `task` and emit edges to the lowest node ID in each local component."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        roots = nodes[
            label_components(
                compute_jaccard_matrix(tile["units"].combine_chunks())
                >= config.threshold
            )
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    # A leader is replicated only once per few hundred followers, so no node is a hot key in this join.
    return (
        assignments_df.join(units_df, "node")
        .groupBy("task")
        .applyInArrow(compute_tile_edges, "a bigint, b bigint")
    )


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    return df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _prune_candidates(
    candidates_df: DataFrame,
    units_df: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Keep candidates whose upper bound on similarity to a node in another cluster reaches the threshold.

    The overlap with a match is limited to the units that also occur in other clusters. A match must contain at
    least the threshold fraction of those units, so its size is at least that quantile of the per-unit minimum
    document sizes.
    """
    node_units_df = (
        candidates_df.select("node", "component").distinct().join(units_df, "node")
    )
    node_units_df = node_units_df.select(
        "node", "component", size("units").alias("size"), explode("units").alias("unit")
    )
    unit_stats_df = node_units_df.groupBy("unit").agg(
        count("*").alias("n"),
        F.min("size").alias("least"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    cross_cluster_units_df = join_salted(
        node_units_df, materialize(unit_stats_df.where("mixed")), ["unit"], weight="n"
    )
    min_match_size = expr(
        f"percentile_disc({0.99 * config.threshold}) WITHIN GROUP (ORDER BY least)"
    )
    upper_bound = count("*") / (
        F.max("size") + greatest(min_match_size - count("*"), lit(0))
    )
    bounds_df = cross_cluster_units_df.groupBy("node").agg(upper_bound.alias("best"))
    return candidates_df.join(
        bounds_df.where(col("best") >= config.threshold), "node", "left_semi"
    )


def _assign_cross_cluster_tiles(
    candidates_df: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Assign nodes to tasks that cover every pair in a bucket, except pairs within its largest cluster (`core`)."""
    cluster_sizes_df = candidates_df.groupBy("bucket", "component").agg(
        F.sum("seats").alias("seats"), count("*").alias("n")
    )
    layout_df = cluster_sizes_df.groupBy("bucket").agg(
        F.sum("n").alias("n"),
        max_by("component", "seats").alias("core"),
        _count_tiles(F.max("seats"), config, "core_tiles"),
        _count_tiles(F.sum("seats") - F.max("seats"), config, "other_tiles"),
    )
    members_df = join_salted(
        candidates_df,
        materialize(layout_df.where(col("other_tiles") > 0)),
        ["bucket"],
        weight="n",
    )
    in_core = col("component") == col("core")
    other_tiles = col("other_tiles")
    node_hash = xxhash64("node")
    tile = when(in_core, other_tiles + pmod(node_hash, "core_tiles")).otherwise(
        pmod(node_hash, other_tiles)
    )
    paired_tiles = sequence(
        lit(0),
        when(in_core, other_tiles).otherwise(other_tiles + col("core_tiles")) - 1,
    )
    tile_pairs_df = members_df.select(
        "bucket", "node", tile.alias("tile"), explode(paired_tiles).alias("partner")
    )
    task_id = xxhash64("bucket", least("tile", "partner"), greatest("tile", "partner"))
    return tile_pairs_df.where(col("tile") != col("partner")).select(
        task_id.alias("task"), "node"
    )


def _join_clusters_to_documents(
    sketches_df: DataFrame, nodes_df: DataFrame, materialize: Materializer
) -> DataFrame:
    clusters_df = nodes_df.groupBy("component").agg(
        F.min("first").alias("representative"),
        F.sum("copies").alias("class_size"),
        count("*").alias("n"),
    )
    clustered_nodes_df = join_salted(
        nodes_df, materialize(clusters_df), ["component"], weight="n"
    )
    cluster_lookup_df = materialize(
        clustered_nodes_df.select("digest", "copies", "representative", "class_size")
    )
    return join_salted(
        sketches_df.select("doc_id", "text_hash", "digest"),
        cluster_lookup_df,
        ["digest"],
        weight="copies",
    ).select(
        "doc_id",
        col("representative.doc_id").alias("class_id"),
        "class_size",
        (_rank() == col("representative")).alias("is_representative"),
        "text_hash",
    )
