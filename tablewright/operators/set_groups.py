"""Exact single-linkage clustering of sets without an all-pairs comparison.

Sets are compared by matrix multiplication in tiles of bounded size, and each tile returns only the edges needed
to span its connected components. When the input exceeds one tile, two techniques reduce the comparisons:

* Blocking. With each set's keys sorted by ascending frequency, two linked sets must share one of their
  first few keys (prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008). Sets are therefore compared only within
  the blocks of those keys, and only on their suffix (`tail`) starting at that key. An *anchor* is a set whose
  suffix is long enough for it to be the smaller set of a linked pair.
* Iterative passes. Clustering needs connectivity, not every edge. A large block is searched in slices that grow
  with each pass, skipping pairs within the slice's largest component so far, the *core*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.components import connected_components
from tablewright.operators.joins import join_lookup
from tablewright.operators.link_rules import LinkRule, find_spanning_links
from tablewright.runtime import (
    materialize,
    observe_metrics,
    on_all_cores,
    create_local_df,
    stashed,
)

_SETS_PER_TILE = 2_048
_SLICE_GROWTH = 16
_SMALL_BLOCK = 64


def group_sets(sets: DataFrame, rule: LinkRule, *aggregations: Column) -> DataFrame:
    """Cluster the rows whose `keys` are directly or transitively linked under `rule`.

    `keys` is an array without duplicates; an empty array links to nothing. `aggregations` are aliased
    aggregate expressions evaluated per cluster. Returns the input rows with their cluster's aggregates.
    """
    observed_df, observation = observe_metrics(
        sets.withColumn("node", monotonically_increasing_id()), sets=count("*")
    )
    nodes = materialize(observed_df)
    find_components = (
        _find_components_in_single_tile
        if observation.get["sets"] <= _SETS_PER_TILE
        else _find_components_by_blocking
    )
    labelled_df = _with_component(nodes, find_components(nodes, rule))
    groups_df = labelled_df.groupBy("component").agg(
        count("*").alias("group_size"), *aggregations
    )
    return join_lookup(labelled_df, groups_df, ["component"], weight="group_size").drop(
        "component", "node", "group_size"
    )


def _find_components_in_single_tile(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    tile_columns = {
        "size": size("keys"),
        "tail": col("keys"),
        "is_anchor": explode(lit([True, False])),
    }
    return connected_components(
        _links(nodes.withColumns({"tile": lit("only"), **tile_columns}), rule)
    )


def _find_components_by_blocking(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    members, block_metrics = observe_metrics(
        _build_prefix_blocks(nodes, rule),
        largest=F.max("block_size"),
        members=count("*"),
    )
    components_df = create_local_df(
        nodes.sparkSession, [], "node bigint, component bigint"
    )
    slice_size = _SETS_PER_TILE
    with stashed(members) as members:
        # Suffix overlap never exceeds full-set overlap, so small blocks can share a tile without false positives.
        small_block_bucket = pmod(
            xxhash64("key"), lit(block_metrics.get["members"] // (4 * _SMALL_BLOCK) + 1)
        )
        while True:
            slice_index = pmod(
                xxhash64("node", "key", lit(slice_size)),
                ceil(col("block_size") / slice_size),
            )
            slice_id = when(
                col("block_size") < _SMALL_BLOCK, small_block_bucket
            ).otherwise(xxhash64("key", slice_index))
            tiled_df = _assign_tiles(
                _with_component(members, components_df).withColumn("slice", slice_id)
            )
            components_df = connected_components(
                _links(tiled_df, rule).union(components_df)
            )
            if slice_size >= (block_metrics.get["largest"] or 0):
                return components_df
            slice_size *= _SLICE_GROWTH


def _with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    return rows.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _build_prefix_blocks(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    """Return one row per set and shared prefix `key`, with the set's `size` and its suffix (`tail`) from that key."""
    node_keys_df = nodes.select("node", explode("keys").alias("key"))
    frequencies_df = node_keys_df.groupBy("key").agg(count("*").alias("frequency"))
    # Encode keys as integer ids to reduce the size of the suffix arrays.
    key_ids_df = frequencies_df.withColumn("number", monotonically_increasing_id())
    sorted_keys_df = (
        join_lookup(node_keys_df, key_ids_df, ["key"], weight="frequency")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("frequency", "number"))).alias("ranked"))
    )
    set_size = size("ranked")
    suffix_length = size("ranked") - col("position")
    members = materialize(
        sorted_keys_df.select(
            "node", "ranked", posexplode("ranked").alias("position", "first")
        )
        .where((col("first.frequency") > 1) & (suffix_length >= rule.fewest(set_size)))
        .select(
            "node",
            col("first.number").alias("key"),
            set_size.alias("size"),
            F.slice("ranked.number", col("position") + 1, suffix_length).alias("tail"),
            (suffix_length >= rule.needed(set_size, set_size)).alias("may_anchor"),
        )
    )
    blocks_df = members.groupBy("key").agg(
        count("*").alias("block_size"), bool_or("may_anchor").alias("has_anchor")
    )
    return join_lookup(
        members,
        blocks_df.where("has_anchor AND block_size > 1"),
        ["key"],
        weight="block_size",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members across tiles to cover every anchor-member pair in a slice, except pairs within its core."""
    largest_component = F.max(struct("n", "anchors", "component")).alias("core")
    slice_stats_df = (
        members.groupBy("slice", "component")
        .agg(count("*").alias("n"), count_if("may_anchor").alias("anchors"))
        .groupBy("slice")
        .agg(
            F.sum("n").alias("n"), F.sum("anchors").alias("anchors"), largest_component
        )
    )
    anchor_flags = explode(
        when(col("may_anchor"), lit([True, False])).otherwise(lit([False]))
    )
    replicated_df = join_lookup(
        members, slice_stats_df, ["slice"], weight="n"
    ).withColumn("is_anchor", anchor_flags)
    is_anchor = col("is_anchor")
    in_core = col("component") == col("core.component")
    node_hash = xxhash64("node")

    def count_buckets(is_anchor_side: Column) -> tuple[Column, Column]:
        """Return the number of non-core and core hash buckets for one side of the comparison."""
        total_size, core_size = (
            when(is_anchor_side, col(f"{prefix}anchors")).otherwise(col(f"{prefix}n"))
            for prefix in ("", "core.")
        )
        return ceil((total_size - core_size) / _SETS_PER_TILE), ceil(
            core_size / _SETS_PER_TILE
        )

    (non_core_buckets, core_buckets), (other_non_core_buckets, other_core_buckets) = (
        count_buckets(is_anchor),
        count_buckets(~is_anchor),
    )
    bucket = when(in_core, non_core_buckets + pmod(node_hash, core_buckets)).otherwise(
        pmod(node_hash, non_core_buckets)
    )
    num_replicas = other_non_core_buckets + when(in_core, 0).otherwise(
        other_core_buckets
    )
    replicated_df = replicated_df.withColumn("lot", bucket).withColumn(
        "other", explode(when(num_replicas > 0, sequence(lit(0), num_replicas - 1)))
    )
    tile_id = when(is_anchor, xxhash64("slice", "lot", "other")).otherwise(
        xxhash64("slice", "other", "lot")
    )
    return replicated_df.withColumn("tile", tile_id)


def _links(tiled_df: DataFrame, rule: LinkRule) -> DataFrame:
    tiles = on_all_cores(
        tiled_df.select("tile", "node", "size", "tail", "is_anchor"), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: find_spanning_links(tile, rule), "a bigint, b bigint"
    )
