"""Connected components of a graph with bigint nodes."""

from __future__ import annotations

from collections.abc import Iterable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tablewright.operators.joins import join_salted
from tablewright.runtime import (
    collect_bounded,
    materialize,
    observe_metrics,
    create_local_df,
)

Node = TypeVar("Node")

MAX_COLLECTED_EDGES = 50_000
_PASSES_IN_NODE_ORDER = 2
_EDGES_PER_TASK = 200_000
_MIN_TASKS = 8


def connected_components(
    edges: DataFrame, max_collected: int = MAX_COLLECTED_EDGES
) -> DataFrame:
    """Compute (`node`, `component`) labels from (`a`, `b`) edges. Each component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the
    neighbour with the lowest hash, which shrinks any graph, including long chains, by a constant
    factor per pass. The first passes rank by node ID instead, which immediately collapses a star
    centred on its lowest node. Once at most `max_collected` edges remain, they are resolved on the
    driver; set it to 0 to keep all edges on the executors. Nodes with only self-loops are excluded.
    """
    contractions, num_partitions = [], None
    while True:
        non_loop_edges = edges.where(col("a") != col("b"))
        deduped = non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        observed, metrics = observe_metrics(
            deduped.coalesce(num_partitions) if num_partitions else deduped,
            edges=count("*"),
        )
        edges = materialize(observed)
        if metrics.get["edges"] <= max_collected:
            break
        # Reduce the partition count as the graph shrinks with each pass.
        num_partitions = metrics.get["edges"] // _EDGES_PER_TASK + _MIN_TASKS
        edges = edges.coalesce(num_partitions)
        leaders = materialize(
            _find_min_neighbours(edges, seed=len(contractions)).coalesce(num_partitions)
        )
        contractions.append((leaders, num_partitions))
        edges = _contract_edges(edges, leaders, num_partitions)

    roots = (
        union_find(collect_bounded(edges, max_collected, "edges"))
        if metrics.get["edges"]
        else {}
    )
    labels = create_local_df(
        edges.sparkSession, roots.items(), "node bigint, component bigint"
    )
    if contractions and not roots:
        labels = contractions.pop()[0].select("node", col("leader").alias("component"))
    for leaders, num_partitions in reversed(contractions):
        group_sizes = leaders.groupBy("leader").agg(count("*").alias("followers"))
        leader_labels = materialize(
            group_sizes.join(
                labels.withColumnRenamed("node", "leader"), "leader"
            ).coalesce(num_partitions)
        )
        joined = join_salted(
            leaders, leader_labels, ["leader"], weight="followers", how="left"
        ).coalesce(num_partitions)
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def union_find(edges: Iterable[tuple[Node, Node]]) -> dict[Node, Node]:
    """Map each node of an in-memory graph to the smallest node in its connected component."""
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's `degree` and `leader`, the lowest-ranked node among itself and its neighbours."""
    rank_a, rank_b, rank_candidate = (
        col(name) if seed < _PASSES_IN_NODE_ORDER else xxhash64(name, lit(seed))
        for name in ("a", "b", "offer")
    )
    min_endpoint = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
        )
        .groupBy("node")
        .agg(
            min_by("offer", rank_candidate).alias("leader"), count("*").alias("degree")
        )
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, num_partitions: int
) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        joined = join_salted(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            weight="degree",
        )
        edges = joined.select(col("leader").alias(endpoint), other_endpoint).coalesce(
            num_partitions
        )
    return edges
