"""Similarity rules for linking sets of keys, and link detection within a single tile of sets."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Sizes = TypeVar("Sizes", Column, np.ndarray)

_KEYS_PER_PRODUCT = 2048


class LinkRule(Protocol):
    """A similarity rule that depends only on the sizes of two sets and of their intersection."""

    def needed(self, smaller_size: Sizes, larger_size: Sizes) -> Sizes:
        """Return the minimum overlap required to link two sets of these sizes."""

    def fewest(self, size: Sizes) -> Sizes | int:
        """Return a lower bound on the overlap between a set of this size and any smaller set linked to it."""


@dataclass(frozen=True)
class Jaccard:
    """Links two sets if their intersection is at least `percent` of their union."""

    percent: int

    def needed(self, smaller_size: Sizes, larger_size: Sizes) -> Sizes:
        return (smaller_size + larger_size) * self.percent / (100 + self.percent)

    def fewest(self, size: Sizes) -> Sizes:
        return size * self.percent / 100


@dataclass(frozen=True)
class Containment:
    """Links two sets if their intersection is at least `percent` of the smaller set."""

    percent: int

    def needed(self, smaller_size: Sizes, larger_size: Sizes) -> Sizes:
        return smaller_size * self.percent / 100

    def fewest(self, size: Sizes) -> int:
        return 1


def find_spanning_links(tile: pa.Table, rule: LinkRule) -> pa.Table:
    """Return (`a`, `b`) edges that span each connected component of a tile's links between anchors and other rows.

    Each input row has a `node`, an `is_anchor` flag, its set `size`, and the keys to compare in `tail`.
    """
    anchors = tile.filter(tile["is_anchor"])
    candidates = tile.filter(pc.invert(tile["is_anchor"]))
    (anchor_sizes, size_indices), candidate_sizes = (
        np.unique(anchors["size"], return_inverse=True),
        candidates["size"].to_numpy(),
    )
    min_overlap = np.ceil(
        rule.needed(
            np.minimum.outer(anchor_sizes, candidate_sizes),
            np.maximum.outer(anchor_sizes, candidate_sizes),
        )
    )
    is_linked = (
        _count_shared_keys(anchors["tail"], candidates["tail"])
        >= np.maximum(min_overlap, 1).astype(np.float32)[size_indices]
    )

    edges = [np.zeros((2, 0), np.int64)]
    node_ids = (anchors["node"].to_numpy(), candidates["node"].to_numpy())
    for row_mask, column_mask in _iter_component_masks(
        is_linked & np.not_equal.outer(*node_ids)
    ):
        component = np.union1d(node_ids[0][row_mask], node_ids[1][column_mask])
        edges.append(
            np.stack([component[1:], np.full(len(component) - 1, component[0])])
        )
    return pa.table(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _count_shared_keys(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the keys shared by each pair of left and right lists using matrix multiplication."""
    common_keys = pc.unique(pc.list_flatten(left))
    common_keys = common_keys.filter(
        pc.is_in(common_keys, pc.unique(pc.list_flatten(right)))
    )

    def build_incidence_matrix(
        key_lists: pa.ChunkedArray, keys: pa.Array
    ) -> np.ndarray:
        matrix = np.zeros((len(key_lists), len(keys) + 1), np.float32)
        matrix[
            pc.list_parent_indices(key_lists),
            pc.index_in(pc.list_flatten(key_lists), keys).fill_null(len(keys)),
        ] = 1
        return matrix[:, :-1]

    key_chunks = (
        common_keys[start : start + _KEYS_PER_PRODUCT]
        for start in range(0, len(common_keys) + 1, _KEYS_PER_PRODUCT)
    )
    products = (
        build_incidence_matrix(left, keys) @ build_incidence_matrix(right, keys).T
        for keys in key_chunks
    )
    return sum(products, next(products))


def _iter_component_masks(
    is_linked: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column masks for each connected component of a bipartite adjacency matrix."""
    is_unvisited = is_linked.any(axis=1)
    while is_unvisited.any():
        row_mask = np.zeros_like(is_unvisited)
        column_mask = np.zeros(is_linked.shape[1], bool)
        frontier = [is_unvisited.argmax()]
        while len(frontier):
            row_mask[frontier] = True
            new_columns = is_linked[frontier].any(axis=0) & ~column_mask
            column_mask |= new_columns
            frontier = np.flatnonzero(is_linked[:, new_columns].any(axis=1) & ~row_mask)
        is_unvisited &= ~row_mask
        yield row_mask, column_mask
