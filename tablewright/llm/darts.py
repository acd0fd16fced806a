"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element defines a unit-rate Poisson process of points ("darts") on a weight-rank plane. The process
is seeded by the element's hash, so the darts are the same for all sets. A dart hits a set if its weight
is below the element's weight in that set. Each dart is assigned to one signature coordinate, which keeps
the hit with the lowest rank. Two sets then agree in a coordinate with probability equal to their
weighted Jaccard similarity, independently of the other coordinates.

Only the first k ln k hits are needed to fill k coordinates, so a set of n elements costs about
n + k ln k hashes, compared with n * k for classic MinHash.
"""

from __future__ import annotations

import math

import numpy as np

from tablewright.llm.arrays import combine_hashes, expand_segments, mix64

_EXTRA_HITS_PER_COORDINATE = 2
_POISSON_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_POISSON_BITS) + 0.5) / 2**_POISSON_BITS
).astype(np.uint8)


def compute_dart_minhash(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a signature matrix with one row of `length` dart fingerprints per set.

    Args:
        set_ids: The set id of each element. Ids must be consecutive and start at 0.
        elements: Unsigned 64-bit hashes, distinct within a set.
        weights: Positive numbers. Weights far below 1 work, but waste most of the generated darts.
    """
    total_weights = np.bincount(set_ids, weights)
    signatures = np.zeros(len(total_weights) * length, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    target_hits = length * (math.log(length) + _EXTRA_HITS_PER_COORDINATE)
    while len(set_ids):
        element_idx, ranks, fingerprints = _generate_darts(
            elements, weights, target_hits / total_weights[set_ids]
        )
        slots = set_ids[element_idx] * length + (
            ((fingerprints >> 32) * np.uint64(length)) >> 32
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        min_rank_idx = np.flatnonzero(ranks == min_ranks[slots])
        signatures[slots[min_rank_idx]] = fingerprints[min_rank_idx]

        is_incomplete = np.isinf(min_ranks).reshape(-1, length).any(axis=1)[set_ids]
        set_ids = set_ids[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        target_hits *= 1.5
    return signatures.reshape(-1, length)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and fingerprint of each dart below its element's weight and rank limit.

    The weight axis is split into the regions [0, 1), [1, 3), [3, 7) and so on. Each region is split along
    the rank axis into unit-area cells, each with a Poisson-distributed number of uniformly placed darts.
    """
    element_idx, level = expand_segments(np.ceil(np.log2(weights + 1)).astype(np.int64))
    width = (1 << level).astype(np.float64)
    covered_fraction = (weights[element_idx] + 1) / width - 1
    covered_cells = max_ranks[element_idx] * width

    region, row = expand_segments(np.ceil(covered_cells).astype(np.int64))
    cell_hashes = combine_hashes(
        combine_hashes(elements[element_idx], level)[region], row
    )
    cell_idx, dart_idx = expand_segments(
        _POISSON_LOOKUP[(cell_hashes >> (64 - _POISSON_BITS)).view(np.int64)]
    )
    dart_hashes = combine_hashes(cell_hashes[cell_idx], dart_idx)
    region = region[cell_idx]

    weight_bits, rank_bits = dart_hashes.view(np.uint32).reshape(-1, 2).T
    scaled_rank = row[cell_idx] + rank_bits * 2.0**-32
    hits = np.flatnonzero(
        (scaled_rank < covered_cells[region])
        & (weight_bits * 2.0**-32 < covered_fraction[region])
    )
    region = region[hits]
    return (
        element_idx[region],
        scaled_rank[hits] / width[region],
        mix64(dart_hashes[hits]),
    )
