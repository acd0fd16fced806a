"""Represent texts as multisets of word shingles to compute LSH band keys and exact weighted Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    combine_hashes,
    expand_segments,
    factorize,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mark_run_starts,
    hash_windows,
)
from tablewright.llm.darts import compute_dart_minhash
from tablewright.llm.words import split_words

_CELLS_PER_PRODUCT = 2**22


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, ordered by text and weighted by occurrence count."""

    texts: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build shingles of `shingle_size` lowercased words. A shorter or empty text yields a single shingle."""
        words = split_words(pc.utf8_lower(texts))
        pad_counts = np.maximum(shingle_size - words.counts, 0)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0
        )
        text_ids, positions = expand_segments(
            words.counts + pad_counts - shingle_size + 1
        )
        hashes = hash_windows(padded_hashes, shingle_size)[
            lengths_to_offsets(words.counts + pad_counts)[text_ids] + positions
        ]
        shingle_ids, _ = factorize(combine_hashes(hashes, text_ids))
        first_indices = np.flatnonzero(
            mark_run_starts(np.maximum.accumulate(shingle_ids))
        )
        return cls(
            text_ids[first_indices], hashes[first_indices], np.bincount(shingle_ids)
        )

    def sizes(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.texts, self.counts).astype(np.int64)

    def band_keys(self, n_bands: int, rows_per_band: int) -> pa.ListArray:
        """Return one hash per LSH band of each text's MinHash signature."""
        signatures = compute_dart_minhash(
            self.texts, self.hashes, self.counts, n_bands * rows_per_band
        )
        # Each DartMinHash dart maps to one signature coordinate, so a plain sum distinguishes bands and value order.
        keys = signatures.reshape(-1, rows_per_band).sum(axis=1).view(np.int64)
        return to_list_array(keys, np.arange(0, len(keys) + 1, n_bands))

    def units(self) -> pa.ListArray:
        """Return one hash per shingle occurrence in each text, reducing weighted Jaccard to set Jaccard similarity."""
        shingle_ids, occurrence_indices = expand_segments(self.counts)
        return to_list_array(
            combine_hashes(self.hashes[shingle_ids], occurrence_indices).view(np.int64),
            lengths_to_offsets(self.sizes()),
        )


def compute_jaccard_matrix(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise Jaccard similarity for a bounded number of sets, using matrix products over shared elements."""
    sizes = np.diff(sets.offsets.to_numpy())
    element_ids, _ = factorize(sets.flatten().to_numpy())
    is_shared = np.bincount(element_ids) > 1
    rows = lengths_to_segment_ids(sizes)[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    intersections = np.zeros((len(sizes), len(sizes)))
    n_shared = np.count_nonzero(is_shared)
    block_width = max(_CELLS_PER_PRODUCT // len(sizes), 1)
    for start in range(0, n_shared, block_width):
        block = np.zeros((len(sizes), min(block_width, n_shared - start)), np.float32)
        in_block = (columns >= start) & (columns < start + block_width)
        block[rows[in_block], columns[in_block] - start] = 1
        intersections += block @ block.T
    np.fill_diagonal(intersections, sizes)
    return np.divide(
        intersections, np.add.outer(sizes, sizes) - intersections, out=intersections
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(labels)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
