"""A word-level suffix array over one shard of documents, with batched passage search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    expand_segments,
    batch_binary_search,
    lengths_to_segment_ids,
    mark_run_starts,
)
from tablewright.llm.runs import SymbolSequence, find_maximal_matches
from tablewright.llm.words import Words

_HITS_PER_TURN = 2**20


class Matches(NamedTuple):
    """Contiguous word sequences shared by a passage and a document. Starts are zero-based word offsets."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    passage: np.ndarray
    passage_start: np.ndarray


class SuffixArray:
    """Sorted suffixes of all documents. Each document ends in a unique sentinel, so matches never span documents."""

    def __init__(self, documents: Words) -> None:
        self._vocabulary = documents.vocabulary
        sentinels = len(documents.vocabulary) + np.arange(len(documents.counts))
        self._symbols = np.insert(documents.ids, documents.offsets[1:], sentinels)
        self._starts = documents.offsets + np.arange(len(documents.offsets))
        self._suffixes = sort_suffixes(self._symbols)

    def matches(self, passages: Words, min_words: int) -> Matches:
        """Find maximal matches of at least `min_words` consecutive words. Shorter passages must match in full.

        Matches contained in another match of the same passage are omitted. If the matched text occurs more than
        once in the passage, its first position is reported.
        """
        passage_ids = lengths_to_segment_ids(passages.counts)
        window_sizes = np.minimum(passages.counts, min_words)
        query_starts, low, high = self._search(
            passages, passage_ids, window_sizes[passage_ids]
        )
        # A window can occur in many passages and many documents, so expand the hits in batches.
        batch_ids = (
            np.cumsum(np.bincount(passage_ids[query_starts], high - low))
            // _HITS_PER_TURN
        )[passage_ids[query_starts]]
        batches = np.split(
            np.stack([passage_ids[query_starts], query_starts, low, high]),
            np.flatnonzero(np.diff(batch_ids)) + 1,
            axis=1,
        )
        matched_passage_ids, query_positions, corpus_positions, n_windows = (
            np.concatenate([self._runs(*batch) for batch in batches], axis=1)
        )

        doc_indices = np.searchsorted(self._starts, corpus_positions, "right") - 1
        lengths = n_windows + window_sizes[matched_passage_ids] - 1
        return Matches(
            doc_indices,
            corpus_positions - self._starts[doc_indices],
            lengths,
            matched_passage_ids,
            query_positions - passages.offsets[matched_passage_ids],
        )

    def _search(
        self, passages: Words, passage_ids: np.ndarray, window_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start offset and suffix array range of each passage window that occurs in this shard.

        Each range is narrowed by binary search, one word at a time.
        """
        symbols = (
            pc.index_in(passages.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[passages.ids]
        )
        # A match can extend to the end of its passage or up to the first out-of-vocabulary word.
        limits = np.where(
            symbols < 0, np.arange(len(symbols)), passages.offsets[passage_ids + 1]
        )
        max_lengths = np.minimum.accumulate(limits[::-1])[::-1] - np.arange(
            len(symbols)
        )
        query_starts = np.flatnonzero(max_lengths >= window_sizes)
        low, high = np.zeros(len(query_starts), np.int64), np.full(
            len(query_starts), len(self._suffixes)
        )
        for depth in range(window_sizes.max(initial=0)):
            active = np.flatnonzero(window_sizes[query_starts] > depth)
            targets = symbols[query_starts[active] + depth]
            low[active] = self._first_not_below(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_not_below(
                targets + 1, depth, low[active], high[active]
            )
            query_starts, low, high = (
                column[low < high] for column in (query_starts, low, high)
            )
        return query_starts, low, high

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose symbol at `depth` is at least the target.

        Suffixes within a range must share their first `depth` symbols.
        """
        return batch_binary_search(
            lambda range_ids, mid: self._symbols[self._suffixes[mid] + depth]
            >= targets[range_ids],
            low,
            high,
        )

    def _runs(
        self,
        passage_ids: np.ndarray,
        query_starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Merge windows that are consecutive in both the passage and the document into maximal matches.

        Returns:
            Each match's passage ID, query position, corpus position and window count.
        """
        stride = len(self._symbols)
        # Within a passage, windows with the same suffix array range are identical.
        _, first_indices, window_ids = np.unique(
            passage_ids * stride + low, return_index=True, return_inverse=True
        )
        hit_window_ids, hit_offsets = expand_segments((high - low)[first_indices])
        hits = (
            passage_ids[first_indices][hit_window_ids] * stride
            + self._suffixes[low[first_indices][hit_window_ids] + hit_offsets]
        )
        sort_order = np.argsort(hits)
        doc_windows = SymbolSequence(hits[sort_order], hit_window_ids[sort_order])
        starts, lengths, query_indices = find_maximal_matches(
            doc_windows, SymbolSequence(query_starts + passage_ids, window_ids)
        )
        return np.stack(
            [
                passage_ids[query_indices],
                query_starts[query_indices],
                doc_windows.places[starts] % stride,
                lengths,
            ]
        )


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling, and sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n_symbols = len(symbols)
    suffixes = np.arange(n_symbols)
    slots = np.arange(n_symbols)
    ranks = np.zeros(n_symbols, np.int64)
    keys = symbols.astype(np.int64) * (int(symbols.max(initial=0)) + 1) + np.roll(
        symbols, -1
    )
    tied_suffixes, prefix_length = slots, 2
    while len(slots):
        # After the first pass the keys are nearly sorted, which merge sort exploits.
        sort_order = np.argsort(keys, kind="stable" if prefix_length > 2 else None)
        tied_suffixes = tied_suffixes[sort_order]
        is_group_start = mark_run_starts(keys[sort_order])
        suffixes[slots] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        slots = slots[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = ranks[tied_suffixes] * n_symbols + ranks[tied_suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes
