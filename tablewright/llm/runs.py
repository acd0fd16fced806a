"""Find maximal exact matches between two sequences without scanning each match symbol by symbol.

Each substring of length 1, 2, 4, ... is identified by its rank among substrings of that length (Karp, Miller and
Rosenberg, 1972). A longest common prefix (LCP) query then takes one comparison per power of two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import batch_binary_search, mark_run_starts


class SymbolSequence(NamedTuple):
    """Symbols at ascending positions. A match cannot span a gap in the positions."""

    places: np.ndarray
    symbols: np.ndarray


def find_maximal_matches(
    text: SymbolSequence, source: SymbolSequence
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find substrings of `text` that occur in `source` and are not contained in a longer match.

    Symbols must be consecutive integers from 0, and each must occur in `source`.

    Returns:
        Each match's start index in `text`, its length, and the index of its first occurrence in `source`.
    """
    is_run_start = np.concatenate(
        [
            mark_run_starts(seq.places - np.arange(len(seq.places)))
            for seq in (text, source)
        ]
    )
    positions = np.arange(len(is_run_start)) + np.cumsum(is_run_start) - 1
    text_positions, source_positions = np.split(positions, [len(text.places)])
    index = _SubstringIndex(
        _insert_separators(np.concatenate([text.symbols, source.symbols]), is_run_start)
    )

    # A text suffix shares its longest prefix with one of the two source suffixes adjacent to it in sort order.
    sort_order = np.argsort(index.ranks[source_positions])
    suffixes = source_positions[sort_order]
    insert_at = np.searchsorted(index.ranks[suffixes], index.ranks[text_positions])
    lengths = np.maximum(
        *(
            index.agreement(text_positions, suffixes.take(i, mode="clip"))
            for i in (insert_at - 1, insert_at)
        )
    )
    starts = np.flatnonzero(mark_run_starts(text_positions + lengths))
    text_positions, insert_at, lengths = (
        text_positions[starts],
        insert_at[starts],
        lengths[starts],
    )

    def starts_with_match(
        match_ids: np.ndarray, suffix_indices: np.ndarray
    ) -> np.ndarray:
        return (
            index.agreement(text_positions[match_ids], suffixes[suffix_indices])
            >= lengths[match_ids]
        )

    low = batch_binary_search(starts_with_match, np.zeros_like(insert_at), insert_at)
    high = batch_binary_search(
        lambda match_ids, suffix_indices: ~starts_with_match(match_ids, suffix_indices),
        insert_at,
        np.full_like(insert_at, len(suffixes)),
    )
    return starts, lengths, _range_minima(sort_order, low, high)


class _SubstringIndex:
    """An index of substring ranks for longest common prefix queries.

    Symbols must be consecutive integers from 0, and the last symbol must be a unique sentinel.

    Attributes:
        ranks: The lexicographic rank of each suffix.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._names: dict[int, np.ndarray] = {}
        self.ranks, length = symbols, 1
        while self.ranks.max(initial=-1) + 1 < len(symbols):
            self._names[length] = self.ranks.astype(np.uint32)
            _, self.ranks = np.unique(
                self.ranks * len(symbols) + np.roll(self.ranks, -length),
                return_inverse=True,
            )
            length *= 2

    def agreement(
        self, left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of suffix positions."""
        lcp = np.zeros(len(left_positions), np.int64)
        for length, ranks in reversed(self._names.items()):
            lcp += length * (
                ranks[left_positions + lcp] == ranks[right_positions + lcp]
            )
        return lcp


def _insert_separators(symbols: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Insert a unique separator symbol after each run."""
    run_ends = np.flatnonzero(np.roll(is_run_start, -1)) + 1
    return np.insert(
        symbols, run_ends, symbols.max(initial=-1) + 1 + np.arange(len(run_ends))
    )


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum value in each `[low, high)` range. Duplicate ranges are scanned only once."""
    range_keys, inverse = np.unique(low * (len(values) + 1) + high, return_inverse=True)
    bounds = np.column_stack(np.divmod(range_keys, len(values) + 1)).ravel()
    return np.minimum.reduceat(np.append(values, 0), bounds)[2 * inverse]
