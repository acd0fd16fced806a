"""In-memory bin packing for a bounded number of lengths: best fit followed by swap-based local search.

The search increases the sum of squared bin loads (Fleszar and Hindi, 2002). Moving load from a lighter
bin to a heavier one always increases it, which concentrates free space in fewer bins until some are empty.
At a local optimum, full bins swap two items for one of the same total length. This leaves all loads
unchanged but gives the underfull bins smaller items, which are easier to place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations
from random import Random

Bin = list[int]

# (items sent, items received) by the fuller bin: a move, a 1-for-1 swap, and 2-for-1 swaps in both directions.
_SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))
_TARGET_FILL_RATIO = 0.998


class _BinSizeIndex:
    """Index of bin ids by size, with a bitset for finding the nearest size in use."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def at_most(self, size: int) -> int:
        """Return the largest indexed size that is at most `size`, or -1 if there is none."""
        return (self._sizes & ((2 << size) - 1)).bit_length() - 1

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))


def pack_lengths(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack lengths into bins, returning the better of up to two searches.

    Descending order is usually the best start, but it pairs up medium lengths, so a shuffled order
    is also tried when there is room for improvement.
    """
    lengths = sorted(lengths, reverse=True)
    bins = consolidate_bins(pack_best_fit(lengths, capacity), capacity)
    if (len(bins) - 1) * capacity * _TARGET_FILL_RATIO < sum(lengths):
        return bins
    Random(0).shuffle(lengths)
    return min(
        bins, consolidate_bins(pack_best_fit(lengths, capacity), capacity), key=len
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each length in turn into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_load = _BinSizeIndex()
    for length in lengths:
        if (load := bins_by_load.at_most(capacity - length)) < 0:
            bin_id, load = len(bins), 0
            bins.append([])
        else:
            bin_id = bins_by_load.latest(load)
            bins_by_load.remove(load, bin_id)
        bins[bin_id].append(length)
        bins_by_load.add(load + length, bin_id)
    return bins


def consolidate_bins(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Swap items between underfull bins until no swap moves load into an equally full or fuller bin."""
    bins = [list(lengths) for lengths in bins]
    while True:
        underfull = [lengths for lengths in bins if sum(lengths) < capacity]
        while _ConsolidationPass(underfull, capacity).run():
            underfull = [
                lengths for lengths in underfull if 0 < sum(lengths) < capacity
            ]
        bins = [lengths for lengths in bins if lengths]
        may_eliminate_bin = (
            len(underfull) * capacity - sum(map(sum, underfull)) >= capacity
        )
        full = (lengths for lengths in bins if sum(lengths) == capacity)
        if not (
            may_eliminate_bin and _ConsolidationPass(underfull, capacity).loosen(full)
        ):
            return bins


class _ConsolidationPass:
    """One local search pass that fills each bin, fullest first, with items from the unprocessed bins."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        self._waiting = _BinSizeIndex()
        self._offers = {1: _BinSizeIndex(), 2: _BinSizeIndex()}
        self._bundles: dict[int, list[dict[int, tuple[int, ...]]]] = {}
        # Lookups are LIFO, so index the emptiest bins last to take items from them first.
        for bin_id in sorted(range(len(bins)), key=lambda i: -sum(bins[i])):
            self._enter(bin_id)

    def run(self) -> bool:
        """Run the pass and return whether any items were swapped."""
        changed = False
        while (load := self._waiting.at_most(self._capacity)) > 0:
            bin_id = self._waiting.latest(load)
            self._withdraw(bin_id)
            while self._top_up(self._bins[bin_id]):
                changed = True
        return changed

    def loosen(self, full_bins: Iterable[Bin]) -> bool:
        """Try to swap two items in each full bin for one of the same total. Return whether any bin changed."""
        changed = False
        for target in full_bins:
            for total, pair in _bundles(target)[2].items():
                if self._offers[1].at_most(total) == total:
                    self._exchange(target, pair, 1, total)
                    changed = True
                    break
        return changed

    def _top_up(self, target: Bin) -> bool:
        free_space = self._capacity - sum(target)
        target_subsets = _bundles(target)
        gain, outgoing, count = max(
            (
                self._offers[num_incoming].at_most(total + free_space) - total,
                subset,
                num_incoming,
            )
            for num_outgoing, num_incoming in _SWAP_SIZES
            for total, subset in target_subsets[num_outgoing].items()
        )
        if gain > 0:
            self._exchange(target, outgoing, count, sum(outgoing) + gain)
        return gain > 0

    def _exchange(
        self, target: Bin, outgoing: tuple[int, ...], count: int, total: int
    ) -> None:
        """Swap the `outgoing` items of `target` for `count` items of an unprocessed bin that sum to `total`."""
        bin_id = self._offers[count].latest(total)
        incoming = self._bundles[bin_id][count][total]
        source = self._bins[bin_id]
        self._withdraw(bin_id)
        for lengths, origin, destination in (
            (incoming, source, target),
            (outgoing, target, source),
        ):
            for length in lengths:
                origin.remove(length)
                destination.append(length)
        if source:
            self._enter(bin_id)

    def _enter(self, bin_id: int) -> None:
        self._bundles[bin_id] = _bundles(self._bins[bin_id])
        self._waiting.add(sum(self._bins[bin_id]), bin_id)
        for count, size_index in self._offers.items():
            for total in self._bundles[bin_id][count]:
                size_index.add(total, bin_id)

    def _withdraw(self, bin_id: int) -> None:
        self._waiting.remove(sum(self._bins[bin_id]), bin_id)
        for count, size_index in self._offers.items():
            for total in self._bundles[bin_id][count]:
                size_index.remove(total, bin_id)


def _bundles(lengths: Bin) -> list[dict[int, tuple[int, ...]]]:
    """For subset sizes 0, 1 and 2, map each possible total to one subset of the bin's items."""
    counts = Counter(lengths)
    pairs = [
        *combinations(counts, 2),
        *((length, length) for length, count in counts.items() if count > 1),
    ]
    return [
        {0: ()},
        {length: (length,) for length in counts},
        {sum(pair): pair for pair in pairs},
    ]
