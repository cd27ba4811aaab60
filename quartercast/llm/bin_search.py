"""Bin packing within one shard: best-fit decreasing, followed by a swap-based local search.

Items are identified by their index in `lengths`, and a bin is a list of items. A swap replaces up to two items in an
underfull bin with one or two items of greater total length from a bin that is no fuller. Moving `d` tokens from a bin
with fill `g` to one with fill `f >= g` increases the sum of squared fills by `2 * d * (f - g + d)`. The search
therefore terminates, and free space accumulates in the least-filled bins until they are empty.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from heapq import heappop, heappush


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins, open_bins = [], []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        index = bisect_left(open_bins, (lengths[item], 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


def _subsets_by_length(
    items: Sequence[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each total length reachable with one or two items to a subset with that length."""
    singles, pairs = {}, {}
    for item in items:
        pairs.update(
            {
                length + lengths[item]: (*single, item)
                for length, single in singles.items()
            }
        )
        singles[lengths[item]] = (item,)
    return pairs | singles


class _SwapPass:
    """One pass over the underfull bins, fullest first, filling each by swapping items with pending bins."""

    def __init__(
        self, bins: list[list[int]], lengths: Sequence[int], capacity: int
    ) -> None:
        self.bins = bins
        self.lengths = lengths
        self.capacity = capacity
        self.waiting = (
            {}
        )  # pending bin -> fill; entries in `queue` and `offers` with a different fill are stale
        self.queue = []
        self.offers = (
            {}
        )  # total length -> min-heap of (fill, bin, items), so the emptiest source bin is used first
        self.totals = []  # the keys of `offers`, sorted
        for bin_id in range(len(bins)):
            self._announce(bin_id)

    def _announce(self, bin_id: int) -> None:
        fill = self.waiting[bin_id] = sum(
            self.lengths[item] for item in self.bins[bin_id]
        )
        if 0 < fill < self.capacity:
            heappush(self.queue, (-fill, bin_id))
            for total, items in _subsets_by_length(
                self.bins[bin_id], self.lengths
            ).items():
                if total not in self.offers:
                    insort(self.totals, total)
                heappush(self.offers.setdefault(total, []), (fill, bin_id, items))

    def _longest_offer(self, max_length: int) -> int:
        """Return the largest subset length up to `max_length` available from a pending bin, or 0 if there is none."""
        while index := bisect_right(self.totals, max_length):
            heap = self.offers[self.totals[index - 1]]
            while heap and self.waiting.get(heap[0][1]) != heap[0][0]:
                heappop(heap)
            if heap:
                return self.totals[index - 1]
            del self.offers[self.totals.pop(index - 1)]
        return 0

    def _exchange(self, target_bin: int, free_space: int) -> int:
        """Apply the swap that increases the fill of `target_bin` the most, and return the increase."""
        subsets = {0: (), **_subsets_by_length(self.bins[target_bin], self.lengths)}
        gain, negative_total = max(
            (self._longest_offer(total + free_space) - total, -total)
            for total in subsets
        )
        if gain <= 0:
            return 0
        outgoing, (_, source_bin, incoming) = (
            subsets[-negative_total],
            self.offers[gain - negative_total][0],
        )
        self.bins[target_bin] = [
            *(item for item in self.bins[target_bin] if item not in outgoing),
            *incoming,
        ]
        self.bins[source_bin] = [
            *(item for item in self.bins[source_bin] if item not in incoming),
            *outgoing,
        ]
        self._announce(source_bin)
        return gain

    def run(self) -> bool:
        """Run the pass and return whether any item moved."""
        moved = False
        while self.queue:
            negative_fill, target_bin = heappop(self.queue)
            if self.waiting.get(target_bin) == -negative_fill:
                free_space = self.capacity - self.waiting.pop(target_bin)
                while free_space and (gain := self._exchange(target_bin, free_space)):
                    free_space, moved = free_space - gain, True
        return moved


def improve_by_swaps(
    bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Run swap passes until no improving swap remains. Zero-length items share a non-empty bin if there is one."""
    bins = [list(items) for items in bins]

    def run_reverse_pass() -> bool:
        """Run a pass in reverse, since among equally full bins a pass only lets earlier ones take from later ones."""
        bins.reverse()
        moved = _SwapPass(bins, lengths, capacity).run()
        bins.reverse()
        return moved

    while _SwapPass(bins, lengths, capacity).run() or run_reverse_pass():
        pass
    used_bins = [items for items in bins if any(lengths[item] for item in items)]
    zero_length_items = [
        item
        for items in bins
        if not any(lengths[item] for item in items)
        for item in items
    ]
    if zero_length_items:
        used_bins.append([*(used_bins.pop() if used_bins else []), *zero_length_items])
    return used_bins
