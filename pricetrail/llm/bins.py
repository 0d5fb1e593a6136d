"""Bin packing for one bounded batch: best-fit decreasing, then swaps between underfull bins.

A bin is a list of item sizes. Each swap shifts load to a target bin that ends up fuller than the
source bin was. This strictly increases the sum of squared fills, so the local search terminates,
and it progressively empties lightly loaded bins.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations
from typing import NamedTuple

import numpy as np

Bin = list[int]
SizeSubset = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def improve_by_swaps(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Move or swap up to two items per bin until no swap increases the sum of squared fills."""
    bins = [list(sizes) for sizes in bins]
    swap_index = _SwapIndex(capacity)
    for bin_id, sizes in enumerate(bins):
        swap_index.post(bin_id, sizes)

    improved = True
    while improved:
        improved = False
        underfull = [
            bin_id for bin_id, sizes in enumerate(bins) if 0 < sum(sizes) < capacity
        ]
        for source_id in sorted(underfull, key=lambda bin_id: sum(bins[bin_id])):
            swap_index.withdraw(source_id)
            while swap := swap_index.best_exchange(bins[source_id]):
                improved = True
                _move_items(swap.given, bins[source_id], bins[swap.taker])
                _move_items(swap.returned, bins[swap.taker], bins[source_id])
                swap_index.post(swap.taker, bins[swap.taker])
            swap_index.post(source_id, bins[source_id])
    return [sizes for sizes in bins if sizes]


def _move_items(subset: SizeSubset, source: Bin, target: Bin) -> None:
    for size in subset:
        source.remove(size)
        target.append(size)


def _candidate_subsets(sizes: Bin) -> list[SizeSubset]:
    """Return all distinct combinations of one or two item sizes."""
    counts = Counter(sizes)
    equal_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*combinations(counts, 1), *combinations(counts, 2), *equal_pairs]


class _Swap(NamedTuple):
    gain: int
    taker: int
    given: SizeSubset
    returned: SizeSubset


class _SwapIndex:
    """Index of swappable subsets in underfull bins, keyed by the fill left after removing them.

    Finding a swap target scans fill levels rather than bins. An entry becomes stale when its
    bin's version is incremented, and is lazily deleted when it reaches the top of its heap.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._offers: dict[int, list[tuple[int, int, int, SizeSubset]]] = defaultdict(
            list
        )
        self._lightest = np.full(capacity + 1, capacity)
        self._steps = np.arange(1, capacity + 1)
        self._versions: Counter[int] = Counter()

    def withdraw(self, bin_id: int) -> None:
        self._versions[bin_id] += 1

    def post(self, bin_id: int, sizes: Bin) -> None:
        self.withdraw(bin_id)
        fill = sum(sizes)
        if 0 < fill < self._capacity:
            for subset in [(), *_candidate_subsets(sizes)]:
                load = sum(subset)
                heap = self._offers[fill - load]
                heappush(heap, (load, bin_id, self._versions[bin_id], subset))
                self._lightest[fill - load] = heap[0][0]

    def best_exchange(self, sizes: Bin) -> _Swap | None:
        """Return the swap that reduces this bin's load with the largest gain in squared fill."""
        fill = sum(sizes)
        if fill == self._capacity:
            return None
        candidates = (
            self._best_taker(subset, fill) for subset in _candidate_subsets(sizes)
        )
        return max(filter(None, candidates), default=None)

    def _best_taker(self, outgoing: SizeSubset, fill: int) -> _Swap | None:
        """Find the best swap for the `outgoing` items, or return None.

        The target bin must retain more load than the source, return less than it receives, and
        stay within capacity.
        """
        load = sum(outgoing)
        min_fill = fill - load + 1
        slack = self._capacity - fill
        while True:
            gains = (load - self._lightest[min_fill : min_fill + slack]) * self._steps[
                :slack
            ]
            best_index = int(gains.argmax())
            if gains[best_index] <= 0:
                return None
            heap = self._offers[min_fill + best_index]
            _, target_id, version, incoming = heap[0]
            if version == self._versions[target_id]:
                return _Swap(int(gains[best_index]), target_id, outgoing, incoming)
            while heap and heap[0][2] != self._versions[heap[0][1]]:
                heappop(heap)
            self._lightest[min_fill + best_index] = (
                heap[0][0] if heap else self._capacity
            )
