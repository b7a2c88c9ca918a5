"""Fixed-capacity bin packing for a bounded pool of items: best fit, then swap-based local search."""

import heapq
import random
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
ExchangeCandidates = dict[int, tuple[int, ...]]


def pack_bins(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into as few bins as the heuristic can find. Each bin is a list of item indices.

    Best-fit decreasing is usually optimal, but when short items are scarce it uses them too early for swaps
    to recover. If at least one bin's worth of capacity is unused, a seeded shuffled order is also tried.
    """
    bins = improve_packing(best_fit(lengths, capacity), lengths, capacity)
    if len(bins) * capacity - sum(lengths) < capacity:
        return bins
    shuffled = random.Random(0).sample(range(len(lengths)), len(lengths))
    return min(
        bins,
        improve_packing(best_fit(lengths, capacity, shuffled), lengths, capacity),
        key=len,
    )


def best_fit(
    lengths: Sequence[int], capacity: int, order: Sequence[int] = ()
) -> list[Bin]:
    """Assign each item to the tightest bin that fits it, following ``order`` (longest first by default)."""
    bins: list[Bin] = []
    bins_by_free_space = _BinSizeIndex()
    for item in order or sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        free_space = bins_by_free_space.smallest_from(lengths[item])
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = bins_by_free_space.newest(free_space)
            bins_by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(item)
        bins_by_free_space.add(free_space - lengths[item], bin_id)
    return bins


def improve_packing(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins until no improvement remains, and drop emptied bins.

    An exchange moves one item, or swaps one for one or two for one in either direction, to increase the
    load of the fuller bin. This raises the sum of squared loads, which guarantees termination and
    consolidates free space into fewer bins.
    """
    bins = [list(items) for items in bins]
    while _ExchangePass(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _BinSizeIndex:
    """Index of bins by size. The sizes in use are stored as an integer bitset for fast range queries."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._sizes ^= 1 << size

    def newest(self, size: int) -> int:
        # Pop and reinsert, because reverse iteration would repeatedly scan deleted dict entries.
        bin_id, _ = self._bins[size].popitem()
        self._bins[size][bin_id] = None
        return bin_id

    def smallest_from(self, min_size: int) -> int | None:
        size_bits = self._sizes >> min_size
        return (
            min_size + (size_bits & -size_bits).bit_length() - 1 if size_bits else None
        )

    def largest_excess(self, size: int, limit: int) -> int:
        """Return the largest amount, up to ``limit``, by which an indexed size exceeds ``size``, or 0 if none."""
        return ((self._sizes >> (size + 1)) & ((1 << limit) - 1)).bit_length()


class _ExchangePass:
    """A local search pass that fills each underfull bin, fullest first, by exchanging with queued bins."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self._bins, self._lengths = bins, lengths
        self._gaps = [capacity - sum(lengths[item] for item in items) for items in bins]
        self._singles = _BinSizeIndex()
        self._pairs = _BinSizeIndex()
        self._waiting: dict[int, tuple[ExchangeCandidates, ExchangeCandidates]] = {}
        self._queue: list[tuple[int, int]] = []
        for _, bin_id in sorted(
            (free_space, bin_id)
            for bin_id, free_space in enumerate(self._gaps)
            if free_space
        ):
            self._enlist(bin_id)

    def run(self) -> bool:
        """Update the bins in place and return whether any items were exchanged."""
        changed = False
        while self._queue:
            free_space, bin_id = heapq.heappop(self._queue)
            if bin_id in self._waiting and free_space == self._gaps[bin_id]:
                self._withdraw(bin_id)
                while self._exchange(bin_id):
                    changed = True
        return changed

    def _exchange(self, target_id: int) -> bool:
        singles, pairs = self._offers(target_id)
        gain, best_move = 0, None
        for kind, index, candidates in (
            (0, self._singles, {0: (), **pairs, **singles}),
            (1, self._pairs, singles),
        ):
            for size, sent in candidates.items():
                if (excess := index.largest_excess(size, self._gaps[target_id])) > gain:
                    gain = excess
                    best_move = (kind, index, size + excess, sent)
        if best_move is None:
            return False
        kind, index, size, sent = best_move
        donor_id = index.newest(size)
        received = self._withdraw(donor_id)[kind][size]
        for bin_id, outgoing, incoming, delta in (
            (target_id, sent, received, -gain),
            (donor_id, received, sent, gain),
        ):
            self._bins[bin_id] = [
                item for item in self._bins[bin_id] if item not in outgoing
            ] + list(incoming)
            self._gaps[bin_id] += delta
        if self._bins[donor_id]:
            self._enlist(donor_id)
        return True

    def _offers(self, bin_id: int) -> tuple[ExchangeCandidates, ExchangeCandidates]:
        """Return a bin's exchange candidates: one item per distinct length and one pair per combined length."""
        items_by_length = defaultdict(list)
        for item in self._bins[bin_id]:
            items_by_length[self._lengths[item]].append(item)
        singles = {length: (items[0],) for length, items in items_by_length.items()}
        equal_pairs = {
            2 * length: tuple(items[:2])
            for length, items in items_by_length.items()
            if len(items) > 1
        }
        return singles, equal_pairs | {
            a + b: singles[a] + singles[b] for a, b in combinations(singles, 2)
        }

    def _enlist(self, bin_id: int) -> None:
        self._waiting[bin_id] = self._offers(bin_id)
        for index, candidates in zip(
            (self._singles, self._pairs), self._waiting[bin_id]
        ):
            for size in candidates:
                index.add(size, bin_id)
        heapq.heappush(self._queue, (self._gaps[bin_id], bin_id))

    def _withdraw(self, bin_id: int) -> tuple[ExchangeCandidates, ExchangeCandidates]:
        for index, candidates in zip(
            (self._singles, self._pairs), self._waiting[bin_id]
        ):
            for size in candidates:
                index.remove(size, bin_id)
        return self._waiting.pop(bin_id)
