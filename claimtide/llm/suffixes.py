"""Suffix array search for all occurrences of many short patterns in a text."""

from collections.abc import Sequence

import numpy as np

from claimtide.llm.batches import expand_ranges, lengths_to_offsets


def concatenate(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codes (code point + 1, with 0 terminating each string) and the string offsets."""
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    codes = np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), "<i4") + 1
    codes[offsets[1:] - 1] = 0
    return codes, offsets


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting on at least the first ``depth`` codes of each suffix."""
    ranks = (np.cumsum(np.bincount(codes) > 0) - 1)[codes]
    sorted_depth = 1
    while sorted_depth < depth:
        # Packed rank pairs preserve sort order, so re-rank only when the next step could overflow.
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1]
        shifted_ranks = ranks[sorted_depth:]
        ranks = ranks * (ranks.max() + 1)
        ranks[:-sorted_depth] += shifted_ranks
        sorted_depth *= 2
    return np.argsort(ranks)


class Patterns:
    """A collection of literal search patterns. Empty patterns never match."""

    def __init__(self, patterns: Sequence[str]):
        self._codes, self._starts = concatenate(patterns)
        self.lengths = np.diff(self._starts) - 1

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and pattern indices of all matches in a text encoded by :func:`concatenate`.

        The suffixes that start with a pattern form a contiguous range of the suffix array. All ranges are
        narrowed by a vectorized binary search, one pattern character at a time.
        """
        suffixes = suffix_array(codes, self.lengths.max())
        low = np.zeros_like(self.lengths)
        high = np.where(self.lengths > 0, len(codes), 0)
        for offset in range(self.lengths.max()):
            active = np.flatnonzero((self.lengths > offset) & (low < high))
            targets = self._codes[self._starts[active] + offset]
            low[active] = _lower_bound(
                codes[offset:], suffixes, targets, low[active], high[active]
            )
            high[active] = _lower_bound(
                codes[offset:], suffixes, targets + 1, low[active], high[active]
            )
        pattern_indices, suffix_indices = expand_ranges(low, high)
        return suffixes.astype(np.int32)[suffix_indices], pattern_indices.astype(
            np.int32
        )


def _lower_bound(
    codes: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
):
    """Return the first index in each range of ``suffixes`` whose code is at least that range's target."""
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        is_below = codes[suffixes[middle]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
    return low
