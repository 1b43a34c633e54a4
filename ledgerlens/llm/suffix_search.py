"""A word-level suffix array for one shard, with vectorised binary search over multiple patterns."""

from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.arrays import distinct, is_run_start, concat_ranges


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must be non-negative and end in a unique sentinel.

    The first sort compares as many symbols as fit in one integer. Later rounds only re-sort suffixes that
    are still tied, which are rare in natural-language text.
    """
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    depth = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied[order]]
        is_group_start = is_run_start(keys[order])
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + depth]
        depth *= 2
    return suffixes


@dataclass(frozen=True)
class SuffixMatches:
    """The matches for each pattern suffix, expressed as ranges of a shard's suffix array.

    `longest` is the length of the longest match, and `longest_range` covers that match's occurrences.
    `window_range` covers the occurrences of the suffix's first window, and is empty if there are none.

    `reach` is indexed by suffix array position instead. It holds the match length from that position, or 0 if
    shorter than a window. It can be an underestimate only inside a longer match.
    """

    longest: np.ndarray
    longest_range: np.ndarray
    window_range: np.ndarray
    reach: np.ndarray


class SuffixIndex:
    """A suffix array over the concatenated sequences in ``symbols``, each terminated by a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.suffixes = sort_suffixes(symbols)

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each target's lower bound at offset ``depth``, within a range of suffixes equal before that offset."""
        high = np.where(self.symbols[self.suffixes[low] + depth] >= targets, low, high)
        low = low.copy()
        active = np.flatnonzero(low < high)
        # Probe the last suffix first so that a fully matching range resolves in one step.
        probe = high[active] - 1
        while len(active):
            is_below = self.symbols[self.suffixes[probe] + depth] < targets[active]
            low[active[is_below]] = probe[is_below] + 1
            high[active[~is_below]] = probe[~is_below]
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active]) // 2
        return low

    def search(self, patterns: np.ndarray, window_sizes: np.ndarray) -> SuffixMatches:
        """Match every suffix of ``patterns`` by narrowing its range one symbol at a time until it is empty.

        Negative symbols never match, and each pattern ends with one. ``window_sizes`` gives the minimum
        match length for each suffix. Beyond the largest window, a suffix is pruned once all of its
        occurrences are contained in the longer matches of the preceding suffix.
        """
        size = len(patterns)
        max_window = window_sizes.max(initial=0)
        result = SuffixMatches(
            *(
                np.zeros(shape, np.int64)
                for shape in (size, (size, 2), (size, 2), len(self.suffixes))
            )
        )
        active = np.flatnonzero(patterns >= 0)
        low, high = np.zeros(len(active), np.int64), np.full(
            len(active), len(self.suffixes)
        )
        depth = 0
        while len(active):
            targets, previous_counts, previous_ranges = (
                patterns[active + depth],
                high - low,
                low << 32 | high - low,
            )
            low, high = (
                self._first_not_below(symbol, depth, low, high)
                for symbol in (targets, targets + 1)
            )
            narrowed = distinct(
                previous_ranges[
                    (high - low < previous_counts) & (window_sizes[active] <= depth)
                ]
            )
            result.reach[concat_ranges(narrowed >> 32, narrowed & 0xFFFFFFFF)] = depth
            depth += 1
            still_active = low < high
            matched = active[still_active]
            result.longest[matched] = depth
            result.longest_range[matched] = np.column_stack([low, high])[still_active]
            window_matches = matched[window_sizes[matched] == depth]
            result.window_range[window_matches] = result.longest_range[window_matches]
            if depth > max(max_window, 1):
                still_active[1:] &= (np.diff(active) > 1) | (
                    (high - low)[:-1] < previous_counts[1:]
                )
            active, low, high = (
                active[still_active],
                low[still_active],
                high[still_active],
            )
        return result
