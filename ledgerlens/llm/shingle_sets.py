"""Build shingle sets for a batch of texts and run a Jaccard similarity self-join on them.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008), none of which produces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from ledgerlens.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lengths_to_sequence_ids,
    concat_ranges,
    mix64,
)
from ledgerlens.llm.words import split_words

_SUFFIX_PARTS = 4


@dataclass(frozen=True)
class ShingleSets:
    """Packed shingle sets: set ``i`` is ``members[bounds[i]:bounds[i + 1]]``, sorted indices into sorted 64-bit `hashes`."""

    hashes: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. A shorter text with at least one word forms one shingle."""
        words = split_words(texts)
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        # Zero-pad each text so that a short text still fills one shingle.
        text_offsets = lengths_to_offsets(words.lengths + width)
        padded = np.zeros(text_offsets[-1] + width, np.uint64)
        padded[concat_ranges(text_offsets[:-1], words.lengths)] = words.hashes()[
            words.ids
        ]
        window_hashes = np.zeros(text_offsets[-1], np.uint64)
        for offset in range(width):
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes += padded[offset : offset + len(window_hashes)]
        hashes, members = np.unique(
            mix64(window_hashes[concat_ranges(text_offsets[:-1], counts)]),
            return_inverse=True,
        )
        pairs = distinct(lengths_to_sequence_ids(counts) << 32 | members)
        return cls(
            hashes,
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def frequencies(self) -> np.ndarray:
        """Return the number of sets containing each shingle in `hashes`."""
        return np.bincount(self.members, minlength=len(self.hashes))


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix lengths within which similar sets must share a token, under any global token order."""
    return np.minimum(
        sizes, sizes + (-sizes * threshold.numerator) // threshold.denominator + 1
    )


class PrefixFilterJoin:
    """A similarity join that ranks tokens rarest first and builds an inverted index over selected sets' prefixes."""

    def __init__(self, sets: ShingleSets, threshold: Fraction, indexed_ids: np.ndarray):
        ranks = np.empty(len(sets.hashes), np.int64)
        ranks[np.argsort(sets.frequencies(), kind="stable")] = np.arange(len(ranks))
        self.threshold = threshold
        self.sizes = sets.sizes
        self.bounds = sets.bounds
        self.prefixes = prefix_lengths(self.sizes, threshold)
        self.entries = np.sort(
            lengths_to_sequence_ids(self.sizes) << 32 | ranks[sets.members]
        )
        self.tokens = self.entries & 0xFFFFFFFF
        self.is_marked = np.zeros(len(ranks), bool)
        postings = concat_ranges(self.bounds[indexed_ids], self.prefixes[indexed_ids])
        self.postings = postings[np.argsort(self.tokens[postings])]
        self.posted_tokens = self.tokens[self.postings]

    def _candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return earlier indexed sets sharing a prefix token with ``probe``, and both positions of the first match."""
        prefix = np.arange(
            self.bounds[probe], self.bounds[probe] + self.prefixes[probe]
        )
        low, high = (
            np.searchsorted(self.posted_tokens, self.tokens[prefix], side)
            for side in ("left", "right")
        )
        candidate_pos = self.postings[concat_ranges(low, high - low)]
        is_earlier = candidate_pos < self.bounds[probe]
        candidates, first_match = np.unique(
            self.entries[candidate_pos[is_earlier]] >> 32, return_index=True
        )
        return (
            candidates,
            np.repeat(prefix, high - low)[is_earlier][first_match],
            candidate_pos[is_earlier][first_match],
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the overlap by splitting both suffixes at the same tokens and summing each part's smaller size."""
        steps = np.arange(1, _SUFFIX_PARTS)[:, None]
        probe_end = np.full_like(probe_pos, self.bounds[probe + 1])
        probe_splits = probe_pos + (probe_end - probe_pos) * steps // _SUFFIX_PARTS
        candidate_splits = np.searchsorted(
            self.entries, candidates << 32 | self.tokens[probe_splits]
        )
        probe_part_sizes = np.diff(
            np.vstack([probe_pos, probe_splits, probe_end]), axis=0
        )
        return np.minimum(
            probe_part_sizes,
            np.diff(
                np.vstack(
                    [candidate_pos, candidate_splits, self.bounds[candidates + 1]]
                ),
                axis=0,
            ),
        ).sum(0)

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self.tokens[self.bounds[probe] : self.bounds[probe + 1]]
        sizes = self.sizes[candidates]
        self.is_marked[probe_tokens] = True
        is_shared = self.is_marked[
            self.tokens[concat_ranges(self.bounds[candidates], sizes)]
        ]
        self.is_marked[probe_tokens] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def partners(self, probe: int) -> np.ndarray:
        """Return the earlier indexed sets that are similar to ``probe``. Each candidate is verified once."""
        numerator, denominator = self.threshold.as_integer_ratio()
        candidates, probe_pos, candidate_pos = self._candidates(probe)
        if not len(candidates):
            return candidates

        def meets_threshold(overlap: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
            return (
                overlap * denominator
                >= (self.sizes[probe] + self.sizes[set_ids] - overlap) * numerator
            )

        length_mask = meets_threshold(
            np.minimum(self.sizes[probe], self.sizes[candidates]), candidates
        )
        position_mask = meets_threshold(
            np.minimum(
                self.bounds[probe + 1] - probe_pos,
                self.bounds[candidates + 1] - candidate_pos,
            ),
            candidates,
        )
        candidates, probe_pos, candidate_pos = (
            values[length_mask & position_mask]
            for values in (candidates, probe_pos, candidate_pos)
        )
        candidates = candidates[
            meets_threshold(
                self._suffix_bound(probe, candidates, probe_pos, candidate_pos),
                candidates,
            )
        ]
        return candidates[
            meets_threshold(self._overlaps(probe, candidates), candidates)
        ]


def find_similar_sets(
    sets: ShingleSets, threshold: Fraction, split_index: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set with its similar earlier sets, restricted to pairs that cross ``split_index`` if given."""
    n_sets = len(sets.sizes)
    join = PrefixFilterJoin(
        sets, threshold, np.arange(n_sets if split_index is None else split_index)
    )
    return ((probe, join.partners(probe)) for probe in range(split_index or 1, n_sets))
