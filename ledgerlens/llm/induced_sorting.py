"""Suffix array construction by induced sorting, and permuted longest common prefix (PLCP) arrays.

The algorithm is SA-IS (Nong, Zhang and Chan, 2009). Its scans are sequential in principle, but the slots up
to the next empty one are independent of each other, so each such chunk is vectorized.
"""

import numpy as np

from ledgerlens.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

_EMPTY_SLOT = -1
# Runs of equal symbols induce only one or two suffixes at a time, where a loop is faster than NumPy calls.
_VECTORIZE_THRESHOLD = 24


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). A run of equal symbols shares one type."""
    run_starts = np.flatnonzero(is_run_start(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, starts: np.ndarray, symbols: np.ndarray
) -> None:
    """Append the suffixes at ``starts``, in order, to the buckets of their first symbols."""
    if len(starts) <= _VECTORIZE_THRESHOLD:
        for start, bucket in zip(
            starts.tolist(), symbols[starts].tolist(), strict=True
        ):
            slots[heads[bucket]] = start
            heads[bucket] += 1
        return
    indices = np.arange(len(starts))
    keys = np.left_shift(symbols.take(starts), 32, dtype=np.int64) | indices
    keys.sort()
    buckets = keys >> 32
    # Heads increase with the symbol, so a running maximum forward-fills each bucket's first offset.
    targets = np.maximum.accumulate(heads.take(buckets) - indices) + indices
    slots[targets] = starts.take(keys & 0xFFFFFFFF)
    heads[buckets] = targets + 1


def _induce(
    slots: np.ndarray, heads: np.ndarray, induce_mask: np.ndarray, symbols: np.ndarray
) -> None:
    """Scan ``slots`` once, inserting suffix ``i - 1`` for each suffix ``i`` selected by ``induce_mask``."""
    pos, lookahead = 0, 256
    while pos < len(slots):
        chunk = slots[pos : pos + lookahead]
        chunk = chunk[: (chunk == _EMPTY_SLOT).argmax() or None]
        pos = pos + len(chunk)
        lookahead = min(2 * len(chunk) + 256, 1 << 15)
        _append_to_buckets(
            slots, heads, chunk.compress(induce_mask.take(chunk)) - 1, symbols
        )


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense ranks of already sorted substrings."""
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    widths = lengths[pairs]
    positions = concat_ranges(starts[pairs], widths)
    mismatches = (
        symbols[positions]
        != symbols[positions + np.repeat(starts[pairs + 1] - starts[pairs], widths)]
    )
    is_new = np.ones(len(starts), bool)
    is_new[pairs + 1] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(widths)[:-1]
    )
    return np.cumsum(is_new, dtype=np.int32) - 1


def _sais(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end in a unique 0 sentinel."""
    size, counts = len(symbols), np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(counts)
    if counts.max() == 1:
        slots = np.empty(size, np.int64)
        slots[bucket_offsets[symbols]] = np.arange(size)
        return slots

    is_s_type = _is_s_type(symbols)
    prev_is_s_type = np.append(False, is_s_type[:-1])
    prev_is_l_type = np.append(False, ~is_s_type[:-1])
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([l_type_counts, counts - l_type_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sub_bucket_sizes)

    def induced_sort(lms_suffixes: np.ndarray) -> np.ndarray:
        # Suffix 0 induces nothing, so it is a safe placeholder for slots the first scan must skip.
        slots = np.where(is_s_slot, 0, _EMPTY_SLOT)
        _append_to_buckets(
            slots, bucket_offsets[:-1] + l_type_counts, lms_suffixes, symbols
        )
        _induce(slots, bucket_offsets[:-1].copy(), prev_is_l_type, symbols)
        slots[1:][is_s_slot[1:]] = _EMPTY_SLOT
        # The S-type scan is the L-type scan with both the slots and the alphabet reversed.
        _induce(
            slots[::-1],
            size - bucket_offsets[:0:-1],
            prev_is_s_type,
            len(counts) - 1 - symbols,
        )
        return slots

    is_lms = is_s_type & prev_is_l_type
    lms_starts = np.flatnonzero(is_lms)
    by_substring = induced_sort(lms_starts)
    order = np.cumsum(is_lms, dtype=np.int32)[by_substring[is_lms[by_substring]]] - 1
    reduced = np.empty(len(lms_starts), np.int32)
    reduced[order] = _rank_substrings(
        symbols, lms_starts[order], np.diff(lms_starts, append=size - 1)[order] + 1
    )
    return induced_sort(lms_starts[_sais(reduced)])


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8) + np.uint16(1)
    return _sais(symbols)[1:]


def build_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length with its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same byte, the value is the previous one minus 1. Only the remaining,
    irreducible values require comparison (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size, padded = len(data), data + bytes(8)
    byte_view = np.frombuffer(padded, np.uint8)
    word_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.append(size, suffix_array)[:-1]
    reducible = np.zeros(size, bool)
    reducible[1:] = (previous[1:] > 0) & (
        byte_view[previous[1:] - 1] == byte_view[: max(size - 1, 0)]
    )

    match_ends = np.zeros(size, np.int64)
    starts = pos = np.flatnonzero(~reducible)
    prev_pos = previous[starts]
    while len(starts):
        diff_bits = word_view[pos] ^ word_view[prev_pos]
        n_matched = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_matched = np.minimum(n_matched, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + n_matched
        active = np.flatnonzero(n_matched == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
