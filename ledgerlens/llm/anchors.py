"""Select an anchor (minimizer) in each sliding byte window, so that identical windows get identical anchors."""

from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.arrays import is_run_start, mix64

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 14


@dataclass(frozen=True)
class Segments:
    """Byte ranges and their anchor hashes. Each range is the union of consecutive windows sharing an anchor."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def split_by_anchors(
    data: bytes, text_offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Split the texts delimited by ``text_offsets`` into overlapping segments, with each window in exactly one.

    A window's anchor is the ``anchor_size``-byte substring with the smallest rolling hash, taking the
    leftmost on ties. Hashes are computed in chunks that fit in the CPU cache.
    """
    byte_values = np.frombuffer(data, np.uint8)
    chunk_span = _CHUNK_SIZE + window_size - 1
    powers = np.cumprod(np.full(chunk_span, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(chunk_span, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(chunk_span, dtype=np.uint64)
    position_mask = np.uint64((1 << chunk_span.bit_length()) - 1)
    prefix_sums = np.zeros(chunk_span + 1, np.uint64)

    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = byte_values[offset : offset + chunk_span]
        n_hashes = len(chunk) - anchor_size + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[anchor_size : anchor_size + n_hashes] - prefix_sums[:n_hashes]
        ) * inverse_powers[:n_hashes]
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[:n_hashes],
            window_size - anchor_size + 1,
        )
        run_starts = np.flatnonzero(is_run_start(minimizers))
        anchor_positions = (minimizers[run_starts] & position_mask).astype(np.int64)
        runs.append(
            (run_starts + offset, anchor_positions + offset, hashes[anchor_positions])
        )

    run_starts, anchor_positions, hashes = map(np.concatenate, zip(*runs, strict=True))
    is_new = is_run_start(anchor_positions)
    run_starts = run_starts[is_new]
    anchor_positions = anchor_positions[is_new]
    hashes = hashes[is_new]
    text_ids = np.searchsorted(text_offsets, anchor_positions, "right") - 1
    starts = np.maximum(run_starts, text_offsets[text_ids])
    ends = np.minimum(
        np.append(run_starts, len(data))[1:] + window_size - 1,
        text_offsets[text_ids + 1],
    )
    has_full_window = ends - starts >= window_size
    return Segments(
        starts[has_full_window], ends[has_full_window], mix64(hashes[has_full_window])
    )
