"""Tokenize batches of UTF-8 texts into word ids without allocating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import lengths_to_offsets, concat_ranges, mix64

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION_AND_SPACE = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches a run of characters not in `WHITE_SPACE`, for use with Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``; ids index into `vocabulary`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all vocabulary entries and their offsets."""
        if not len(self.vocabulary):
            return np.empty(0, np.uint8), np.zeros(1, np.int64)
        _, offsets_buffer, data_buffer = self.vocabulary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(self.vocabulary) + 1)
        return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, or its first ``prefix_bytes`` bytes, stable across batches."""
        data, offsets = self.spellings()
        lengths = np.diff(offsets).clip(max=prefix_bytes)
        if prefix_bytes:
            data = data[concat_ranges(offsets[:-1], lengths)]
        bytes_with_position = (concat_ranges(1, lengths) << 8 | data).view(np.uint64)
        return mix64(
            np.add.reduceat(
                mix64(bytes_with_position * np.uint64(0x9E3779B97F4A7C15)),
                lengths_to_offsets(lengths)[:-1],
            )
        )


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE
) -> TokenizedTexts:
    """Lowercase A-Z and split on ``separators``, which must be ASCII and include the space character."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.int64), text_offsets, encoded.dictionary
    )
