"""Word tokenization and hashing on the UTF-8 bytes of a batch of texts.

A word is a maximal run of characters other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meshgauge.llm import ragged

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Attributes:
        data: Concatenated bytes of all texts.
        byte_offsets: Start offset of each text in ``data``.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word in ``data``.
        offsets: Start index of each text's words in ``starts`` and ``ends``.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        data, byte_offsets = ragged.flat_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a text."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of distinct words and each word's index into it."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words_and_gaps = ragged.binary_array(self.data, bounds)
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = ragged.concat_ranges(0, chunk_counts) << 3
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        chunks = uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        chunk_hashes = combine(chunks, remaining_bytes.view(np.uint64))
        return np.add.reduceat(
            chunk_hashes, ragged.lengths_to_offsets(chunk_counts)[:-1]
        )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIERS[0]
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def reduce_sliding_windows(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``merge``, by default to a hash.

    The span doubles at each step. The two halves merged in the last step may overlap, which is
    safe for hashes, minima and maxima.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values
