"""Pre-tokenization for byte-level BPE: split texts into words that are merged independently.

The output matches the ByteLevel pre-tokenizer of the ``tokenizers`` library. Its regex depends
only on adjacent characters, so it can be vectorized over a whole batch:

- a word is a run of letters, digits, whitespace or other characters;
- the last whitespace character before a word is split from its run, and is prepended to the word
  if it is a space;
- an apostrophe at the start of a word is grouped with a following English contraction suffix.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from meshgauge.llm import ragged

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of the words in a batch of UTF-8 texts.

    Each occurrence of an added token is a single word and acts as a text boundary.
    """
    added_starts, added_lengths = _find_added_tokens(data, offsets, added_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate([offsets, added_starts, added_starts + added_lengths])
    ] = True

    char_classes = _classify_bytes(data)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _SPACE
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_prefix_space = precedes_word & (data[:-1] == ord(" "))
    is_word_start[:-2] |= is_prefix_space
    is_word_start[1:-1] &= ~is_prefix_space
    split_positions = np.flatnonzero(precedes_word & ~is_prefix_space)
    for _ in range(3):
        split_positions -= (data[split_positions] & 0xC0) == 0x80
    is_word_start[split_positions] = True

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    is_word_start[ragged.concat_ranges(added_starts + 1, added_lengths - 1)] = False
    return np.flatnonzero(is_word_start)


def _find_added_tokens(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Collection[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of added tokens in each text, matched leftmost-longest."""
    raw, spans = data.tobytes(), []
    if present := sorted(
        (token for token in added_tokens if token in raw), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in pairwise(offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(raw, start, end)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return starts, ends - starts


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_classes = _classify_code_points(range(128)).tobytes().ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), np.uint8)
    lookup_table[counts > 0] = _classify_code_points(np.flatnonzero(counts).tolist())
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii_idx] = np.repeat(lookup_table[code_points], byte_lengths)
    return char_classes


def _classify_code_points(code_points: Collection[int]) -> np.ndarray:
    """Classify code points by probing ``tokenizers``, so that results match its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": _LETTER, "1": _DIGIT, "!": _OTHER}

    def classify(char: str) -> int:
        matches = (
            char_class
            for probe, char_class in probes.items()
            if len(split(probe + char)) == 1
        )
        return next(matches, _SPACE)

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
