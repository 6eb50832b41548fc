"""Byte-level BPE encoding by speculation and verification, and decoding.

A token sequence is the BPE encoding of a word if and only if each token and each adjacent pair
re-encodes to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each
distinct word in a batch is therefore tokenized by greedy longest match first. All adjacent pairs
are verified in one vectorized pass, and only the words that fail fall back to standard BPE merging.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format
that training data loaders read. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, slice_batch, with_computed_columns
from meshgauge.llm.merges import MergeRules
from meshgauge.llm.pretokenize import word_offsets

TOKEN_ID = np.dtype("<u4")

# Bytes of text encoded per slice. Larger slices have fewer distinct words per byte.
ENCODE_SLICE_BYTES = 8 << 20
_WORDS_PER_BATCH = 1 << 14
# Greedy matching restarts after this many bytes of a word. Verification catches any wrong split.
_MAX_GUESS_LENGTH = 64

# Bytes that map to themselves in a tokenizer file. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        merges: One row of (left, right, merged) ids per merge rule, ordered by rank.
        added: The ids of the added tokens, which are matched before a text is split into words.
    """

    tokens: pa.Array
    merges: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, which only needs to exist on the driver.

        Raises:
            ValueError: If the file does not describe plain byte-level BPE.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} does not describe plain byte-level BPE")
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_bytes = dict(enumerate(non_printable, 0x100))
        ids = spec["model"]["vocab"]
        added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        by_id = {
            i: token.translate(to_bytes).encode("latin-1") for token, i in ids.items()
        }
        by_id |= {i: token for token, i in added.items()}
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        tokens = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary()
        )
        return cls(tokens, np.array(merges, np.int32).reshape(-1, 3), added)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding the token ids as ``tokens`` and their count as ``n_tokens``.

    The ids match the ``tokenizers`` library without special tokens, truncation or padding.
    Null text is treated as empty. Rows are encoded independently, and existing columns with the
    same names are replaced.
    """
    schema = "tokens binary, n_tokens long"
    return with_computed_columns(
        docs, ["text"], Encoder(vocabulary).encode, schema, ENCODE_SLICE_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``tokens`` into a ``decoded`` text column, replacing any column with that name.

    Null tokens decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD.
    """
    token_bytes = pa.concat_arrays(
        [vocabulary.tokens, pa.array([b""], pa.large_binary())]
    )

    def decode_batch(tokens: pa.Array) -> Columns:
        data, offsets = ragged.flat_bytes(tokens)
        ids = np.minimum(data.view(TOKEN_ID), len(token_bytes) - 1)
        text_bytes, token_offsets = ragged.flat_bytes(token_bytes.take(ids))
        texts = ragged.binary_array(
            text_bytes, token_offsets[offsets // TOKEN_ID.itemsize]
        )
        return {
            "decoded": [text.decode(errors="replace") for text in texts.to_pylist()]
        }

    return with_computed_columns(df, ["tokens"], decode_batch, "decoded string")


class Encoder:
    """Encodes batches of texts. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._rules = MergeRules(
            *vocabulary.merges.T.astype(np.int64), len(vocabulary.tokens)
        )
        single_bytes = ragged.binary_array(
            np.arange(256, dtype=np.uint8), np.arange(257)
        )
        self._byte_ids = (
            pc.index_in(single_bytes, vocabulary.tokens).to_numpy().astype(np.int64)
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Tokenize a batch, encoding each distinct word once. Other steps run on small slices."""
        chunks = [
            self._split(chunk["text"])
            for chunk in slice_batch(pa.record_batch({"text": texts}))
        ]
        words = pa.chunked_array([chunk.values for chunk in chunks], pa.binary())
        dict_encoded = words.dictionary_encode().combine_chunks()
        distinct_words = dict_encoded.dictionary
        indices = dict_encoded.indices
        encodings = pa.concat_arrays(
            self._encode_words(distinct_words.slice(start, _WORDS_PER_BATCH))
            for start in range(0, len(distinct_words) + 1, _WORDS_PER_BATCH)
        )
        encoded_chunks = []
        for chunk in chunks:
            chunk_indices = indices[: len(chunk.values)]
            indices = indices[len(chunk.values) :]
            ids, offsets = ragged.flat_bytes(encodings.take(chunk_indices))
            encoded_chunks.append(ragged.binary_array(ids, offsets[chunk.offsets]))
        tokens = pa.chunked_array(encoded_chunks, pa.large_binary()).combine_chunks()
        n_tokens = pc.divide(pc.binary_length(tokens), TOKEN_ID.itemsize)
        return {"tokens": tokens, "n_tokens": n_tokens}

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into a list of words."""
        data, text_offsets = ragged.flat_bytes(texts)
        offsets = word_offsets(data, text_offsets, self._vocabulary.added)
        words = ragged.binary_array(data, offsets).cast(pa.binary())
        return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Internally, a token is stored at its first byte's index."""
        data, offsets = ragged.flat_bytes(words)
        lengths = np.diff(offsets)
        token_at = self._guess(data, offsets)

        positions = np.flatnonzero(token_at >= 0)
        greedy_ids = token_at[positions]
        word_idx = ragged.owners(offsets)[positions]
        pairs = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        failed = np.zeros(len(words), bool)
        failed[
            word_idx[
                pairs[~self._rules.compatible(greedy_ids[pairs], greedy_ids[pairs + 1])]
            ]
        ] = True

        fallback_idx = ragged.concat_ranges(offsets[:-1][failed], lengths[failed])
        token_at[fallback_idx] = self._merge(
            data[fallback_idx], ragged.lengths_to_offsets(lengths[failed])
        )

        added = self._vocabulary.added
        added_idx = (
            pc.index_in(words, pa.array(added, pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        starts = offsets[:-1][added_idx >= 0]
        token_at[ragged.concat_ranges(starts, lengths[added_idx >= 0])] = -1
        token_at[starts] = np.array([*added.values()], np.int64)[
            added_idx[added_idx >= 0]
        ]

        is_token = token_at >= 0
        counts = ragged.sums(is_token, offsets)
        return ragged.binary_array(
            token_at[is_token].astype(TOKEN_ID), ragged.lengths_to_offsets(counts)
        )

    def _guess(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize all words at once by greedy longest match, from left to right."""
        n_chunks = -(-np.diff(offsets) // _MAX_GUESS_LENGTH)
        start = np.repeat(
            offsets[:-1], n_chunks
        ) + _MAX_GUESS_LENGTH * ragged.concat_ranges(0, n_chunks)
        end = np.minimum(start + _MAX_GUESS_LENGTH, np.repeat(offsets[1:], n_chunks))
        token_at = np.full(len(data), -1)
        while len(start):
            token_at[start], length = self._trie.longest_match(data, start, end)
            unfinished = start + length < end
            start = (start + length)[unfinished]
            end = end[unfinished]
        return token_at

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._rules.merge(self._byte_ids[data], offsets)

    @cached_property
    def _trie(self) -> _Trie:
        """The trie for greedy matching, restricted to tokens that encode to themselves."""
        ids = np.concatenate([self._byte_ids, self._vocabulary.merges[:, 2]])
        data, offsets = ragged.flat_bytes(self._vocabulary.tokens.take(ids))
        ids = ids[self._merge(data, offsets)[offsets[:-1]] == ids]
        return _Trie(self._vocabulary.tokens.take(ids), ids)


class _Trie:
    """A trie whose node ``n + 1`` is reached by the edge ``edges[n] = 256 * parent + byte``."""

    def __init__(self, tokens: pa.Array, ids: np.ndarray) -> None:
        data, offsets = ragged.flat_bytes(tokens)
        lengths = np.diff(offsets)
        node = np.zeros(len(ids), np.int64)
        levels, n_nodes = [], 1
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            child, edges = pd.factorize(
                256 * node[active] + data[offsets[active] + depth]
            )
            node[active] = n_nodes + child
            levels.append(edges)
            n_nodes += len(edges)
        self._edges = pd.Index(np.concatenate(levels))
        self._token = np.full(n_nodes, -1)
        self._token[node] = ids

    def longest_match(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and length of the longest token that prefixes each ``data[start:end]``."""
        token = np.empty_like(start)
        length = np.empty_like(start)
        active = np.arange(len(start))
        node = np.zeros_like(start)
        depth = 0
        while len(active):
            position = start[active] + depth
            node = self._edges.get_indexer(256 * node + data[position]) + 1
            depth += 1
            node_token = self._token[node]
            hits = np.flatnonzero(node_token >= 0)
            token[active[hits]], length[active[hits]] = node_token[hits], depth
            unfinished = np.flatnonzero((node > 0) & (position + 1 < end[active]))
            active = active[unfinished]
            node = node[unfinished]
        return token, length


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(o) for token in spec["added_tokens"] for o in token_options
        )
    )
