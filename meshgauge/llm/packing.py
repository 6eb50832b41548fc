"""Packing of tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the
partially filled windows at each fill level and places each document so as to minimize the sum of
the squared counts. This keeps gaps of every size available, so most documents soon find an exact
fit.

Each partition is packed independently, without a shuffle. Its documents are sorted by id, so a
task that is retried after an executor failure produces the same sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.llm.batches import Columns, map_partition
from meshgauge.llm.bpe import ENCODE_SLICE_BYTES, TOKEN_ID, Encoder, Vocabulary

_SEQUENCE_SCHEMA = (
    "sequence_id long, tokens binary, n_tokens long, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_SEQUENCES_PER_BATCH = 512


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> _Piece:
        """Return a slice, copied so that a buffered piece does not keep its document in memory."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


_Window = list[_Piece]


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        window: The sequence length in tokens.
        separator: The token id appended to each document.
        padding: The token id used to pad a sequence.
        min_fragment: The smallest gap to fill by splitting a document. Smaller gaps are padded.
        max_open_windows: Bounds a task's memory usage. When it is exceeded, open windows are
            flushed as they are at the end of a partition.
    """

    window: int = 1024
    separator: int = 0
    padding: int = 0
    min_fragment: int = 16
    max_open_windows: int = 16_384


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack the tokens of each ``doc_id``, followed by a separator, into sequences.

    A document longer than a window is split into full windows and its remainder is packed. Shorter
    documents are split only when open windows are flushed, as at the end of a partition: the
    emptiest ones are split to fill the gaps in the others. Every token is in exactly one piece.

    A null document is treated as empty and yields only its separator. Each row is a separate
    document regardless of its ``doc_id``. Other columns are ignored.

    Args:
        vocabulary: Used to tokenize ``text`` in the same worker. If omitted, ``docs`` must
            already have a ``tokens`` column.

    Returns:
        One row per sequence: a unique ``sequence_id``; the padded ``tokens``; ``n_tokens``,
        excluding padding; and its ``pieces``, each with ``doc_id``, ``start`` in the document,
        ``length``, the document's ``doc_tokens`` and ``offset`` in the sequence.
    """
    encoder = Encoder(vocabulary) if vocabulary else None
    input_col = "text" if encoder else "tokens"

    def iter_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes | None]]:
        for batch in batches:
            tokens = (encoder.encode(batch["text"]) if encoder else batch)["tokens"]
            yield from zip(batch["doc_id"].to_pylist(), (ids.as_py() for ids in tokens))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        indexed_sequences = (
            sequence
            for partition_id, group in groupby(
                batches, lambda batch: batch["partition"][0].as_py()
            )
            for sequence in enumerate(
                _pack_windows(iter_docs(group), rules), partition_id << 32
            )
        )
        while batch := list(islice(indexed_sequences, _SEQUENCES_PER_BATCH)):
            sequence_ids, windows = zip(*batch)
            yield {
                "sequence_id": sequence_ids,
                "tokens": list(map(partial(_pad_window, rules), windows)),
                "n_tokens": list(map(_fill_level, windows)),
                "pieces": list(map(_piece_layout, windows)),
            }

    partition_col = F.spark_partition_id().alias("partition")
    input_df = docs.select(F.col("doc_id").cast("long"), input_col, partition_col)
    sorted_df = input_df.sortWithinPartitions("doc_id", input_col)
    return map_partition(
        sorted_df, pack_partition, _SEQUENCE_SCHEMA, ENCODE_SLICE_BYTES
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``tokens``."""
    width = TOKEN_ID.itemsize
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).withColumn(
        "tokens",
        F.expr(f"substring(tokens, int(offset * {width} + 1), int(length * {width}))"),
    )


def best_fill_level(counts: np.ndarray, item_size: int) -> int:
    """Return the fill level at which adding an item minimizes the sum of squared counts.

    ``counts[level]`` is the number of open windows at each level from empty to full; empty and full
    windows are not counted. Ties go to the fullest window. A result of 0 means a new window.
    """
    source = counts[:-item_size]
    target = counts[item_size:]
    # At a level with n windows, removing one changes the sum by 1 - 2n and adding one by 1 + 2n.
    delta = 2 * (target - source + 1)
    delta[0] -= 1
    delta[-1] -= 1
    delta[1:][source[1:] == 0] = np.iinfo(delta.dtype).max
    return len(delta) - 1 - int(delta[::-1].argmin())


def _split_documents(
    documents: Iterable[tuple], rules: PackingConfig
) -> Iterator[_Piece]:
    separator_bytes = np.array([rules.separator], TOKEN_ID).tobytes()
    for doc_id, tokens in documents:
        ids = np.frombuffer((tokens or b"") + separator_bytes, TOKEN_ID)
        full_doc = _Piece(doc_id, len(ids), 0, ids)
        for start in range(0, len(ids), rules.window):
            yield full_doc.part(start, start + rules.window)


def _pack_windows(
    documents: Iterable[tuple], rules: PackingConfig
) -> Iterator[_Window]:
    open_windows = _OpenWindows(rules.window)
    for piece in _split_documents(documents, rules):
        yield from open_windows.put([*open_windows.take_best(len(piece.ids)), piece])
        if open_windows.size > rules.max_open_windows:
            *closed, emptiest = open_windows.close_all(rules.min_fragment)
            open_windows = _OpenWindows(rules.window)
            yield from [*closed, *open_windows.put(emptiest)]
    yield from open_windows.close_all(rules.min_fragment)


class _OpenWindows:
    """Partially filled windows indexed by fill level, with a count per level."""

    def __init__(self, window: int) -> None:
        self.size, self._window = 0, window
        self._counts = np.zeros(window + 1, np.int32)
        self._at_level: list[list[_Window]] = [[] for _ in range(window)]

    def take_best(self, length: int) -> _Window:
        """Pop the best window for a piece of the given length, which may be a new, empty one."""
        if not (level := best_fill_level(self._counts, length)):
            return []
        self._counts[level] -= 1
        self.size -= 1
        return self._at_level[level].pop()

    def put(self, pieces: _Window) -> list[_Window]:
        """Store a window as open, or return it if it is full."""
        if (level := _fill_level(pieces)) == self._window:
            return [pieces]
        self._at_level[level].append(pieces)
        self._counts[level] += 1
        self.size += 1
        return []

    def close_all(self, min_fragment: int) -> Iterator[_Window]:
        """Flush all open windows, filling gaps in the fullest with pieces from the emptiest."""
        pending = deque(pieces for windows in self._at_level for pieces in windows)
        while pending:
            pieces = pending.pop()
            while pending and (gap := self._window - _fill_level(pieces)) >= max(
                min_fragment, 1
            ):
                piece = pending[0].pop()
                pieces.append(piece.part(0, gap))
                if len(piece.ids) > gap:
                    pending[0].append(piece.part(gap))
                if not pending[0]:
                    pending.popleft()
            yield pieces


def _fill_level(pieces: _Window) -> int:
    return sum(len(piece.ids) for piece in pieces)


def _pad_window(rules: PackingConfig, pieces: _Window) -> bytes:
    padding = np.full(rules.window - _fill_level(pieces), rules.padding, TOKEN_ID)
    return b"".join([*(piece.ids for piece in pieces), padding])


def _piece_layout(pieces: _Window) -> list[tuple]:
    layout, offset = [], 0
    for piece in pieces:
        layout.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return layout
