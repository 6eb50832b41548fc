"""Remove passages that occur in an earlier document, using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003) assigns every window of ``min_words`` words an anchor: its
   word n-gram with the lowest hash. Identical windows select the same anchor, and adjacent
   windows usually share one, so only about one position in twenty is indexed.
2. Each occurrence of an anchor is joined only with that anchor's earliest occurrence. This yields
   one seed per occurrence, regardless of how many documents share a passage.
3. Each seed is extended word by word in both directions, within the windows that selected it.
   Matches of at least ``min_words`` words are kept, and adjacent ones merge into maximal repeats.
4. A window that extends past its seed's match may still duplicate a document other than the
   earliest. The window in that document is then unmatched too, so unmatched windows are joined
   with each other as full-length anchors. This makes the result exact, barring 64-bit hash
   collisions.

Texts are joined in bounded-length segments, so a long document with many sources is not shuffled
in full for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshgauge.llm import ragged
from meshgauge.llm.batches import Columns, map_slices, with_computed_columns
from meshgauge.llm.columns import unique_name
from meshgauge.llm.words import WordSpans, reduce_sliding_windows
from meshgauge.operators.joins import lookup, prefilter_by_bitmap
from meshgauge.session import ScratchTables, save_table

# The version is a checksum of the text that distinguishes different rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SEGMENT_KEY = [*_DOCUMENT_KEY, "segment"]
_SOURCE_SEGMENT_KEY = [f"source_{name}" for name in _SEGMENT_KEY]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Match threshold and search parameters for substring deduplication.

    Attributes:
        min_words: The minimum length of a removed passage. No other setting affects the result.
        anchor_words: The anchor length. Shorter anchors mean a smaller index but more chance matches.
        segment_windows: The number of windows per segment.
    """

    min_words: int = 50
    anchor_words: int = 12
    segment_windows: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("an anchor must fit into the shortest passage")


def remove_duplicate_substrings(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    A word is removed, with its trailing whitespace, if it lies in a window of ``search.min_words``
    words that also occurs in such a document's input text. All other text is unchanged, and null
    texts stay null. Rows with the same id are not deduplicated against each other, so duplicate
    rows get identical results. Rows with a null id are excluded from matching.

    Returns:
        The rows with the deduplicated ``text``, the original ``n_words``, ``n_removed``, and the
        maximal ``repeats`` as half-open word ranges. Existing columns of these names are replaced.
    """
    doc_id_col, version_col, spans, deduped_col = (unique_name() for _ in range(4))
    duplicate_spans = _find_duplicate_spans(docs, search).toDF(
        doc_id_col, version_col, spans
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.hash("text") == F.col(version_col)
    )
    docs_with_spans = docs.join(duplicate_spans, join_condition, "left")
    schema = (
        f"{deduped_col} string, n_words long, n_removed long, repeats {_SPANS_SCHEMA}"
    )
    return (
        with_computed_columns(
            docs_with_spans,
            ["text", spans],
            partial(_remove_spans, deduped_col),
            schema,
        )
        .withColumn("text", F.col(deduped_col))
        .drop(doc_id_col, version_col, spans, deduped_col)
    )


def _find_duplicate_spans(docs: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Return the duplicate word ranges of each document that has any. Ranges may overlap."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        anchors = scratch.save(
            map_slices(
                texts,
                partial(_winnow, search),
                "anchor long, doc_id long, version int, segment int, position int, "
                "first_window int, n_windows int",
            )
        )
        pairs = scratch.save(_seeds_by_pair(anchors), replacing=anchors)
        segments = scratch.save(
            _segments(texts, scratch.save(_required_segments(pairs)), search)
        )
        extended = scratch.save(
            map_slices(
                pairs.join(segments, _SEGMENT_KEY)
                .join(
                    segments.toDF(*_SOURCE_SEGMENT_KEY, "source_words"),
                    _SOURCE_SEGMENT_KEY,
                )
                .selectExpr(
                    *_SEGMENT_KEY,
                    "source_doc_id < doc_id",
                    "seeds",
                    "words",
                    "source_words",
                ),
                partial(_extend_seeds, search),
                f"doc_id long, version int, matches {_SPANS_SCHEMA}, "
                "unmatched array<struct<anchor: long, window: long, start: long>>",
            ),
            replacing=segments,
        )
        matches = extended.select(*_DOCUMENT_KEY, F.inline("matches"))
        unmatched = extended.select(*_DOCUMENT_KEY, F.inline("unmatched"))
        return save_table(
            matches.union(_find_duplicate_windows(unmatched, search))
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )


def _winnow(
    search: SubstringDedupConfig, ids: pa.Array, versions: pa.Array, texts: pa.Array
) -> Columns:
    """Return each anchor and the run of windows that selected it, in segment-relative positions."""
    words = WordSpans.of(texts)
    ngram_hashes = reduce_sliding_windows(words.hashes(), search.anchor_words)
    # Pack the position into the low 32 bits so the minimum key gives the leftmost lowest hash.
    position_mask = np.uint64(0xFFFFFFFF)
    keys = (ngram_hashes & ~position_mask) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    window_starts = words.window_starts(search.min_words)
    min_keys = reduce_sliding_windows(
        keys, search.min_words - search.anchor_words + 1, np.minimum
    )[window_starts]
    anchor_positions = (min_keys & position_mask).view(np.int64)

    text_idx = ragged.owners(words.offsets)[window_starts]
    segment, offset_in_segment = np.divmod(
        window_starts - words.offsets[text_idx], search.segment_windows
    )
    runs = ragged.run_offsets(anchor_positions, segment)
    run_starts = runs[:-1]
    return {
        "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
        "doc_id": ids.take(text_idx[run_starts]),
        "version": versions.take(text_idx[run_starts]),
        "segment": segment[run_starts],
        "position": offset_in_segment[run_starts]
        + anchor_positions[run_starts]
        - window_starts[run_starts],
        "first_window": offset_in_segment[run_starts],
        "n_windows": np.diff(runs),
    }


def _seeds_by_pair(anchors: DataFrame) -> DataFrame:
    """Join each anchor to its earliest occurrence and collect the ``seeds`` per segment pair."""
    earliest = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.struct(*_SEGMENT_KEY, "position")).alias("first"),
            F.max("doc_id").alias("last"),
        )
        .filter("first.doc_id < last")
        .select("anchor", "first.*")
        .toDF("anchor", *_SOURCE_SEGMENT_KEY, "source_position")
    )
    is_earliest = F.struct(*_SEGMENT_KEY, "position") == F.struct(
        *_SOURCE_SEGMENT_KEY, "source_position"
    )
    seed = F.struct(
        "anchor", "first_window", "n_windows", "position", "source_position"
    )
    return (
        lookup(anchors, earliest, ["anchor"])
        .filter(~is_earliest)
        .groupBy(*_SEGMENT_KEY, *_SOURCE_SEGMENT_KEY)
        .agg(F.collect_set(seed).alias("seeds"))
    )


def _required_segments(pairs: DataFrame) -> DataFrame:
    segment_keys = pairs.select(*_SEGMENT_KEY).union(pairs.select(*_SOURCE_SEGMENT_KEY))
    return segment_keys.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("segment").alias("wanted")
    )


def _segments(
    texts: DataFrame, required: DataFrame, search: SubstringDedupConfig
) -> DataFrame:
    """Extract the ``words`` covered by the windows of each required segment."""

    def extract_segments(
        ids: pa.Array, versions: pa.Array, batch: pa.Array, segment_ids: pa.Array
    ) -> Columns:
        words = WordSpans.of(batch)
        text_idx = segment_ids.value_parent_indices().to_numpy()
        segment = segment_ids.flatten().to_numpy()
        first_word = (
            words.offsets[text_idx] + segment.astype(np.int64) * search.segment_windows
        )
        length = search.segment_windows + search.min_words - 1
        last_word = np.minimum(first_word + length, words.offsets[text_idx + 1]) - 1
        byte_ranges = zip(words.starts[first_word], words.ends[last_word])
        return {
            "doc_id": ids.take(text_idx),
            "version": versions.take(text_idx),
            "segment": segment,
            "words": [words.data[start:end].tobytes() for start, end in byte_ranges],
        }

    required_texts = prefilter_by_bitmap(texts, required, "doc_id").join(
        required, _DOCUMENT_KEY
    )
    schema = "doc_id long, version int, segment int, words binary"
    return map_slices(
        required_texts.dropDuplicates(_DOCUMENT_KEY), extract_segments, schema
    )


def _extend_seeds(
    search: SubstringDedupConfig,
    ids: pa.Array,
    versions: pa.Array,
    segments: pa.Array,
    source_is_earlier: pa.Array,
    seeds: pa.Array,
    texts: pa.Array,
    source_texts: pa.Array,
) -> Columns:
    """Return matches of at least ``min_words`` words and unmatched windows per segment pair."""
    target = WordSpans.of(texts)
    source = WordSpans.of(source_texts)
    target_hashes = target.hashes()
    source_hashes = source.hashes()
    pair_idx = seeds.value_parent_indices().to_numpy()
    anchor, first_window, n_windows, position, source_position = (
        field.to_numpy() for field in seeds.flatten().flatten()
    )
    target_idx = target.offsets[pair_idx] + position
    source_idx = source.offsets[pair_idx] + source_position

    def count_matching_words(
        initial_shift: int, step: int, max_words: np.ndarray
    ) -> np.ndarray:
        """Count the consecutive words that match between each seed and its source."""
        count = np.zeros(len(pair_idx), np.int64)
        active = np.flatnonzero(max_words > 0)
        while len(active):
            shift = initial_shift + step * count[active]
            is_equal = (
                target_hashes[target_idx[active] + shift]
                == source_hashes[source_idx[active] + shift]
            )
            active = active[is_equal]
            count[active] += 1
            active = active[count[active] < max_words[active]]
        return count

    max_forward = first_window + n_windows + search.min_words - 1 - position
    start = position - count_matching_words(
        -1, -1, np.minimum(position - first_window, source_position)
    )
    end = position + count_matching_words(
        0, 1, np.minimum(max_forward, source.counts[pair_idx] - source_position)
    )

    seed_idx = ragged.owners(ragged.lengths_to_offsets(n_windows))
    window_starts = ragged.concat_ranges(first_window, n_windows)
    is_unmatched = (window_starts < start[seed_idx]) | (
        window_starts + search.min_words > end[seed_idx]
    )
    seed_idx = seed_idx[is_unmatched]
    window_starts = window_starts[is_unmatched]
    window_hashes = reduce_sliding_windows(target_hashes, search.min_words)[
        target.offsets[pair_idx[seed_idx]] + window_starts
    ]

    is_duplicate = (end - start >= search.min_words) & np.asarray(source_is_earlier)[
        pair_idx
    ]
    first_word = target.offsets[pair_idx][is_duplicate]
    is_matched = ragged.covered(
        first_word + start[is_duplicate], first_word + end[is_duplicate], len(target)
    )
    row_idx, start, end = _maximal_runs(is_matched, target.offsets)
    segment_starts = segments.to_numpy().astype(np.int64) * search.segment_windows
    return {
        "doc_id": ids,
        "version": versions,
        "matches": _build_struct_lists(
            row_idx,
            len(ids),
            start=segment_starts[row_idx] + start,
            end=segment_starts[row_idx] + end,
        ),
        "unmatched": _build_struct_lists(
            pair_idx[seed_idx],
            len(ids),
            anchor=anchor[seed_idx],
            window=window_hashes.view(np.int64),
            start=segment_starts[pair_idx[seed_idx]] + window_starts,
        ),
    }


def _find_duplicate_windows(
    windows: DataFrame, search: SubstringDedupConfig
) -> DataFrame:
    join_key = ["anchor", "window"]
    doc_id_bounds = windows.groupBy(*join_key).agg(
        F.expr("min(doc_id) first"), F.expr("max(doc_id) last")
    )
    return (
        lookup(windows, doc_id_bounds.filter("first < last"), join_key)
        .filter("first < doc_id")
        .selectExpr(*_DOCUMENT_KEY, "start", f"start + {search.min_words} AS end")
    )


def _remove_spans(output_col: str, texts: pa.Array, spans: pa.Array) -> Columns:
    words = WordSpans.of(texts)
    first_word = words.offsets[spans.value_parent_indices().to_numpy()]
    starts, ends = (
        first_word + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = ragged.covered(starts, ends, len(words))
    text_idx, start, end = _maximal_runs(is_removed, words.offsets)

    byte_starts = words.starts[words.offsets[text_idx] + start]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[text_idx] + end
    ]
    byte_ends = np.minimum(next_word_starts, words.byte_offsets[text_idx + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).flat, [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(text_idx, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )
    deduped = ragged.binary_array(
        words.data[keep_mask],
        words.byte_offsets - ragged.lengths_to_offsets(removed_bytes),
    )
    return {
        output_col: deduped.take(
            pa.array(np.arange(len(texts)), mask=np.asarray(texts.is_null()))
        ),
        "n_words": words.counts,
        "n_removed": ragged.sums(is_removed, words.offsets),
        "repeats": _build_struct_lists(text_idx, len(texts), start=start, end=end),
    }


def _maximal_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the list index and list-relative start and end of each run of true values."""
    list_idx = ragged.owners(offsets)
    runs = ragged.run_offsets(mask, list_idx)
    starts = runs[:-1][mask[runs[:-1]]]
    ends = runs[1:][mask[runs[:-1]]]
    return (
        list_idx[starts],
        starts - offsets[list_idx[starts]],
        ends - offsets[list_idx[starts]],
    )


def _build_struct_lists(
    row_idx: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.Array:
    """Build one list of structs per row. Elements must be sorted by ``row_idx``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)), structs
    )
