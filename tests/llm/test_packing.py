"""Test sequence packing: no lost or duplicated tokens, low padding and the sum-of-squares rule."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from meshgauge.llm import bpe, queries
from meshgauge.llm.packing import PackingConfig, best_fill_level, pack, explode_pieces
from tests.llm.corpus import collect_records, with_conflicting_columns
from tests.support.results import executed_plan, collect_rows


def make_tokens_df(spark, rows):
    rows = [
        (doc_id, ids and np.array(ids, "<u4").tobytes() or None) for doc_id, ids in rows
    ]
    return spark.createDataFrame(rows, "doc_id long, tokens binary").coalesce(1)


def unpack_token_ids(tokens):
    return np.frombuffer(tokens, "<u4").tolist()


def test_best_fill_level_minimizes_sum_of_squares():
    def placement_cost(level):
        new_counts = counts.copy()
        new_counts[level] -= 1
        new_counts[level + size] += 1
        return (new_counts[1:-1] ** 2).sum(), -level

    rng = np.random.default_rng(1)
    for _ in range(2000):
        counts, size = np.array([0, *rng.integers(0, 4, 9), 0]), rng.integers(1, 10)
        candidate_levels = [
            0,
            *(level for level in range(1, 11 - size) if counts[level]),
        ]
        assert best_fill_level(counts, size) == min(
            candidate_levels, key=placement_cost
        )


def test_documents_with_complementary_lengths_are_not_split(spark):
    lengths = [6, 7, 6, 4, 3, 4]
    docs = make_tokens_df(
        spark, [(n, [1] * (length - 1)) for n, length in enumerate(lengths)]
    )
    sequences = pack(docs, rules=PackingConfig(window=10))
    assert collect_rows(sequences, "pieces.length") == [([6, 4],), ([6, 4],), ([7, 3],)]


@pytest.mark.parametrize("max_open_windows", [5, 10_000])
def test_every_token_is_packed_exactly_once(spark, max_open_windows):
    rng = random.Random(2)
    lengths = [0, 62, 63, 64, 127, 30_000]
    lengths += [int(rng.lognormvariate(3.3, 0.7)) for _ in range(1500)]
    rows = [
        (n, rng.choices(range(1, 70_000), k=length)) for n, length in enumerate(lengths)
    ]
    config = PackingConfig(
        window=64, padding=9, min_fragment=3, max_open_windows=max_open_windows
    )
    packed = pack(make_tokens_df(spark, rows).repartition(3), rules=config)
    sequences = collect_records(packed.coalesce(1), "sequence_id")

    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence["tokens"]), 0
        for piece in sequence["pieces"]:
            assert (piece["offset"], piece["doc_tokens"]) == (
                offset,
                lengths[piece["doc_id"]] + 1,
            )
            tokens_by_doc[piece["doc_id"]] += enumerate(
                ids[offset:][: piece["length"]], piece["start"]
            )
            offset += piece["length"]
        assert offset == sequence["n_tokens"] and ids[offset:] == [9] * (64 - offset)
    assert all(
        sorted(tokens_by_doc[doc_id]) == list(enumerate([*ids, 0]))
        for doc_id, ids in rows
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(lengths) + len(lengths) > 0.99 * 64 * len(sequences)


def test_packing_is_independent_of_input_order(spark):
    rng = random.Random(3)
    rows = [
        (n // 2, rng.choices(range(1, 99), k=rng.randrange(40))) for n in range(200)
    ]
    config = PackingConfig(window=32)
    forward_df, reversed_df = (
        pack(make_tokens_df(spark, rows[::step]), rules=config) for step in (1, -1)
    )
    assert collect_rows(forward_df) == collect_rows(reversed_df)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs = make_tokens_df(spark, [(1, [5]), (1, [5]), (2, None), (None, [6])])
    pieces = explode_pieces(
        pack(with_conflicting_columns(docs, "pieces", "offset", "sequence_id"))
    )
    actual = Counter(
        (row["doc_id"], *unpack_token_ids(row["tokens"]))
        for row in collect_records(pieces)
    )
    assert actual == {(1, 5, 0): 2, (2, 0): 1, (None, 6, 0): 1}
    assert pack(make_tokens_df(spark, [])).isEmpty()


def test_query_checksums_each_piece_without_shuffle(spark, medium_snapshot):
    docs = queries.read_table(spark, medium_snapshot, "documents")
    encoded = dict(
        collect_rows(
            bpe.encode(docs, queries.load_standard_vocabulary()), "doc_id", "tokens"
        )
    )
    result = queries.packed_pieces(spark, medium_snapshot)
    pieces = result.toPandas()
    for piece in pieces.itertuples():
        tokens = encoded[piece.doc_id] + bytes(4)
        assert piece.ids_crc32 == zlib.crc32(
            tokens[4 * piece.start :][: 4 * piece.length]
        )
    assert pieces.length.sum() == sum(
        len(tokens) // 4 + 1 for tokens in encoded.values()
    )
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()
    assert "Exchange" not in executed_plan(result)
