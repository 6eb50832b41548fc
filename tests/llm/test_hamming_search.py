"""Test Hamming nearest-neighbour search against a brute-force reference."""

import random

import numpy as np
import pytest

from meshgauge.llm import queries
from meshgauge.llm.hamming_search import MultiIndex, nearest_codes, sign_codes
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import collect_rows


def brute_force_nearest(corpus, query_codes, k):
    corpus_bits = {vec_id: int.from_bytes(code, "big") for vec_id, code in corpus}
    neighbours = []
    for query_id, code in sorted(query_codes):
        query_bits = int.from_bytes(code, "big")
        ranked = sorted(
            ((query_bits ^ bits).bit_count(), vec_id)
            for vec_id, bits in corpus_bits.items()
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def make_codes_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, code binary")


@pytest.mark.parametrize(
    ("n_rows", "n_bytes"), [(1, 1), (7, 8), (300, 2), (2000, 8), (500, 17)]
)
def test_index_is_exact_within_search_radius(n_rows, n_bytes):
    rng = np.random.default_rng(1)
    corpus, query_codes = (
        rng.integers(0, 256, (n, n_bytes), np.uint8) for n in (n_rows, 20)
    )
    expected = brute_force_nearest(
        enumerate(map(bytes, corpus)), enumerate(map(bytes, query_codes)), 10
    )
    for radius in (3 * n_bytes, 8 * n_bytes):
        actual = list(zip(*MultiIndex(corpus).search(query_codes, 10, radius)))
        assert actual == [
            (query, dist, row) for query, _, row, dist in expected if dist <= radius
        ]


def test_search_stops_early_when_neighbours_are_close(monkeypatch):
    corpus = np.random.default_rng(2).integers(0, 256, (50_000, 8), np.uint8)
    corpus[1] = corpus[0] ^ np.array([1, 0, 0, 4, 0, 0, 0, 0], np.uint8)
    original_probe = MultiIndex._probe
    probed_rows = []

    def probe_spy(*args):
        query, row = original_probe(*args)
        probed_rows.extend(row)
        return query, row

    monkeypatch.setattr(MultiIndex, "_probe", probe_spy)
    assert list(zip(*MultiIndex(corpus).search(corpus[:1], 2, 64))) == [
        (0, 0, 0),
        (0, 2, 1),
    ]
    assert len(probed_rows) < 30


def test_sharded_and_blocked_search_is_exact_with_skewed_codes(spark):
    rng = random.Random(3)
    hot_code = rng.randbytes(4)
    corpus = [
        (n, hot_code if n % 3 == 0 else rng.randbytes(4)) for n in range(-600, 2400)
    ]
    query_codes = corpus[::50]
    actual = nearest_codes(
        make_codes_df(spark, corpus),
        make_codes_df(spark, query_codes),
        shard_rows=300,
        block_rows=25,
    )
    assert collect_rows(actual) == brute_force_nearest(corpus, query_codes, 10)


def test_handles_nulls_duplicates_short_codes_and_conflicting_columns(spark):
    rows = [(1, [1.0, -1.0]), (1, [1.0, -1.0]), (2, [None, float("nan"), *[2.0] * 7])]
    rows += [(3, None), (4, []), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes_df = sign_codes(
        with_conflicting_columns(vectors, "code", "shard", "distance")
    )
    expected = [(1, 1, 1, 0), (1, 2, 2, 8), (2, 1, 2, 0), (2, 2, 1, 8)]
    assert collect_rows(nearest_codes(codes_df, codes_df)) == expected


def test_empty_corpus_or_queries_return_no_neighbours(spark):
    one_row_df = make_codes_df(spark, [(1, b"x")])
    empty_df = make_codes_df(spark, [])
    assert (
        nearest_codes(empty_df, one_row_df).isEmpty()
        and nearest_codes(one_row_df, empty_df).isEmpty()
    )


def test_query_has_full_recall(spark, large_snapshot):
    embeddings = queries.read_table(spark, large_snapshot, "embeddings")
    vectors = collect_rows(embeddings, "vec_id", "embedding")
    corpus = [
        (vec_id, bytes(np.packbits(np.array(vector) > 0))) for vec_id, vector in vectors
    ]
    expected = brute_force_nearest(
        corpus, [row for row in corpus if row[0] % 100 == 0], 10
    )
    assert collect_rows(queries.hamming_neighbours(spark, large_snapshot)) == expected
