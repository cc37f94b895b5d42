"""Test multi-index hashing against brute-force Hamming search."""

import numpy as np
import pytest

from gaugeworks.llm.__main__ import main
from gaugeworks.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.corpus import read_stored_rows

CODE_SCHEMA = "vec_id long, code binary"


def brute_force_top_k(queries, corpus, k):
    results = []
    for query_id, query_code in queries:
        distances = (
            (int.from_bytes(query_code) ^ int.from_bytes(c)).bit_count()
            for _, c in corpus
        )
        nearest = sorted(zip(distances, (vec_id for vec_id, _ in corpus)))[:k]
        results += [
            (query_id, vec_id, distance, rank)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return sorted(results)


def make_clustered_codes(n_codes, n_bytes):
    rng = np.random.default_rng(n_bytes)
    centres = rng.integers(0, 256, (n_codes // 20 + 1, n_bytes), np.uint8)
    noise = np.packbits(rng.random((n_codes, 8 * n_bytes)) < 0.03, axis=1)
    return rng.choice(centres, n_codes) ^ noise


@pytest.mark.parametrize(
    "n_codes, n_bytes, k", [(3000, 8, 30), (500, 1, 9), (800, 33, 5), (2, 8, 9)]
)
def test_index_returns_exact_nearest_neighbours(n_codes, n_bytes, k):
    codes = make_clustered_codes(n_codes, n_bytes)
    query_codes = np.vstack([codes[:40], ~codes[:10]])
    distance_matrix = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    query_indices, row_indices, distances = MultiIndex(codes).nearest(query_codes, k)
    assert (
        row_indices.tolist()
        == np.argsort(distance_matrix, kind="stable")[:, :k].ravel().tolist()
    )
    assert (distances == distance_matrix[query_indices, row_indices]).all()


def test_index_verifies_few_candidates_for_close_neighbours():
    class CountingMultiIndex(MultiIndex):
        verified = 0

        def _verify(self, best, query_codes, query_indices, row_indices, probe):
            self.verified += len(row_indices)
            super()._verify(best, query_codes, query_indices, row_indices, probe)

    codes = make_clustered_codes(50_000, 8)
    index = CountingMultiIndex(codes)
    index.nearest(codes[:100], 5)
    assert index.verified < 0.01 * 100 * len(codes)


def test_matches_brute_force_with_shards_blocks_and_duplicate_codes(spark):
    codes = [code.tobytes() for code in make_clustered_codes(900, 8)]
    corpus = list(enumerate(codes + codes[:1] * 450, -100))
    queries = corpus[::25]
    input_dfs = (spark.createDataFrame(rows, CODE_SCHEMA) for rows in (queries, corpus))
    result_df = find_nearest_codes(*input_dfs, k=7, shard_size=200, block_size=20)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, corpus, 7
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\xff"),
        (None, b"\x00"),
        (3, None),
        (4, b""),
    ]
    codes_df = spark.createDataFrame(
        [(*row, 5, 6) for row in rows], f"{CODE_SCHEMA}, id int, shard int"
    )
    actual = sorted(map(tuple, find_nearest_codes(codes_df, codes_df).collect()))
    assert actual == [(1, 1, 0, 1), (1, 2, 8, 2), (2, 1, 8, 2), (2, 2, 0, 1)]
    assert find_nearest_codes(codes_df, codes_df.limit(0)).collect() == []
    assert find_nearest_codes(codes_df.limit(0), codes_df).collect() == []
    with pytest.raises(ValueError, match="same length"):
        find_nearest_codes(codes_df, spark.createDataFrame([(1, b"ab")], CODE_SCHEMA))


def test_sign_code_handles_nulls_nans_and_empty_vectors(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0], [], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    codes = [
        row[0] for row in vectors_df.select(sign_code(vectors_df.vector)).collect()
    ]
    assert codes == [b"\x84\x80", None, None]


def test_job_has_full_recall(spark, corpus_dir, tmp_path):
    rows = read_stored_rows(corpus_dir, "embeddings")
    corpus = [
        (r["vec_id"], np.packbits(np.array(r["embedding"]) > 0).tobytes()) for r in rows
    ]
    expected = brute_force_top_k(
        [row for row in corpus if row[0] % 20 == 0], corpus, 10
    )
    main(["neighbours", corpus_dir, f"{tmp_path}/found"])
    assert (
        sorted(map(tuple, spark.read.parquet(f"{tmp_path}/found").collect()))
        == expected
    )
