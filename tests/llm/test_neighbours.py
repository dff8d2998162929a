import numpy as np
import pytest

from hazeline.llm import neighbours
from hazeline.llm.hamming import HammingIndex, hamming_distances
from hazeline.llm.neighbours import BinaryEncoder, nearest_neighbours
from hazeline.operators.frames import create_local_df

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors: dict[int, np.ndarray], query_ids, k=10) -> float:
    """Return recall@k, asserting that each query has ``k`` correctly ranked rows with exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = {
            i: np.linalg.norm(v - vectors[query_id])
            for i, v in vectors.items()
            if i != query_id
        }
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(distances, key=lambda i: (distances[i], i))[:k])
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize("n_codes", [1, 300, 5000])
@pytest.mark.parametrize("n_words", [1, 2])
def test_hamming_radius_search_matches_brute_force(n_codes, n_words):
    rng = np.random.default_rng(1)
    sparse_bits = (
        rng.random((n_codes + 5, 64 * n_words)) < rng.random((n_codes + 5, 1)) / 2
    )
    queries, codes = np.split(np.packbits(sparse_bits, axis=1).view(np.uint64), [5])
    index = HammingIndex(codes)
    for radius in (0, 1, 3, 7, 8, 20, 31, 64 * n_words):
        expected = np.nonzero(
            hamming_distances(queries[:, None], codes[None]) <= radius
        )
        assert np.array_equal(index.within(queries, radius), expected)


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(12, 64))[rng.integers(12, size=600)] + 0.3 * rng.normal(
        size=(600, 64)
    )
    encoder = BinaryEncoder.fit(sample, 64, 10)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert encoder.rotation.T @ encoder.rotation == pytest.approx(np.eye(64), abs=1e-9)
    centred = sample - encoder.centre
    assert (
        np.abs(centred @ encoder.rotation).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


def test_recall_with_many_blocks_small_training_sample_and_duplicates(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 32)) + 5
    vectors[::3] = vectors[0]
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results = nearest_neighbours(
        vectors_df, queries_df, max_fit_rows=400, block_rows=40
    ).collect()
    assert compute_recall(results, dict(enumerate(vectors)), range(0, 3000, 50)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 150] == list(
        range(0, 30, 3)
    )
    assert sorted(results) == sorted(
        nearest_neighbours(vectors_df, queries_df, max_fit_rows=400).collect()
    )


def test_narrows_radius_for_tight_clusters_and_retries_outlier_query(
    spark, monkeypatch
):
    def spy_search(blocks, queries, margin):
        margins.append(margin)
        return original_search(blocks, queries, margin)

    margins = []
    original_search = neighbours._PartitionedVectors.search
    monkeypatch.setattr(neighbours._PartitionedVectors, "search", spy_search)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(100, 32)), 20, axis=0) + 0.05 * rng.normal(
        size=(2000, 32)
    )
    vectors[0] = rng.normal(size=32)
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), max_fit_rows=200
    ).collect()
    assert compute_recall(results, dict(enumerate(vectors)), range(0, 2000, 50)) >= 0.9
    _, narrowed_margin, retry_margin = margins
    assert narrowed_margin < -10 and retry_margin == 0


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [-3.0, 3.0]),
        (None, [1.0, 0.1]),
    ]
    vectors_df = create_local_df(
        spark, rows + list(enumerate(invalid_vectors, 10)), SCHEMA
    ).selectExpr("*", "0 AS rank", "0 AS vector")
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, results)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 5.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows = [(1, [1.0]), (2, [3.0]), (3, [4.0]), (4, [1.0, 1.0]), (5, [4.0, 5.0])]
    vectors_df = create_local_df(spark, rows, SCHEMA)
    results = (
        nearest_neighbours(vectors_df, vectors_df, k=1)
        .select("query_id", "vec_id", "score")
        .collect()
    )
    assert sorted(map(tuple, results)) == [
        (1, 2, 2.0),
        (2, 3, 1.0),
        (3, 2, 1.0),
        (4, 5, 5.0),
        (5, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = create_local_df(spark, rows, SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []
