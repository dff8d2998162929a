import numpy as np
import pytest
from hazeline.llm.model_files import load_model, save_model
from hazeline.llm.whitening import Centre, Whitening, fit_whitening, whiten
from hazeline.operators.frames import create_local_df

VECTORS = np.random.default_rng(0).normal(size=(60, 5)) @ np.random.default_rng(
    1
).normal(size=(5, 5))


def table(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def reference_whitening(
    vectors: np.ndarray, train_vectors: np.ndarray, n_components: int
):
    """Return whitened vectors, deviations and explained variance ratios, using one SVD without deduplicating rows."""
    x, x_train = (
        np.floor(64 * matrix).astype(np.int64) + 1_000_000
        for matrix in (vectors, train_vectors)
    )
    _, singular_values, components = np.linalg.svd(
        (x_train - x_train.mean(axis=0)) / len(x_train) ** 0.5, full_matrices=False
    )
    whitened = ((x - x_train.mean(axis=0)) @ components.T / singular_values)[
        :, :n_components
    ]
    deviations = ((len(x_train) * x.astype(object) - x_train.sum(axis=0)) ** 2).sum(
        axis=1
    )
    return (
        whitened,
        deviations.tolist(),
        (singular_values**2 / np.sum(singular_values**2))[:n_components],
    )


def assert_equal_up_to_sign(actual: np.ndarray, expected: np.ndarray):
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-7
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_reference_with_heavily_duplicated_vector(
    spark, no_broadcasts, count_copies
):
    vectors = np.vstack([VECTORS, np.tile(VECTORS[0], (200, 1)), VECTORS[:9]])
    rows = sorted(
        whiten(
            table(spark, enumerate(vectors.tolist())), 3, count_copies=count_copies
        ).collect()
    )
    train_vectors = vectors if count_copies else VECTORS
    whitened, deviations, explained_variance_ratio = reference_whitening(
        vectors, train_vectors, 3
    )
    assert_equal_up_to_sign(np.array([row.whitened for row in rows]), whitened)
    assert [row.deviation for row in rows] == deviations
    assert all(
        row.n == len(train_vectors) and row.identity_error < 1e-12 for row in rows
    )
    assert rows[0].explained == pytest.approx(explained_variance_ratio)


def test_handles_invalid_and_degenerate_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1e300, 1.0],
    ]
    collinear_rows = [
        (None, [0.0, 0.0]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [0.001, 0.0]),
    ]
    rows = [
        *collinear_rows,
        (2, []),
        (3, [1.0, 2.0, 3.0]),
        *[(9, vector) for vector in invalid_vectors],
    ]
    actual = whiten(
        table(spark, rows).selectExpr(
            "*", "1 AS x", "2 AS id", "3 AS whitened", "4 AS n"
        )
    ).collect()
    rounded = [
        (row.vec_id, np.round(row.whitened, 9).tolist(), row.n, row.deviation)
        for row in actual
    ]
    deviation = 2 * (4 * 32) ** 2
    expected = [
        (None, [-1.0], 4, deviation),
        (1, [-1.0], 4, deviation),
        *[(1, [1.0], 4, deviation)] * 2,
        (2, [], 1, 0),
        (3, [], 1, 0),
    ]
    assert sorted(rounded, key=repr) == sorted(expected, key=repr)
    assert whiten(table(spark, [])).dtypes == whiten(table(spark, [(1, None)])).dtypes
    assert whiten(table(spark, [])).columns == list(actual[0].asDict())


@pytest.mark.parametrize("count_copies", [True, False])
def test_saved_model_whitens_new_vectors(spark, tmp_path, count_copies):
    train_vectors = np.vstack([VECTORS[:40], VECTORS[:5]])
    new_vectors = 3 * VECTORS[40:]
    model_path = f"{tmp_path}/whitening.json"
    edge_case_rows = [(None, None), (1, []), (2, [1.0, 2.0])]
    train_df = table(spark, [*enumerate(train_vectors.tolist()), *edge_case_rows])
    save_model(
        spark,
        fit_whitening(train_df.drop("vec_id"), 3, count_copies=count_copies, origin=0),
        model_path,
    )
    model = load_model(spark, Whitening, model_path)

    actual = sorted(
        whiten(table(spark, enumerate(new_vectors.tolist())), fitted=model).collect()
    )
    whitened, deviations, explained_variance_ratio = reference_whitening(
        new_vectors, train_vectors if count_copies else VECTORS[:40], 3
    )
    assert_equal_up_to_sign(np.array([row.whitened for row in actual]), whitened)
    assert [row.deviation for row in actual] == deviations and actual[
        0
    ].explained == pytest.approx(explained_variance_ratio)
    assert actual[0].identity_error == pytest.approx(
        np.abs(np.cov(whitened.T, bias=True) - np.eye(3)).max()
    )
    assert [
        row.whitened
        for row in whiten(table(spark, edge_case_rows), fitted=model).collect()
    ] == [[], []]


def test_fitted_model_rejects_unseen_vector_dimension(spark):
    model = fit_whitening(table(spark, []))
    assert whiten(table(spark, []), fitted=model).collect() == []
    with pytest.raises(ValueError, match="vectors of 2 entries"):
        whiten(table(spark, [(1, [1.0, 2.0])]), fitted=model)


def test_large_mean_does_not_lose_precision(spark):
    quantized = np.floor(VECTORS * 4) * 8
    rows = sorted(
        whiten(table(spark, enumerate((quantized + 2.0**54).tolist()))).collect()
    )
    whitened, deviations, _ = reference_whitening(quantized, quantized, 5)
    assert_equal_up_to_sign(np.array([row.whitened for row in rows]), whitened)
    assert [row.deviation for row in rows] == deviations


def test_deviation_is_exact_within_int64_and_null_on_overflow():
    x = np.array(
        [[3_037_000_499, 0], [3_037_000_499, 100_000], [2**32, 0], [2**40, 2**40]]
    )
    assert Centre(1, [0, 0]).deviations(x).to_pylist() == [
        3_037_000_499**2,
        None,
        None,
        None,
    ]
