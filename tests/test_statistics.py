import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from hazeline.operators.correlation import (
    correlate,
    correlate_pairwise,
    correlation_matrix,
)
from hazeline.operators.frames import create_local_df
from hazeline.operators.quantiles import Distributions
from hazeline.operators.statistics import (
    approx_quartiles,
    describe,
    histogram,
    regression_metrics,
)
from tests.compare import assert_same_rows, from_pandas


@pytest.fixture(scope="module")
def awkward_columns() -> pd.DataFrame:
    rng, n = np.random.default_rng(1), 3_001
    return pd.DataFrame(
        {
            "smooth": rng.normal(0, 5, n),
            "mostly_zero": np.where(rng.random(n) < 0.7, 0, rng.exponential(1, n)),
            "crowded": 740 + rng.random(n) * 1e-9,
            "far_flung": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 307, n),
            "gappy": np.where(rng.random(n) < 0.5, np.nan, rng.integers(-3, 9, n)),
            "signed_zeros": rng.choice([-0.0, 0.0, 1.0], n),
            "constant": 0.1,
            "absent": np.nan,
        }
    )


@pytest.mark.parametrize("fine_bins", [8, 16_384])
def test_quantiles_are_exact(spark, awkward_columns, fine_bins):
    probabilities = [0, 0.1234, 0.25, 0.5, 0.75, 1]
    df = from_pandas(spark, awkward_columns).repartition(3)
    actual = Distributions(df, list(awkward_columns)).quantiles(
        probabilities, fine_bins
    )
    assert actual == {
        column: pytest.approx(
            np.nanquantile(values, probabilities).tolist(), rel=1e-15, abs=0
        )
        for column, values in awkward_columns.drop(columns="absent").items()
    }


def test_describe_matches_pandas(spark, awkward_columns):
    pdf = awkward_columns[
        ["smooth", "mostly_zero", "gappy", "constant", "absent"]
    ].assign(lone=np.nan)
    pdf.loc[0, "lone"] = 4.0
    summary = pdf.describe().T.astype({"count": int}).astype(object)
    expected = summary.where(summary.notna(), None).itertuples()
    assert_same_rows(
        describe(from_pandas(spark, pdf).repartition(3), list(pdf)), expected
    )


def test_approx_quartiles_stay_within_rank_error_bound(spark):
    rng, n = np.random.default_rng(2), 150_000
    pdf = pd.DataFrame(
        {"skewed": rng.lognormal(size=n), "sorted": np.arange(n) / 7, "absent": np.nan}
    )
    pdf["stuck"] = np.where(rng.random(n) < 0.6, 50, pdf.skewed)
    rows = {
        row.measure: row
        for row in approx_quartiles(from_pandas(spark, pdf), list(pdf)).collect()
    }
    assert tuple(rows.pop("absent")) == ("absent", 0, None, None, None, None, None)
    for column, row in rows.items():
        values = pdf[column]
        assert (row.n, row.min_value, row.max_value) == (n, values.min(), values.max())
        for probability, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).mean() <= probability + 0.001
            assert (values > estimate).mean() <= 1.001 - probability


@pytest.mark.parametrize(
    "values",
    [
        [0, 1, 5],
        [7, 7],
        np.linspace(-0.3, 0.9, 31).tolist(),
        [0.1 * step for step in range(61)],
    ],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 30)
    df = create_local_df(spark, zip([*values, None]), "error double")
    expected = zip(range(30), edges[:-1], edges[1:], counts.tolist(), strict=True)
    assert_same_rows(histogram(df, "error", 30, "n"), expected)


def test_histogram_of_all_null_column_has_no_bins(spark):
    assert (
        histogram(
            create_local_df(spark, [(None,)], "error double"), "error", 30, "n"
        ).collect()
        == []
    )


def test_metrics_match_spark_ml_and_skip_incomplete_rows(spark):
    df = create_local_df(
        spark,
        [(1, 1.5), (2, 1), (4, 7), (None, 3), (9, None)],
        "label double, prediction double",
    )
    expected = [
        RegressionEvaluator(metricName=name).evaluate(df.dropna())
        for name in ("r2", "mae", "rmse")
    ]
    assert_same_rows(regression_metrics(df, "label", "prediction"), [(3, *expected)])


def test_r2_is_null_for_constant_labels_or_empty_input(spark):
    df = create_local_df(spark, [(0.1, 1.1)] * 3, "label double, prediction double")
    assert_same_rows(
        regression_metrics(df, "label", "prediction"), [(3, None, 1.0, 1.0)]
    )
    assert_same_rows(
        regression_metrics(df.limit(0), "label", "prediction"), [(0, None, None, None)]
    )


def test_correlation_uses_complete_pairs_and_handles_zero_variance(spark):
    rows = [
        ("gaps", 1, 2),
        ("gaps", 2, 4),
        ("gaps", 3, None),
        ("gaps", None, 5),
        ("gaps", 4, 9),
        ("single", 1, 2),
    ]
    rows += [("constant", 0.1, y) for y in range(7)] + [
        ("constant", 5, None),
        ("empty", None, 1),
    ]
    df = create_local_df(spark, rows, "name string, x double, y double")
    expected = [
        ("gaps", 3, 0.998625428903524),
        ("single", 1, None),
        ("constant", 7, None),
        ("empty", 0, None),
    ]
    assert_same_rows(correlate(df, "x", "y", by=["name"]), expected)


@pytest.mark.parametrize(
    "method",
    [correlation_matrix, lambda df, columns: correlate_pairwise(df, columns, columns)],
)
def test_correlation_matrix_matches_pandas(spark, configure, awkward_columns, method):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "250")
    pdf = awkward_columns[
        ["smooth", "mostly_zero", "gappy", "constant", "absent"]
    ].copy()
    pdf["offset"] = 1e4 + pdf.smooth + pdf.mostly_zero
    pdf["stuck_beside_gappy"] = np.where(pdf.gappy.isna(), pdf.smooth * 100, 0.7)
    pdf["steps"] = np.arange(len(pdf)) // 1_000
    not_null = pdf.notna().astype(int)
    corr = pdf.corr()
    pair_counts = not_null.T @ not_null
    expected = [
        (x, y, int(pair_counts[x][y]), None if np.isnan(corr[x][y]) else corr[x][y])
        for x in pdf
        for y in pdf
    ]
    assert_same_rows(method(from_pandas(spark, pdf), list(pdf)), expected)


def test_correlation_matrix_lists_all_pairs_for_empty_input(spark):
    matrix_df = correlation_matrix(
        create_local_df(spark, [], "a double, b double"), ["a", "b"]
    )
    assert_same_rows(matrix_df, [(x, y, 0, None) for x in "ab" for y in "ab"])
