"""Pearson correlation over pairwise-complete rows. ``r`` is null when either column is constant."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import clamp, pair_count, pearson, has_variation
from hazeline.operators.frames import create_local_df
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

_MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")
# A centred sum of squares below this fraction of the raw sum has lost precision to cancellation and is recomputed.
_CANCELLATION_THRESHOLD = 1e-4


def correlate(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``pairs`` and ``r`` of two columns for each group, or as a single row if ``by`` is empty."""
    pair_cols = F.col(x), F.col(y)
    return df.groupBy(*by).agg(
        pair_count(*pair_cols).alias("pairs"), pearson(*pair_cols).alias("r")
    )


def correlate_pairwise(
    df: DataFrame, x_cols: Sequence[str], y_cols: Sequence[str]
) -> DataFrame:
    """Correlate two small sets of columns in one scan, returning ``measure_x``, ``measure_y``, ``pairs`` and ``r``."""
    pairs = list(product(x_cols, y_cols))
    pair_structs = [
        F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for x, y in pairs
    ]
    values_df = df.select(
        F.posexplode(F.array(*pair_structs)).alias("pair_no", "sides")
    ).select("pair_no", "sides.*")
    pair_names = [(pair_no, x, y) for pair_no, (x, y) in enumerate(pairs)]
    return _with_pair_names(correlate(values_df, "x", "y", by=["pair_no"]), pair_names)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``measure_x``, ``measure_y``, ``pairs`` and ``r`` for every ordered pair of many columns, in one scan.

    Sixteen columns would need about a thousand SQL aggregates, far beyond Spark's codegen limits. Instead, each
    partition is reduced to one set of moments per column pair with NumPy, and Spark merges the results.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments_df = df.select(
        *[F.col(column).cast("double") for column in columns]
    ).mapInArrow(
        lambda batches: _compute_partition_moments(batches, pairs),
        "pair_no long, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )
    window = Window.partitionBy("pair_no")
    n = F.col("n")
    centred_df = moments_df.withColumns(
        {
            f"d{axis}": F.col(f"mean_{axis}")
            - F.sum(n * F.col(f"mean_{axis}")).over(window) / F.sum(n).over(window)
            for axis in "xy"
        }
    )
    sxx, syy, sxy = (
        F.sum(F.col(f"s{a}{b}") + n * F.col(f"d{a}") * F.col(f"d{b}"))
        for a, b in ("xx", "yy", "xy")
    )
    both_vary = (has_variation("mean_x") | (F.max("sxx") > 0)) & (
        has_variation("mean_y") | (F.max("syy") > 0)
    )
    correlations_df = centred_df.groupBy("pair_no").agg(
        F.sum(n).cast("long").alias("pairs"),
        F.when(both_vary, clamp(F.try_divide(sxy, F.sqrt(sxx * syy)), -1.0, 1.0)).alias(
            "r"
        ),
    )
    symmetric_pairs = {
        (pair_no, columns[x], columns[y])
        for pair_no, (a, b) in enumerate(pairs)
        for x, y in ((a, b), (b, a))
    }
    return _with_pair_names(correlations_df, sorted(symmetric_pairs))


def _with_pair_names(
    results_df: DataFrame, pair_names: list[tuple[int, str, str]]
) -> DataFrame:
    """Return one row per named column pair, including pairs with no observations."""
    names_df = create_local_df(
        results_df.sparkSession,
        pair_names,
        "pair_no long, measure_x string, measure_y string",
    )
    joined_df = names_df.join(results_df, "pair_no", "left")
    return joined_df.select(
        "measure_x", "measure_y", F.coalesce("pairs", F.lit(0)).alias("pairs"), "r"
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], pairs: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((len(_MOMENTS), len(pairs)))
    for batch in batches:
        moments = _merge_moments(
            moments,
            _compute_batch_moments(
                np.asarray(batch.to_tensor(null_to_nan=True, row_major=False)), pairs
            ),
        )
    observed_pairs = np.flatnonzero(moments[0])
    yield pa.record_batch(
        [observed_pairs, *moments[:, observed_pairs]], ["pair_no", *_MOMENTS]
    )


def _compute_batch_moments(
    values: np.ndarray, pairs: list[tuple[int, int]]
) -> np.ndarray:
    """Compute all pairs' moments with four matrix products. A constant column gets an exact mean and zero variance."""
    is_valid = ~np.isnan(values)
    column_means = np.nansum(values, axis=0) / np.maximum(is_valid.sum(axis=0), 1)
    centred = np.where(is_valid, values - column_means, 0)
    weights = is_valid.astype(float)
    sums = centred.T @ weights
    squares = np.square(centred).T @ weights
    x, y = np.array(pairs).T
    n = (weights.T @ weights)[x, y]
    products = (centred.T @ centred)[x, y]
    dx = sums[x, y] / np.maximum(n, 1)
    dy = sums[y, x] / np.maximum(n, 1)
    sxx = squares[x, y] - n * dx * dx
    syy = squares[y, x] - n * dy * dy
    moments = np.array(
        [
            n,
            column_means[x] + dx,
            column_means[y] + dy,
            sxx,
            syy,
            products - n * dx * dy,
        ]
    )

    is_unstable = (sxx <= _CANCELLATION_THRESHOLD * squares[x, y]) | (
        syy <= _CANCELLATION_THRESHOLD * squares[y, x]
    )
    for pair_no in np.flatnonzero(is_unstable & (n > 0)):
        complete_rows = values[is_valid[:, x[pair_no]] & is_valid[:, y[pair_no]]][
            :, pairs[pair_no]
        ]
        means = complete_rows[0] + (complete_rows - complete_rows[0]).mean(axis=0)
        scatter = (complete_rows - means).T @ (complete_rows - means)
        moments[1:, pair_no] = *means, scatter[0, 0], scatter[1, 1], scatter[0, 1]
    return moments


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    b_fraction = b[0] / np.maximum(a[0] + b[0], 1)
    dx, dy = delta = b[1:3] - a[1:3]
    comoments = (
        a[3:] + b[3:] + np.array([dx * dx, dy * dy, dx * dy]) * a[0] * b_fraction
    )
    return np.vstack([a[0] + b[0], a[1:3] + delta * b_fraction, comoments])
