"""PCA whitening for embeddings: centre them, project onto the principal components and scale to unit variance.

Vectors are first quantized to integers and deduplicated, keeping a count of each. All later steps run on the
distinct vectors: each task computes the weighted Gram matrix of its centred block, Spark sums those matrices
element-wise, and each distinct vector is whitened once. A salted join maps the results back to the input rows,
so even a vector shared by a third of the rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hazeline.operators.frames import create_local_df
from hazeline.operators.joins import salted_join
from hazeline.storage import scratch, stored
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# The covariance matrix is collected to the driver and takes 128 MB at this dimension.
MAX_DIMENSIONS = 4096
STEPS_PER_UNIT = 64
ORIGIN = 1_000_000

_MAX_LONG = 2**63 - 1
# The join key is a 128-bit hash of the vector, which avoids shuffling the input vectors in the join.
_KEY_COLUMNS = ["high", "low"]
_RESULT_SCHEMA = "whitened array<double>, deviation long, n long, explained array<double>, identity_error double"


class Centre(NamedTuple):
    """The exact mean of integer vectors, stored as their total weight ``n`` and weighted ``sums``."""

    n: int
    sums: list[int]

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """Subtract the mean from ``x``, integer part first to avoid catastrophic cancellation."""
        quotient, remainder = self._mean()
        return (x - quotient) - remainder / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Return the exact sum of ``(n * x - sums) ** 2`` for each vector, or null if it overflows a long."""
        quotient, remainder = self._mean()
        approx = np.square(self.n * self.offsets(x)).sum(axis=1)
        exact = np.square(self.n * (x - quotient) - remainder).sum(axis=1)
        return pa.array(exact, mask=(approx > 1.5 * _MAX_LONG) | (exact < 0))

    def _mean(self) -> np.ndarray:
        return (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )


class Whitener(NamedTuple):
    """A whitening transform: the mean and the covariance's top unit eigenvectors (columns), eigenvalues and trace."""

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centre.offsets(x) @ self.axes / np.sqrt(self.variances)


class Whitening(NamedTuple):
    """A fitted model for whitening new vectors, such as queries: quantization settings and one whitener per length."""

    steps_per_unit: int
    origin: int
    whiteners: list[Whitener]

    def of_length(self, length: int) -> Whitener:
        for whitener in self.whiteners:
            if len(whitener.centre.sums) == length:
                return whitener
        raise ValueError(f"the whitening was not fitted on vectors of {length} entries")


def whiten(
    df: DataFrame,
    n_components: int = 32,
    *,
    fitted: Whitening | None = None,
    count_copies: bool = True,
    steps_per_unit: int = STEPS_PER_UNIT,
    origin: int = ORIGIN,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``whitened``, ``deviation``, ``n``, ``explained`` and ``identity_error`` for each valid row.

    Each element ``c`` is quantized to ``floor(steps_per_unit * c) + origin``. The fit weights each distinct vector by
    its row count, or by 1 if ``count_copies`` is false; ``n`` is the total weight. ``whitened`` holds the top
    ``n_components`` and ``explained`` their explained variance ratios. ``deviation`` is the exact squared distance from
    the mean times ``n ** 2``, or null if it overflows a long. ``identity_error`` is the maximum absolute difference
    between the weighted covariance of the output and the identity matrix.

    If a ``fitted`` model is given, fitting is skipped and its quantization settings and components are used.
    ``identity_error`` then measures drift from the training data. An unseen vector length raises an error.

    Rows are dropped if the vector is null or has an element that is null, non-finite or beyond 2 ** 61 steps. Null and
    duplicate ids are kept. Each vector length is whitened separately. Zero-variance components are dropped, so
    ``whitened`` is empty if all vectors are equal or empty. Components with equal variance may come in any order.
    """
    quantization = (
        (fitted.steps_per_unit, fitted.origin) if fitted else (steps_per_unit, origin)
    )
    quantized_df = stored(
        _quantize_vectors(df, vector_col, *quantization, F.col(id_col).alias("id"))
    )
    distinct_df = stored(_deduplicate_vectors(quantized_df, count_copies))
    lengths = _collect_vector_lengths(distinct_df)
    if not lengths:
        empty_df = create_local_df(df.sparkSession, [], _RESULT_SCHEMA)
        return empty_df.select(
            F.lit(None).cast(quantized_df.schema["id"].dataType).alias(id_col), "*"
        )

    def whiten_for_length(length: int) -> DataFrame:
        vectors_df = distinct_df.where(F.col("length") == length)
        whitener = (
            fitted.of_length(length)
            if fitted
            else fit_whitener(vectors_df, n_components)
        )
        results_df = stored(
            vectors_df.select(
                *_KEY_COLUMNS, "weight", _apply_whitener(whitener).alias("result")
            )
        )
        results_df = results_df.select(*_KEY_COLUMNS, "weight", "result.*")
        joined_df = salted_join(
            quantized_df.where(F.col("length") == length).select("id", *_KEY_COLUMNS),
            results_df,
            _KEY_COLUMNS,
        )
        return joined_df.select(
            F.col("id").alias(id_col),
            "whitened",
            "deviation",
            F.lit(whitener.centre.n).cast("long").alias("n"),
            F.lit((whitener.variances / whitener.total_variance).tolist())
            .cast("array<double>")
            .alias("explained"),
            F.lit(_identity_error(results_df)).alias("identity_error"),
        )

    return reduce(DataFrame.union, map(whiten_for_length, lengths))


def fit_whitening(
    df: DataFrame,
    n_components: int = 32,
    *,
    count_copies: bool = True,
    steps_per_unit: int = STEPS_PER_UNIT,
    origin: int = ORIGIN,
    vector_col: str = "embedding",
) -> Whitening:
    """Fit a model for :func:`whiten` on all valid rows, to save or reuse. Intermediate tables are cleaned up."""
    with scratch(df.sparkSession) as store:
        distinct_df = store(
            _deduplicate_vectors(
                _quantize_vectors(df, vector_col, steps_per_unit, origin), count_copies
            )
        )
        dfs_by_length = [
            distinct_df.where(F.col("length") == length)
            for length in _collect_vector_lengths(distinct_df)
        ]
        return Whitening(
            steps_per_unit,
            origin,
            [fit_whitener(vectors_df, n_components) for vectors_df in dfs_by_length],
        )


def fit_whitener(vectors_df: DataFrame, n_components: int) -> Whitener:
    """Fit on a non-empty, materialized table of equal-length integer vectors ``x``, each with an integer ``weight``."""
    n, *sums = map(
        int, _sum_over_blocks(vectors_df, "x", _exact_sums, "decimal(38, 0)")
    )
    centre = Centre(n, sums)
    scatter = _sum_over_blocks(
        vectors_df,
        "x",
        lambda x, weights: _weighted_gram_matrix(centre.offsets(x), weights),
        "double",
    )
    covariance = scatter.reshape(len(sums), len(sums)) / n
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = 100 * len(sums) * np.finfo(float).eps * eigenvalues.max(initial=0)
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:n_components]
    # Eigenvector signs are arbitrary. Make the largest-magnitude element positive so they are deterministic.
    signs = [
        np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for eigenvector in eigenvectors.T[top_indices]
    ]
    return Whitener(
        centre,
        eigenvectors[:, top_indices] * signs,
        eigenvalues[top_indices],
        covariance.trace(),
    )


def _quantize_vectors(
    df: DataFrame,
    vector_col: str,
    steps_per_unit: int,
    origin: int,
    *extra_cols: Column,
) -> DataFrame:
    vectors_df = df.select(
        *extra_cols, F.col(vector_col).cast("array<double>").alias("vector")
    )
    valid_df = vectors_df.where(
        F.forall("vector", lambda element: F.abs(element) < 2.0**61 / steps_per_unit)
    )
    x = F.transform(
        "vector", lambda element: F.floor(element * steps_per_unit) + origin
    )
    keys = {
        "length": F.size("x"),
        "high": F.xxhash64("x"),
        "low": F.xxhash64(F.size("x"), "x"),
    }
    return valid_df.withColumn("x", x).drop("vector").withColumns(keys)


def _deduplicate_vectors(quantized_df: DataFrame, count_copies: bool) -> DataFrame:
    weight = F.count("*") if count_copies else F.max(F.lit(1).cast("long"))
    return quantized_df.groupBy("x", "length", *_KEY_COLUMNS).agg(
        weight.alias("weight")
    )


def _collect_vector_lengths(vectors_df: DataFrame) -> list[int]:
    lengths = sorted(
        row.length
        for row in vectors_df.select("length").distinct().take(MAX_DIMENSIONS + 2)
    )
    if lengths and lengths[-1] > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} entries")
    return lengths


def _sum_over_blocks(
    vectors_df: DataFrame,
    column: str,
    block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    element_type: str,
) -> np.ndarray:
    """Sum ``block_fn(matrix, weights)`` element-wise, first within each partition and then across partitions."""
    arrow_type = to_arrow_type(DataType.fromDDL(element_type))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block_fn(_to_matrix(batch[column]), batch["weight"].to_numpy())
            for batch in batches
            if len(batch)
        )
        if (first := next(blocks, None)) is not None:
            sums = sum(blocks, first).ravel()
            yield pa.record_batch(
                {
                    "cell": np.arange(len(sums), dtype=np.int32),
                    "value": pa.array(sums, arrow_type),
                }
            )

    partial_sums_df = vectors_df.select(column, "weight").mapInArrow(
        sum_partition, f"cell int, value {element_type}"
    )
    return (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("sum"))
        .toArrow()
        .sort_by("cell")["sum"]
        .to_numpy()
    )


def _exact_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total weight followed by the weighted sums, as arbitrary-precision Python integers."""
    may_overflow = int(weights.sum()) * int(np.abs(x).max(initial=0)) > _MAX_LONG
    sums = weights.astype(object) @ x.astype(object) if may_overflow else weights @ x
    return np.array([int(weights.sum()), *sums.tolist()], object)


def _weighted_gram_matrix(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (matrix.T * weights) @ matrix


def _apply_whitener(whitener: Whitener) -> Column:
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        x = _to_matrix(vectors)
        whitened = pa.ListArray.from_arrays(
            np.arange(len(x) + 1) * len(whitener.variances), whitener.apply(x).ravel()
        )
        return pa.StructArray.from_arrays(
            [whitened, whitener.centre.deviations(x)], ["whitened", "deviation"]
        )

    return F.arrow_udf(
        whiten_batch, "struct<whitened: array<double>, deviation: long>"
    )("x")


def _identity_error(results_df: DataFrame) -> float:
    def compute_moments(whitened: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return _weighted_gram_matrix(np.insert(whitened, 0, 1, axis=1), weights)

    sums = _sum_over_blocks(results_df, "whitened", compute_moments, "double")
    means = sums.reshape(round(len(sums) ** 0.5), -1) / sums[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))
