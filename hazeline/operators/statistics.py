"""Column summary statistics, histograms and regression metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import has_variation
from hazeline.functions.sketches import quantile_from_sketch
from hazeline.operators.frames import create_local_df
from hazeline.operators.quantiles import Distributions

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# The rank error has a standard deviation of about 0.02%, which keeps a quartile safely within 0.1%.
QUARTILE_SKETCH_SIZE = 6_144
# A two-level tree aggregation keeps the fan-in near a thousand sketches, even with a million scan tasks.
SKETCH_GROUPS = 1_024

_FIVE_NUMBER_QUANTILES = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles.

    ``df`` is scanned more than once, so it should be a stored or checkpointed table.
    """
    distributions = Distributions(
        df,
        columns,
        F.avg("value").alias("center"),
        F.var_pop("value").alias("variance"),
    )
    quantiles = distributions.quantiles(list(_FIVE_NUMBER_QUANTILES.values()))
    rows = [
        (
            (
                column,
                *_merge_bin_moments(distributions.bins[column]),
                *quantiles[column],
            )
            if column in quantiles
            else (column, 0, None, None, *[None for _ in _FIVE_NUMBER_QUANTILES])
        )
        for column in columns
    ]
    schema = "measure string, n long, mean double, std double, " + ", ".join(
        f"{name} double" for name in _FIVE_NUMBER_QUANTILES
    )
    return create_local_df(df.sparkSession, rows, schema)


def _merge_bin_moments(bins: pd.DataFrame) -> tuple[int, float, float | None]:
    """Combine per-bin moments into the column's count, mean and sample standard deviation."""
    n = bins.n.sum()
    mean = np.dot(bins.center, bins.n / bins.n.sum())
    sum_of_squares = np.dot(
        bins.n, bins.variance * (bins.least < bins.greatest) + (bins.center - mean) ** 2
    )
    return n, mean, np.sqrt(sum_of_squares / (n - 1)) if n > 1 else None


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with approximate quartiles and the exact count, min and max, in a single scan.

    Each scan task builds one sketch per column, and these are merged in a two-level tree aggregation.
    """
    sketch_aggs = [
        F.kll_sketch_agg_double(f"`{column}`", QUARTILE_SKETCH_SIZE).alias(column)
        for column in columns
    ]
    # Append an all-null row so every column gets a sketch, even if the input is empty.
    values = df.select(*columns).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), True
    )
    partial_sketches = values.groupBy(F.spark_partition_id().alias("_task")).agg(
        *sketch_aggs
    )
    merge_agg = F.kll_merge_agg_double("sketch").alias("sketch")
    return (
        partial_sketches.unpivot("_task", list(columns), "measure", "sketch")
        .groupBy("measure", F.col("_task") % SKETCH_GROUPS)
        .agg(merge_agg)
        .groupBy("measure")
        .agg(merge_agg)
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .withColumns(
            {
                name: quantile_from_sketch("sketch", "n", p)
                for name, p in _FIVE_NUMBER_QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def value_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Return the minimum and maximum of ``column``."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def histogram(df: DataFrame, column: str, num_bins: int, count_as: str) -> DataFrame:
    """Count values in equal-width bins over the column's range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant column uses a range of
    width one. Returns no rows if the column has no non-null values.
    """
    low, high = value_range(df, column)
    schema = "bin_no int, lower_edge double, upper_edge double"
    if low is None:
        return create_local_df(df.sparkSession, [], f"{schema}, {count_as} long")
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    edges = [low + i * width for i in range(num_bins)] + [high]

    # Floating-point division can be off by one bin for a value on an edge, so correct it against the bin edges.
    value = F.col(column)
    raw_bin = F.floor((value - low) / width)
    bin_no = (
        raw_bin
        - (value < low + raw_bin * width).cast("int")
        + (value >= low + (raw_bin + 1) * width).cast("int")
    )
    counts = (
        df.where(value.isNotNull())
        .groupBy(F.least(bin_no, F.lit(num_bins - 1)).alias("bin_no"))
        .count()
    )
    bins = create_local_df(
        df.sparkSession, zip(range(num_bins), edges, edges[1:], strict=False), schema
    )
    return bins.join(counts, "bin_no", "left").select(
        *bins.columns, F.coalesce("count", F.lit(0)).alias(count_as)
    )


def regression_metrics(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row of ``n``, ``r2``, ``mae`` and ``rmse``, ignoring rows with a null label or prediction.

    ``r2`` is null if the labels are constant.
    """
    error = F.col(prediction_col) - F.col(label_col)
    mse = F.avg(error * error)
    return df.where(error.isNotNull()).agg(
        F.count("*").alias("n"),
        F.when(
            has_variation(label_col), 1 - F.try_divide(mse, F.var_pop(label_col))
        ).alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
    )
