"""Null profiling and median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.sketches import quantile_from_sketch
from hazeline.operators.joins import lookup_join
from hazeline.operators.quantiles import Distributions
from hazeline.operators.statistics import approx_quartiles

# Keeps the rank error of an approximate median within about 0.3%.
MEDIAN_SKETCH_SIZE = 1_024


def count_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[int, dict[str, int]]:
    """Return the total row count and the null count for each column."""
    columns = df.columns if columns is None else columns
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *[f"count(`{column}`)" for column in columns]
    ).first()
    return row_count, {
        column: row_count - count
        for column, count in zip(columns, non_null_counts, strict=True)
    }


def find_sparse_columns(
    df: DataFrame, columns: Sequence[str], max_null_ratio: float
) -> dict[str, float]:
    """Return the null ratio of each column that exceeds ``max_null_ratio``."""
    row_count, null_counts = count_nulls(df, columns)
    return {
        column: count / row_count
        for column, count in null_counts.items()
        if count > row_count * max_null_ratio
    }


def fill_with_city_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact per-city median. Cities with no values keep their nulls.

    ``df`` must have one row per city and date, which bounds the size of each window partition. For raw
    readings, use :func:`approx_city_medians`.
    """
    return df.withColumns(
        {
            c: F.expr(f"coalesce(`{c}`, median(`{c}`) OVER (PARTITION BY city))")
            for c in columns
        }
    )


def fill_with_median(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Fill nulls with the column median. All-null columns are left unchanged.

    ``df`` is scanned more than once, so it should be a stored or checkpointed table. Medians are exact by
    default; set ``approximate`` to estimate them from sketches in a single scan.
    """
    if approximate:
        medians = dict(
            approx_quartiles(df, columns)
            .filter("n > 0")
            .select("measure", "q50")
            .collect()
        )
    else:
        medians = {
            column: median
            for column, (median,) in Distributions(df, columns).quantiles([0.5]).items()
        }
    return df.withColumns(
        {
            c: F.expr(f"coalesce(`{c}`, double('{median!r}'))")
            for c, median in medians.items()
        }
    )


def approx_city_medians(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``readings``, ``<column>_count`` and an approximate ``<column>_median`` for each city.

    Each scan task pre-aggregates a city's rows into a small sketch, so even very large cities are cheap.
    """
    sketches = readings.groupBy("city").agg(
        F.count("*").alias("readings"),
        *[F.expr(f"count(`{c}`) AS `{c}_count`") for c in columns],
        *[
            F.expr(f"kll_sketch_agg_double(`{c}`, {MEDIAN_SKETCH_SIZE}) AS `{c}`")
            for c in columns
        ],
    )
    medians = {
        f"{c}_median": quantile_from_sketch(c, f"{c}_count", 0.5) for c in columns
    }
    return sketches.withColumns(medians).drop(*columns)


def fill_from_city_medians(
    readings: DataFrame, medians: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls by city from ``medians``, the checkpointed output of :func:`approx_city_medians`."""
    joined = lookup_join(
        readings,
        medians.select("city", *[f"{c}_median" for c in columns]),
        ["city"],
        "left",
    )
    return joined.selectExpr(
        *[
            f"coalesce(`{c}`, `{c}_median`) AS `{c}`" if c in columns else f"`{c}`"
            for c in readings.columns
        ]
    )
