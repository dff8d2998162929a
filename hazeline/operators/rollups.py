"""Daily and monthly rollups of readings and events.

Sums, counts and means all support partial aggregation, so even a city with a third of all rows is reduced to
one row per day in each scan task before the shuffle. Rows with a null timestamp are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def convert_timezone(
    df: DataFrame, time: str, source_tz: str, target_tz: str
) -> DataFrame:
    """Convert wall-clock timestamps to another time zone to align day boundaries across sources."""
    return df.withColumn(
        time, F.convert_timezone(F.lit(source_tz), F.lit(target_tz), time)
    )


def with_obs_date(df: DataFrame, time: str = "ts") -> DataFrame:
    """Drop rows with a null timestamp and add the wall-clock date as ``obs_date``."""
    return df.filter(F.col(time).isNotNull()).withColumn(
        "obs_date", F.col(time).cast("date")
    )


def daily_means(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = ("city",),
    time: str = "ts",
    count_as: str = "readings",
) -> DataFrame:
    """Compute the row count and the mean of each measure's non-null values per key and ``obs_date``."""
    return (
        with_obs_date(df, time)
        .groupBy(*keys, "obs_date")
        .agg(*_count_and_mean_aggs(count_as, measures))
    )


def monthly_means(
    df: DataFrame, measures: Sequence[str], time: str, count_as: str
) -> DataFrame:
    """Compute the row count and each measure's unweighted mean per city and month of the year."""
    by_month = df.filter(F.col(time).isNotNull()).groupBy(
        "city", F.month(time).alias("month_no")
    )
    return by_month.agg(*_count_and_mean_aggs(count_as, measures))


def _count_and_mean_aggs(count_as: str, measures: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias(count_as),
        *[F.expr(f"avg(`{m}`) AS `{m}`") for m in measures],
    ]


def daily_counts(events: DataFrame, date_col: str, count_as: str) -> DataFrame:
    """Count events per date, omitting dates with no events."""
    return (
        events.filter(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(F.count("*").alias(count_as))
    )


def monthly_counts(
    events: DataFrame, date_col: str, count_as: str, by_year: bool = False
) -> DataFrame:
    """Count events per month, omitting months with no events. Years are combined unless ``by_year`` is set."""
    year_keys = [F.year(date_col).alias("year")] if by_year else []
    dated_events = events.filter(F.col(date_col).isNotNull())
    return dated_events.groupBy(*year_keys, F.month(date_col).alias("month_no")).agg(
        F.count("*").alias(count_as)
    )


def total_aggs(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the row count and each measure's sum and count.

    Unlike means, these are additive across loads.
    """
    return [
        F.count("*").alias("readings"),
        *[
            F.expr(f"{agg}(`{m}`) AS `{m}_{agg}`")
            for agg in ("sum", "count")
            for m in measures
        ],
    ]


def merge_total_aggs(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that merge partial results from :func:`total_aggs`."""
    names = [
        "readings",
        *[f"{measure}_{agg}" for agg in ("sum", "count") for measure in measures],
    ]
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def means_from_totals(measures: Sequence[str]) -> list[Column]:
    """Return expressions that derive each measure's mean from its :func:`total_aggs` columns."""
    return [F.expr(f"try_divide(`{m}_sum`, `{m}_count`) AS `{m}`") for m in measures]


def with_lag(df: DataFrame, measure: str) -> DataFrame:
    """Add ``<measure>_lag1`` from the city's previous reported day, and ``gap_days`` since that day.

    ``df`` must have one row per city and date, which bounds the size of each window partition.
    """
    city_window = Window.partitionBy("city").orderBy("obs_date")
    return df.withColumns(
        {
            f"{measure}_lag1": F.lag(measure).over(city_window),
            "gap_days": F.datediff("obs_date", F.lag("obs_date").over(city_window)),
        }
    )
