"""Clean and aggregate raw station readings into daily and monthly tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import AQI_COLORS, aqi_from_pm25, pm25_category, pm25_color
from hazeline.functions.numbers import round_for_comparison
from hazeline.operators.frames import (
    get_numeric_columns,
    explode_labeled_rows,
    select_existing_columns,
)
from hazeline.operators.imputation import (
    approx_city_medians,
    fill_from_city_medians,
    fill_with_city_median,
    fill_with_median,
    count_nulls,
    find_sparse_columns,
)
from hazeline.operators.joins import broadcast_if_small
from hazeline.operators.ranking import build_ordinal_codes
from hazeline.operators.rollups import daily_means, monthly_means, with_lag
from hazeline.schema import ALL_MEASURES, CITY_DAY_KEYS, CORE_MEASURES
from hazeline.sinks.csv_export import read_csv, write_csv
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

MAX_NULL_FRACTION = 0.5

_READING_KEYS = ["city", "station_id", "ts"]


def build_imputed_daily_means(
    readings: DataFrame,
    measures: Sequence[str] = CORE_MEASURES,
    required: Sequence[str] = (),
) -> DataFrame:
    """Compute daily means per city, drop days missing a ``required`` measure, and impute nulls with city medians."""
    daily_df = daily_means(readings, measures).drop("readings")
    return fill_with_city_median(
        daily_df.dropna(subset=list(required)) if required else daily_df, measures
    )


def build_city_codes(df: DataFrame) -> DataFrame:
    """Assign an ordinal ``city_id`` to each distinct city in ``df``."""
    return build_ordinal_codes(df, "city", "city_id")


def with_calendar_and_city_id(
    daily_df: DataFrame, city_codes_df: DataFrame
) -> DataFrame:
    """Add the features ``month_no``, ``day_of_year`` and ``city_id``."""
    with_calendar = daily_df.withColumns(
        {"month_no": F.month("obs_date"), "day_of_year": F.dayofyear("obs_date")}
    )
    return with_calendar.join(broadcast_if_small(city_codes_df), "city")


def build_clean_daily_means(readings: DataFrame) -> DataFrame:
    """Return imputed core measures per city-day, with calendar features and a city code."""
    daily_df = materialize(build_imputed_daily_means(readings))
    return with_calendar_and_city_id(daily_df, build_city_codes(daily_df))


def with_pm25_lags(daily_df: DataFrame) -> DataFrame:
    """Add ``pm25_lag1``, ``gap_days`` and ``pm25_lag1_filled``, which uses the city's median lag for its first day."""
    lagged = with_lag(daily_df, "pm25").withColumn(
        "pm25_lag1_filled", F.col("pm25_lag1")
    )
    return fill_with_city_median(lagged, ["pm25_lag1_filled"])


def monthly_means_from_daily(daily_df: DataFrame) -> DataFrame:
    """Average materialized city-days by month, first imputing global medians for measures a city never reports."""
    return monthly_means(
        fill_with_median(daily_df, CORE_MEASURES),
        CORE_MEASURES,
        "obs_date",
        count_as="days",
    )


def monthly_means_from_readings(readings: DataFrame) -> DataFrame:
    return monthly_means(readings, CORE_MEASURES, "ts", count_as="readings")


def aqi_columns_from_mean() -> dict[str, Column]:
    """Return ``aqi`` and ``aqi_category`` expressions for a ``pm25`` column of averaged readings."""
    return {
        "aqi": aqi_from_pm25(F.col("pm25")),
        "aqi_category": pm25_category(round_for_comparison(F.col("pm25"))),
    }


def station_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all measures by city and day, across all of the city's stations."""
    return daily_means(Tables(spark, data_dir).readings, ALL_MEASURES)


def station_daily_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the daily table: drop sparse measures, impute city medians, and add calendar features and city codes."""
    daily_df = build_clean_daily_means(Tables(spark, data_dir).readings)
    Outputs(spark, out_dir).report_gaps("station_daily_clean", *count_nulls(daily_df))
    return daily_df


def monthly_surface_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cleaned daily means by month, weighting each day equally regardless of its reading count."""
    return monthly_means_from_daily(
        materialize(build_imputed_daily_means(Tables(spark, data_dir).readings))
    )


def monthly_means_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means directly from raw readings, without imputation."""
    return monthly_means_from_readings(Tables(spark, data_dir).readings)


def readings_median_fill(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> DataFrame:
    """Impute nulls in the raw readings with each measure's global median, which is exact by default."""
    readings = Tables(spark, data_dir).readings.select(*_READING_KEYS, *CORE_MEASURES)
    return fill_with_median(readings, CORE_MEASURES, approximate)


def approx_city_median_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings imputed with approximate city medians, and return counts and fill values per city and measure."""
    readings = Tables(spark, data_dir).readings.select(*_READING_KEYS, *CORE_MEASURES)
    medians = materialize(approx_city_medians(readings, CORE_MEASURES))
    Outputs(spark, out_dir).table(
        "filled_readings", fill_from_city_medians(readings, medians, CORE_MEASURES)
    )
    imputation_stats = {
        measure: {
            "present_values": F.col(f"{measure}_count"),
            "missing_values": F.col("readings") - F.col(f"{measure}_count"),
            "fill_value": F.col(f"{measure}_median"),
        }
        for measure in CORE_MEASURES
    }
    return medians.select("city", explode_labeled_rows("measure", imputation_stats))


def sparse_column_pruning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_null_share: float = MAX_NULL_FRACTION,
) -> DataFrame:
    """Unpivot the city-median-imputed daily means, dropping measures whose null fraction exceeds ``max_null_share``."""
    daily_df = materialize(
        build_imputed_daily_means(Tables(spark, data_dir).readings, ALL_MEASURES)
    )
    sparse_measures = find_sparse_columns(daily_df, ALL_MEASURES, max_null_share)
    Outputs(spark, out_dir).report("dropped_measures", sparse_measures)
    unpivoted = daily_df.unpivot(
        CITY_DAY_KEYS, list(ALL_MEASURES), "measure", "daily_value"
    )
    return unpivoted.filter(~F.col("measure").isin(list(sparse_measures)))


def any_measures_monthly(
    spark: SparkSession, data_dir: str, measures: str | None = None
) -> DataFrame:
    """Average every numeric measure in the readings table by city and month, including those from new sensors.

    ``measures`` is an optional comma-separated list of columns to include. Names not in the table are ignored.
    """
    readings = spark.read.parquet(
        Tables(spark, data_dir).path("station_readings"), mergeSchema=True
    )
    if measures:
        readings = select_existing_columns(
            readings, ["city", "ts", *measures.split(",")]
        )
    numeric_columns = get_numeric_columns(readings, exclude=_READING_KEYS)
    means = [
        F.avg(F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None))).alias(name)
        for name in numeric_columns
    ]
    by_month = readings.dropna(subset=["city", "ts"]).groupBy(
        "city", F.month("ts").alias("month_no")
    )
    return by_month.agg(F.count("*").alias("readings"), *means)


def city_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign zero-based IDs in name order to cities with timestamped readings, and write the mapping for scoring."""
    timestamped_readings = Tables(spark, data_dir).readings.dropna(subset=["ts"])
    return Outputs(spark, out_dir).table(
        "city_codes", build_city_codes(timestamped_readings)
    )


def pm25_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 lags per city-day, for both the previous reported day and the previous calendar day."""
    daily_df = with_pm25_lags(
        build_imputed_daily_means(Tables(spark, data_dir).readings, ["pm25"])
    )
    return daily_df.withColumn(
        "pm25_day_before", F.when(F.col("gap_days") == 1, F.col("pm25_lag1"))
    )


def daily_city_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city-day's AQI, category and map colour from measured PM2.5."""
    daily_df = daily_means(Tables(spark, data_dir).readings, ["pm25"]).drop("readings")
    return daily_df.withColumns(
        aqi_columns_from_mean()
        | {"color": pm25_color(round_for_comparison(F.col("pm25")), AQI_COLORS)}
    )


def daily_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the daily means as CSV with display headers, and read the export back as a DataFrame."""
    daily_df = station_daily_means(spark, data_dir).drop("readings")
    path = write_csv(Outputs(spark, out_dir), "station_daily_means", daily_df)
    return read_csv(spark, path, daily_df.schema).fillna({"city": ""})
