"""Merged daily table of station, weather and fire data, and the training set for the daily models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.functions.numbers import sum_or_zero
from hazeline.models.split import with_train_flag
from hazeline.operators.correlation import correlate_pairwise
from hazeline.operators.frames import (
    all_not_null,
    explode_labeled_rows,
    create_local_df,
)
from hazeline.operators.imputation import fill_with_city_median, count_nulls
from hazeline.operators.ranking import with_rank
from hazeline.operators.rollups import daily_means
from hazeline.plans.fires import count_fires_by_day, with_fire_count
from hazeline.plans.stations import (
    build_city_codes,
    with_calendar_and_city_id,
    with_pm25_lags,
)
from hazeline.plans.weather import CityWeather
from hazeline.schema import (
    CITY_DAY_KEYS,
    CORE_MEASURES,
    DAILY_FEATURES,
    FEATURE_SETS,
    TARGET,
    WEATHER_VARIABLES,
)
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize, write_json

_MERGED_COLUMNS = [
    *CITY_DAY_KEYS,
    *CORE_MEASURES,
    "month_no",
    "day_of_year",
    "city_id",
    *WEATHER_VARIABLES,
    "fire_count",
]


@dataclass(frozen=True)
class MergedDays:
    """Cleaned city-days with weather, fire count and raw and imputed PM2.5 lags, plus the city code lookup table."""

    rows: DataFrame
    codes: DataFrame

    def with_filled_lag(self) -> DataFrame:
        """Return the published table, where each city's first-day lag is imputed with its median lag."""
        return self.rows.select(
            *_MERGED_COLUMNS, F.col("pm25_lag1_filled").alias("pm25_lag1")
        )

    def with_raw_lag(self) -> DataFrame:
        """Return the modelling table. Each city's first-day lag stays null, as imputing it would leak future data."""
        return self.rows.select(*_MERGED_COLUMNS, "pm25_lag1")

    def complete_rows(self, features: Sequence[str] = DAILY_FEATURES) -> DataFrame:
        """Return the city-days where PM2.5 and all ``features`` are non-null."""
        return self.rows.select(*CITY_DAY_KEYS, TARGET, *features).filter(
            all_not_null([TARGET, *features])
        )

    def materialized(self) -> MergedDays:
        return MergedDays(materialize(self.rows), self.codes)

    def store(self, out: Outputs) -> DataFrame:
        """Write the published table and the city codes, and report the remaining nulls."""
        written_df, _ = run_concurrently(
            out.spark,
            lambda: out.profiled_table("daily_merged", self.with_filled_lag()),
            lambda: out.table("city_codes", self.codes),
        )
        return written_df


def merge_days(tables: Tables, means_df: DataFrame | None = None) -> MergedDays:
    """Join the sources on city and date. Pass ``means_df`` to reuse precomputed daily station means."""
    if means_df is None:
        means_df = daily_means(tables.readings, CORE_MEASURES)
    return merge_filled_days(tables, fill_with_city_median(means_df, CORE_MEASURES))


def merge_filled_days(tables: Tables, imputed_df: DataFrame) -> MergedDays:
    """Like :func:`merge_days`, for daily station means that are already imputed."""

    def build_station_features() -> tuple[DataFrame, DataFrame]:
        daily_df = materialize(
            with_pm25_lags(imputed_df.select(*CITY_DAY_KEYS, *CORE_MEASURES)).drop(
                "gap_days"
            )
        )
        city_codes = build_city_codes(daily_df)
        return with_calendar_and_city_id(daily_df, city_codes), city_codes

    (daily_df, city_codes), weather = run_concurrently(
        tables.spark,
        build_station_features,
        lambda: CityWeather.of(tables.cities, tables.weather),
    )
    return MergedDays(
        with_fire_count(weather.attach_to(daily_df), count_fires_by_day(tables.fires)),
        city_codes,
    )


def daily_merged_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned city-days with nearest-cell weather, the national fire count and lagged PM2.5."""
    return merge_days(Tables(spark, data_dir)).store(Outputs(spark, out_dir))


def daily_training_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the city-days that have PM2.5 and all twenty features, and write the ordered feature list."""
    write_json(
        spark, Outputs(spark, out_dir).claim("features.json"), list(DAILY_FEATURES)
    )
    return merge_days(Tables(spark, data_dir)).complete_rows()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the daily training rows to a reproducible random 80/20 train/test split."""
    complete_df = merge_days(Tables(spark, data_dir)).complete_rows()
    return with_train_flag(complete_df.select(*CITY_DAY_KEYS, TARGET), CITY_DAY_KEYS)


def feature_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete city-days, and the cities they cover, for each feature set."""
    city_counts = (
        merge_days(Tables(spark, data_dir))
        .rows.groupBy("city")
        .agg(
            F.count("*").alias("days"),
            *[
                F.count_if(all_not_null([TARGET, *features])).alias(name)
                for name, features in FEATURE_SETS.items()
            ],
        )
    )
    totals = city_counts.agg(
        sum_or_zero("days").alias("days"),
        *[sum_or_zero(name).alias(name) for name in FEATURE_SETS],
        *[F.count_if(F.col(name) > 0).alias(f"{name}_cities") for name in FEATURE_SETS],
    )
    coverage = {
        name: {
            "feature_count": F.lit(len(features)),
            "complete_rows": F.col(name),
            "dropped_rows": F.col("days") - F.col(name),
            "complete_cities": F.col(f"{name}_cities"),
        }
        for name, features in FEATURE_SETS.items()
    }
    return totals.select(explode_labeled_rows("feature_set", coverage))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty daily features by null count, to show which ones cause training rows to be dropped."""
    _, null_counts = count_nulls(
        merge_days(Tables(spark, data_dir)).rows, DAILY_FEATURES
    )
    profile = create_local_df(
        spark, null_counts.items(), "feature string, null_days long"
    )
    return with_rank(profile, F.desc("null_days"), "feature")


def pm25_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily PM2.5 with each weather variable, the fire count and lagged PM2.5."""
    daily_df = merge_days(Tables(spark, data_dir)).with_filled_lag()
    correlations = correlate_pairwise(
        daily_df, [TARGET], [*WEATHER_VARIABLES, "fire_count", "pm25_lag1"]
    )
    return correlations.select(F.col("measure_y").alias("driver"), "pairs", "r")
