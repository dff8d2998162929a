"""Data quality checks and profiling for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import sum_or_zero
from hazeline.operators.correlation import correlation_matrix
from hazeline.operators.frames import create_local_df
from hazeline.operators.joins import require_known_cities
from hazeline.operators.ranking import with_rank
from hazeline.operators.rollups import with_obs_date
from hazeline.operators.statistics import approx_quartiles, describe
from hazeline.schema import ALL_MEASURES, ALL_MONTHS, CITY_DAY_KEYS, CORE_MEASURES
from hazeline.sources.tables import Tables


def daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by their number of null city-days, and count those still null after city-median imputation."""
    by_day = with_obs_date(Tables(spark, data_dir).readings).groupBy(*CITY_DAY_KEYS)
    daily_counts = by_day.agg(
        F.count("*").alias("readings"),
        F.array(*map(F.count, ALL_MEASURES)).alias("counts"),
    )
    by_city = (
        daily_counts.select(
            "city", "readings", F.posexplode("counts").alias("measure_no", "present")
        )
        .groupBy("city", "measure_no")
        .agg(
            F.sum(F.col("readings") - F.col("present")).alias("missing_readings"),
            F.count_if(F.col("present") == 0).alias("null_days"),
            (F.max("present") == 0).alias("never_reported"),
        )
    )
    profile = by_city.groupBy("measure_no").agg(
        F.sum("missing_readings").alias("missing_readings"),
        F.sum("null_days").alias("null_days"),
        F.sum(F.when(F.col("never_reported"), F.col("null_days"))).alias(
            "null_days_after_fill"
        ),
    )
    measures = create_local_df(
        spark, enumerate(ALL_MEASURES), "measure_no int, measure string"
    )
    named_profile = (
        measures.join(profile, "measure_no", "left").drop("measure_no").fillna(0)
    )
    return with_rank(named_profile, F.desc("null_days"), "measure")


def city_coverage_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reconcile the readings with the city list, and count null timestamps and duplicate readings per city.

    If ``strict`` is true, raise an error when a city has readings but no coordinates.
    """
    tables = Tables(spark, data_dir)
    if strict:
        require_known_cities(tables.readings, tables.cities)
    has_date = F.col("obs_date").isNotNull()
    coverage = (
        _count_total_and_distinct_readings(tables.readings)
        .groupBy("city")
        .agg(
            F.sum("readings").alias("readings"),
            sum_or_zero(F.when(~has_date, F.col("readings"))).alias("undated_readings"),
            sum_or_zero(F.when(has_date, F.col("readings") - F.col("instants"))).alias(
                "repeated_readings"
            ),
            F.count("obs_date").alias("days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    status = (
        F.when(F.isnull("latitude"), "no_coordinates")
        .when(F.isnull("readings"), "no_readings")
        .otherwise("ok")
    )
    return (
        tables.cities.join(coverage, "city", "full")
        .select(
            "city",
            status.alias("status"),
            "latitude",
            "longitude",
            *coverage.columns[1:],
        )
        .fillna(0, ["readings", "undated_readings", "repeated_readings", "days"])
    )


def _count_total_and_distinct_readings(readings: DataFrame) -> DataFrame:
    """Count total readings and distinct (station, timestamp) pairs per city and date, including null dates.

    A distinct count would shuffle every reading. Instead, the 48 quarter-hour slots of each half day are encoded as
    a bitmap, and the grouping key uses the offset within the slot rather than the full timestamp. The count is exact
    for arbitrary timestamps, and the shuffle is 48 times smaller for readings at regular 15-minute intervals.
    """
    hour, minute = F.hour("ts"), F.minute("ts")
    slot_index = hour % 12 * 4 + (minute / 15).cast("int")
    half_day_bitmaps = readings.groupBy(
        "city",
        F.col("ts").cast("date").alias("obs_date"),
        "station_id",
        hour < 12,
        minute % 15,
        F.date_part(F.lit("second"), "ts"),
    ).agg(
        F.count("*").alias("readings"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot_index)).alias(
            "quarters"
        ),
    )
    return half_day_bitmaps.groupBy(*CITY_DAY_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.sum(F.bit_count("quarters")).alias("instants"),
    )


def reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every measure in the raw readings."""
    return describe(Tables(spark, data_dir).readings, ALL_MEASURES)


def approx_reading_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every measure's quartiles in a single scan of the raw readings."""
    return approx_quartiles(Tables(spark, data_dir).readings, ALL_MEASURES)


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of core measures over the raw readings where both are non-null."""
    return correlation_matrix(Tables(spark, data_dir).readings, CORE_MEASURES)


def raster_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing rasters and count valid, null and negative pixels for each pollutant and month."""
    tables = Tables(spark, data_dir)
    density = F.col("density")
    pixel_counts = tables.pixels.groupBy("pollutant", "month_no").agg(
        F.count("*").alias("pixels"),
        F.count_if(density.isNull()).alias("missing_pixels"),
        F.count_if(density < 0).alias("negative_pixels"),
        F.count_if(density >= 0).alias("valid_pixels"),
    )
    expected = tables.read("raster_grids").select(
        "pollutant", F.explode(F.lit(list(ALL_MONTHS))).alias("month_no")
    )
    coverage = expected.join(pixel_counts, ["pollutant", "month_no"], "left").fillna(0)
    return coverage.withColumn("is_absent", F.col("pixels") == 0)
