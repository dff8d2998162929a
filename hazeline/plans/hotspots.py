"""Formaldehyde hotspot detection at pixel and city level.

A hotspot is a pixel-month whose value is more than two standard deviations above that pixel's annual mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.feeds import hcho_markers
from hazeline.operators.joins import with_coordinates
from hazeline.operators.ranking import top_k
from hazeline.operators.rasters import (
    hotspots_by_month,
    hotspots_by_pixel,
    sample,
    with_zscores,
)
from hazeline.operators.regions import label_regions
from hazeline.schema import CITY_MONTH_KEYS, PIXEL_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables

TOP_CITIES = 10


def sample_hcho_at_cities(tables: Tables) -> DataFrame:
    """Return the raw monthly ``hcho`` of each city's pixel, including negative values."""
    samples = sample(tables.cities, tables.pixels, [tables.grid("HCHO")])
    return samples.select(*CITY_MONTH_KEYS, *PIXEL_KEYS, F.col("density").alias("hcho"))


def mean_hcho_by_city(city_hcho: DataFrame) -> DataFrame:
    """Compute ``mean_hcho`` per city.

    The twelve monthly values are summed in sorted order, so cities in the same pixel get exactly equal means.
    """
    sorted_values = F.sort_array(F.collect_list("hcho"))
    total = F.aggregate(sorted_values, F.lit(0.0), lambda acc, value: acc + value)
    return city_hcho.groupBy("city").agg(
        F.try_divide(total, F.count("hcho")).alias("mean_hcho")
    )


def top_cities_by_hcho(city_means: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    return top_k(city_means, k, F.desc_nulls_last("mean_hcho"), "city").select(
        "rank_no", "city", "mean_hcho"
    )


def hcho_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly formaldehyde z-scores against each pixel's annual baseline, and flag the hotspots."""
    return with_zscores(Tables(spark, data_dir).pixels_of("HCHO"))


def monthly_hotspot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formaldehyde hotspot count and maximum z-score for each month."""
    return hotspots_by_month(hcho_zscores(spark, data_dir))


def hotspot_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the hotspot months for each pollutant and pixel."""
    series_keys = ["pollutant", *PIXEL_KEYS]
    return hotspots_by_pixel(
        with_zscores(Tables(spark, data_dir).pixels, series_keys), series_keys
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each month's formaldehyde hotspots into connected regions, identified by their first pixel."""
    hotspots = hcho_zscores(spark, data_dir).filter("is_hotspot").drop("is_hotspot")
    return (
        label_regions(hotspots, by=["month_no"])
        .groupBy("month_no", "top_row", "top_col")
        .agg(
            F.count("*").alias("pixels"),
            F.avg("density").alias("mean_density"),
            F.max("zscore").alias("max_zscore"),
        )
    )


def city_hcho_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and write each city's monthly formaldehyde time series."""
    return Outputs(spark, out_dir).table(
        "city_hcho_series", sample_hcho_at_cities(Tables(spark, data_dir))
    )


def top_hcho_cities(
    spark: SparkSession, data_dir: str, k: int = TOP_CITIES
) -> DataFrame:
    """Rank the cities with the highest mean formaldehyde."""
    return top_cities_by_hcho(
        mean_hcho_by_city(sample_hcho_at_cities(Tables(spark, data_dir))), k
    )


def hcho_map_markers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one map marker per city, sized by its mean formaldehyde."""
    tables = Tables(spark, data_dir)
    city_means = with_coordinates(
        mean_hcho_by_city(sample_hcho_at_cities(tables)), tables.cities
    )
    return Outputs(spark, out_dir).map_layer("hcho_markers", hcho_markers(city_means))


def city_hotspot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's hotspot months, with its measured monthly and annual mean PM2.5."""
    tables = Tables(spark, data_dir)
    zscores = with_zscores(
        sample_hcho_at_cities(tables).withColumnRenamed("hcho", "density"),
        series=["city"],
    )
    city_hotspots = zscores.filter("is_hotspot").select(
        *CITY_MONTH_KEYS, F.col("density").alias("hcho"), "zscore"
    )

    by_city_month = tables.readings.dropna(subset=["ts"]).groupBy(
        "city", F.month("ts").alias("month_no")
    )
    monthly_totals = by_city_month.agg(
        F.sum("pm25").alias("total"), F.count("pm25").alias("n")
    )
    city_pm25 = monthly_totals.groupBy("city").agg(
        F.map_from_entries(
            F.collect_list(F.struct("month_no", F.try_divide("total", "n")))
        ).alias("by_month"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("annual_pm25"),
    )
    pm25 = F.try_element_at("by_month", "month_no").alias("pm25")
    return city_hotspots.join(city_pm25, "city", "left").select(
        *city_hotspots.columns, pm25, "annual_pm25"
    )
