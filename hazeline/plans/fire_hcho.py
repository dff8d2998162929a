"""Correlation between formaldehyde and fire activity, at city and pixel level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import pearson
from hazeline.operators.correlation import correlate
from hazeline.operators.rasters import with_pixel_indices, with_zscores
from hazeline.plans.fires import fire_count_and_frp_aggs, count_fires_by_month
from hazeline.plans.hotspots import sample_hcho_at_cities
from hazeline.schema import CITY_MONTH_KEYS, PIXEL_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables


def join_monthly_fire_counts(city_hcho: DataFrame, fire_counts: DataFrame) -> DataFrame:
    """Join each city-month's ``hcho`` to the national monthly ``fire_count``. At most twelve rows are broadcast."""
    return city_hcho.join(F.broadcast(fire_counts), "month_no", "left").select(
        *CITY_MONTH_KEYS, "hcho", "fire_count"
    )


def _build_city_fire_hcho_pairs(tables: Tables) -> DataFrame:
    return join_monthly_fire_counts(
        sample_hcho_at_cities(tables), count_fires_by_month(tables.fires)
    )


def _with_local_fires(pixel_months: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``fire_count`` and ``total_frp`` of each HCHO pixel and month.

    Fires are aggregated to one row per pixel, so the join shares its shuffle with other per-pixel operations.
    """
    gridded_fires = with_pixel_indices(
        tables.fires.dropna(subset=["acq_date"]), tables.grid("HCHO")
    )
    monthly = gridded_fires.groupBy(
        F.month("acq_date").alias("month_no"), *PIXEL_KEYS
    ).agg(*fire_count_and_frp_aggs())
    fires_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_no", F.struct("fire_count", "total_frp")))
    )
    joined = pixel_months.join(
        monthly.groupBy(*PIXEL_KEYS).agg(fires_by_month.alias("fires")),
        PIXEL_KEYS,
        "left",
    )
    fire_stats = F.try_element_at("fires", "month_no")
    return joined.withColumns(
        {
            name: F.coalesce(fire_stats[name], F.lit(0))
            for name in ("fire_count", "total_frp")
        }
    )


def fire_hcho_scatter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each city's monthly formaldehyde with the national monthly fire count, for a scatter plot."""
    return Outputs(spark, out_dir).table(
        "fire_hcho_scatter", _build_city_fire_hcho_pairs(Tables(spark, data_dir))
    )


def fire_hcho_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate city formaldehyde with the national monthly fire count, pooled across all cities."""
    return correlate(
        _build_city_fire_hcho_pairs(Tables(spark, data_dir)), "hcho", "fire_count"
    )


def city_fire_hcho_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's formaldehyde with the national monthly fire count."""
    return correlate(
        _build_city_fire_hcho_pairs(Tables(spark, data_dir)),
        "hcho",
        "fire_count",
        by=["city"],
    )


def pixel_fire_hcho_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate valid monthly formaldehyde with the pixel's own fire count, for each pixel with fires."""
    tables = Tables(spark, data_dir)
    pixel_months = _with_local_fires(
        tables.pixels_of("HCHO").filter("density >= 0"), tables
    )
    pixel_stats = pixel_months.groupBy(*PIXEL_KEYS).agg(
        F.count("*").alias("pairs"),
        F.sum("fire_count").alias("fire_count"),
        pearson(F.col("density"), F.col("fire_count")).alias("r"),
    )
    return pixel_stats.filter("fire_count > 0")


def hotspot_fire_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly fire activity between formaldehyde hotspots and the other pixels that have a z-score."""
    tables = Tables(spark, data_dir)
    zscores = with_zscores(tables.pixels_of("HCHO")).dropna(subset=["zscore"])
    return (
        _with_local_fires(zscores, tables)
        .groupBy("month_no", "is_hotspot")
        .agg(
            F.count("*").alias("pixels"),
            F.count_if(F.col("fire_count") > 0).alias("pixels_with_fire"),
            F.sum("fire_count").alias("fire_count"),
            F.sum("total_frp").alias("total_frp"),
        )
    )
