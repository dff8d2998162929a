"""Temporal and spatial aggregations of fire detections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import sum_or_zero
from hazeline.functions.seasons import in_season, season_name
from hazeline.operators.hexbin import HEX_CELL_KEYS, hexbin
from hazeline.operators.radius import join_within_radius
from hazeline.operators.ranking import with_rank
from hazeline.operators.rasters import with_pixel_indices
from hazeline.operators.regions import label_regions
from hazeline.operators.rollups import daily_counts, monthly_counts
from hazeline.schema import FIRE_SEASONS, PIXEL_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables

# Grid width, in hexagons from west to east, of the fire radiative power (FRP) maps and the density map.
POWER_MAP_WIDTH = 60
DENSITY_MAP_WIDTH = 50

NEARBY_RADIUS_KM = 25.0
MIN_DETECTIONS_PER_ACTIVE_PIXEL = 20


def count_fires_by_day(fires: DataFrame) -> DataFrame:
    return daily_counts(fires, "acq_date", "fire_count")


def count_fires_by_month(fires: DataFrame) -> DataFrame:
    return monthly_counts(fires, "acq_date", "fire_count")


def with_fire_count(daily_df: DataFrame, fire_counts: DataFrame) -> DataFrame:
    """Add the national ``fire_count`` per ``obs_date``, defaulting to 0. At most one row per date is broadcast."""
    broadcast_counts = F.broadcast(
        fire_counts.withColumnRenamed("acq_date", "obs_date")
    )
    joined = daily_df.join(broadcast_counts, "obs_date", "left")
    return joined.select(
        *daily_df.columns, F.coalesce("fire_count", F.lit(0)).alias("fire_count")
    )


def fire_count_and_frp_aggs() -> list[Column]:
    """Return the ``fire_count`` and ``total_frp`` aggregate expressions for a group of detections."""
    return [F.count("*").alias("fire_count"), sum_or_zero("frp").alias("total_frp")]


def aggregate_source_regions(fires: DataFrame) -> DataFrame:
    """Sum FRP per hex cell for the full year and for each fire season, each binned over its own extent."""
    season_filters = {
        name: in_season(F.col("acq_date"), months)
        for name, months in FIRE_SEASONS.items()
    }
    layers = {"annual": F.lit(True), **season_filters}
    cells = hexbin(
        fires.dropna(subset=["frp"]),
        POWER_MAP_WIDTH,
        *fire_count_and_frp_aggs(),
        layers=layers,
    )
    return cells.withColumnRenamed("layer", "season")


def daily_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nationwide fire detections per day."""
    return count_fires_by_day(Tables(spark, data_dir).fires)


def monthly_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nationwide fire detections per month of the year."""
    return count_fires_by_month(Tables(spark, data_dir).fires)


def fire_source_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum FRP per hex cell for the full year and for the stubble and forest fire seasons."""
    return aggregate_source_regions(Tables(spark, data_dir).fires)


def fire_density_hexbins(
    spark: SparkSession, data_dir: str, extent: str | None = None
) -> DataFrame:
    """Count detections per hex cell, over the data's extent or one given as "west,east,south,north"."""
    bbox = extent and [float(degrees) for degrees in extent.split(",")]
    fires = Tables(spark, data_dir).fires
    return hexbin(
        fires, DENSITY_MAP_WIDTH, F.count("*").alias("fire_count"), extent=bbox
    ).drop("layer")


def fire_season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hex cells by annual FRP, with a breakdown by fire season."""
    seasonal_aggs = [
        sum_or_zero(F.when(in_season(F.col("acq_date"), months), F.col("frp"))).alias(
            f"{name}_frp"
        )
        for name, months in FIRE_SEASONS.items()
    ]
    fires = Tables(spark, data_dir).fires.dropna(subset=["frp"])
    cells = hexbin(
        fires, POWER_MAP_WIDTH, *fire_count_and_frp_aggs(), *seasonal_aggs
    ).drop("layer")
    return with_rank(cells, F.round("total_frp", 2).desc(), *HEX_CELL_KEYS)


def fire_point_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every detection that has coordinates as a map point, partitioned by fire season."""
    located_fires = Tables(spark, data_dir).fires.dropna(
        subset=["latitude", "longitude"]
    )
    season = season_name(F.col("acq_date"), FIRE_SEASONS)
    points = located_fires.select(
        "longitude", "latitude", "acq_date", "frp", season.alias("season")
    )
    return Outputs(spark, out_dir).table("fire_points", points, partition_by=["season"])


def regional_fire_counts(
    spark: SparkSession, data_dir: str, radius_km: float = NEARBY_RADIUS_KM
) -> DataFrame:
    """Count daily fires within ``radius_km`` of each city, as a local alternative to the national count."""
    tables = Tables(spark, data_dir)
    nearby_fires = join_within_radius(
        tables.fires.dropna(subset=["acq_date"]), tables.cities, radius_km
    )
    return nearby_fires.groupBy("city", "acq_date").agg(*fire_count_and_frp_aggs())


def fire_source_clusters(
    spark: SparkSession,
    data_dir: str,
    min_detections: int = MIN_DETECTIONS_PER_ACTIVE_PIXEL,
) -> DataFrame:
    """Find major fire clusters: connected HCHO grid pixels with at least ``min_detections`` detections each."""
    tables = Tables(spark, data_dir)
    gridded_fires = with_pixel_indices(tables.fires, tables.grid("HCHO")).filter(
        "on_grid"
    )
    pixel_stats = gridded_fires.groupBy(*PIXEL_KEYS).agg(
        *fire_count_and_frp_aggs(),
        F.sum("latitude").alias("lat_sum"),
        F.sum("longitude").alias("lon_sum"),
    )
    clustered_pixels = label_regions(
        pixel_stats.filter(F.col("fire_count") >= min_detections)
    )
    return clustered_pixels.groupBy("top_row", "top_col").agg(
        F.count("*").alias("pixels"),
        F.sum("fire_count").alias("fire_count"),
        (F.sum("lat_sum") / F.sum("fire_count")).alias("center_lat"),
        (F.sum("lon_sum") / F.sum("fire_count")).alias("center_lon"),
        F.sum("total_frp").alias("total_frp"),
    )
