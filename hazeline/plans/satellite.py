"""Satellite pollutant composites and raster sampling at cities and points."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.operators.frames import explode_labeled_rows
from hazeline.operators.joins import lookup_join, bloom_prefilter
from hazeline.operators.rasters import (
    RasterGrid,
    composites,
    with_pixel_indices,
    sample,
    strict_annual_mean,
)
from hazeline.schema import ALL_MONTHS, COMPOSITE_SEASONS, PIXEL_KEYS, SATELLITE_COLUMNS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.points import with_position
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

log = logging.getLogger(__name__)


def sample_satellite_at_cities(tables: Tables) -> DataFrame:
    """Return one column per pollutant for the city-months covered by all four rasters. Negative values are kept."""
    return sample_satellite_at_points(
        tables.cities, ["city"], tables.pixels, tables.grids(SATELLITE_COLUMNS)
    )


def sample_satellite_at_points(
    points: DataFrame,
    keys: Sequence[str],
    pixels: DataFrame,
    grids: Sequence[RasterGrid],
) -> DataFrame:
    """Like :func:`sample_satellite_at_cities`, but for arbitrary points uniquely identified by ``keys``."""
    return pivot_pollutants(sample(points, pixels, grids), [*keys, "month_no"])


def pivot_pollutants(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot densities to one column per pollutant, keeping only the ``keys`` with a sample for every pollutant."""
    density_columns = [
        F.max(F.when(F.col("pollutant") == pollutant, F.col("density"))).alias(column)
        for pollutant, column in SATELLITE_COLUMNS.items()
    ]
    pivoted = samples.groupBy(*keys).agg(
        F.count("*").alias("rasters"), *density_columns
    )
    return pivoted.filter(F.col("rasters") == len(SATELLITE_COLUMNS)).drop("rasters")


def report_missing_rasters(rasters: DataFrame, outputs: Outputs) -> None:
    """Log and report each expected ``pollutant`` and ``month_no`` pair missing from ``rasters``."""
    expected = rasters.filter(
        F.col("pollutant").isin(*SATELLITE_COLUMNS)
        & F.col("month_no").isin(*ALL_MONTHS)
    )
    found = set(
        map(tuple, expected.select("pollutant", "month_no").distinct().collect())
    )
    missing = [
        (pollutant, month)
        for pollutant in SATELLITE_COLUMNS
        for month in ALL_MONTHS
        if (pollutant, month) not in found
    ]
    for pollutant, month in missing:
        log.warning(
            "no %s raster for month %d, so that month is left out", pollutant, month
        )
    outputs.report(
        "absent_rasters",
        [{"pollutant": pollutant, "month_no": month} for pollutant, month in missing],
    )


def write_satellite_database(tables: Tables, outputs: Outputs) -> DataFrame:
    """Write the result of :func:`sample_satellite_at_cities` and warn about missing monthly rasters."""
    satellite_df, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("satellite_database", sample_satellite_at_cities(tables)),
        lambda: report_missing_rasters(tables.pixels, outputs),
    )
    return satellite_df


def satellite_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sample the four pollutants' monthly rasters at every city and write them as one wide table."""
    return write_satellite_database(Tables(spark, data_dir), Outputs(spark, out_dir))


def pollutant_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual, burning-season and forest-fire-season mean composites per pollutant from valid pixels."""
    return composites(Tables(spark, data_dir).pixels)


def unmasked_annual_hcho(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual mean formaldehyde per pixel, including negative retrievals; null if any month is missing."""
    return strict_annual_mean(Tables(spark, data_dir).pixels_of("HCHO"))


def composite_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value range of each composite, for validation and colour scales."""
    seasons = {
        season: {"mean": F.col(f"{season}_mean")}
        for season in ("annual", *COMPOSITE_SEASONS)
    }
    means = pollutant_composites(spark, data_dir).select(
        "pollutant", explode_labeled_rows("season", seasons)
    )
    return means.groupBy("pollutant", "season").agg(
        F.count("mean").alias("pixels"),
        F.min("mean").alias("min_mean"),
        F.max("mean").alias("max_mean"),
    )


def point_no2_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exported NO2 point with the mean of the monthly NO2 rasters at its location."""
    tables = Tables(spark, data_dir)
    points = materialize(
        with_pixel_indices(
            with_position(tables.read("point_exports")).drop("geo"), tables.grid("NO2")
        )
    )
    candidate_pixels = bloom_prefilter(
        tables.pixels_of("NO2"), points.filter("on_grid"), PIXEL_KEYS
    )
    means = candidate_pixels.groupBy(*PIXEL_KEYS).agg(
        F.count("density").alias("n"), F.avg("density").alias("mean")
    )
    raster_mean = F.when(F.col("on_grid"), F.col("mean"))
    return lookup_join(points, materialize(means), PIXEL_KEYS, "left").select(
        "system_index",
        "latitude",
        "longitude",
        "no2_density",
        F.coalesce(F.when(F.col("on_grid"), F.col("n")), F.lit(0)).alias("months"),
        raster_mean.alias("raster_mean"),
        (F.col("no2_density") - raster_mean).alias("difference"),
    )
