"""End-to-end formaldehyde analysis job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.functions.numbers import has_variation
from hazeline.operators.correlation import correlate
from hazeline.operators.feeds import hcho_markers
from hazeline.operators.joins import with_coordinates
from hazeline.operators.rasters import hotspots_by_month, season_mean_aggs, with_zscores
from hazeline.operators.statistics import value_range
from hazeline.plans.fire_hcho import join_monthly_fire_counts
from hazeline.plans.fires import count_fires_by_month, aggregate_source_regions
from hazeline.plans.hotspots import (
    sample_hcho_at_cities,
    top_cities_by_hcho,
    mean_hcho_by_city,
)
from hazeline.schema import PIXEL_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize


def hcho_hotspot_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write composites, hotspots, city series, fire correlation and source regions; return the pixel maps."""
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    pixel_maps, *_ = run_concurrently(
        spark,
        lambda: _write_pixel_maps(tables, out),
        lambda: _write_city_results(tables, out),
        lambda: out.table(
            "fire_source_regions", aggregate_source_regions(tables.fires)
        ),
    )
    return pixel_maps


def _write_pixel_maps(tables: Tables, out: Outputs) -> DataFrame:
    """Write composites, annual standard deviation, hotspot frequency and monthly stats, with one shuffle by pixel."""
    annual_mean, *seasonal_means = season_mean_aggs()
    by_pixel = with_zscores(tables.pixels_of("HCHO")).groupBy(*PIXEL_KEYS)
    maps = materialize(
        by_pixel.agg(
            annual_mean,
            (F.stddev_pop("density") * has_variation("density").cast("int")).alias(
                "annual_std"
            ),
            *seasonal_means,
            F.count_if("is_hotspot").alias("hotspot_months"),
            F.collect_list(F.struct("month_no", "zscore", "is_hotspot")).alias(
                "months"
            ),
        )
    )
    written_df = out.table("hcho_pixel_maps", maps.drop("months"))
    stats = out.report(
        "monthly_hotspot_stats",
        hotspots_by_month(maps.select(F.inline("months"))).orderBy("month_no"),
    )
    out.report(
        "hcho_rasters",
        {
            "months": [row["month_no"] for row in stats],
            "annual_range": value_range(written_df, "annual_mean"),
        },
    )
    return written_df


def _write_city_results(tables: Tables, out: Outputs) -> None:
    city_hcho = out.table("city_hcho_series", sample_hcho_at_cities(tables))
    city_means = mean_hcho_by_city(city_hcho)
    out.report("top_hcho_cities", top_cities_by_hcho(city_means))
    out.map_layer(
        "hcho_markers", hcho_markers(with_coordinates(city_means, tables.cities))
    )

    fire_counts = out.table("monthly_fire_counts", count_fires_by_month(tables.fires))
    out.report("monthly_fire_counts", fire_counts.orderBy("month_no"))
    pairs = out.table(
        "fire_hcho_scatter", join_monthly_fire_counts(city_hcho, fire_counts)
    )
    out.report("fire_hcho_correlation", correlate(pairs, "hcho", "fire_count"))
