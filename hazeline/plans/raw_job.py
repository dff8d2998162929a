"""End-to-end pipeline from raw files to a trained network, monthly AQI and formaldehyde hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.concurrency import run_concurrently
from hazeline.models.net_training import LARGE_NET, NetConfig
from hazeline.operators.rasters import sample_raster_files
from hazeline.plans.hcho_job import hcho_hotspot_job
from hazeline.plans.raw_import import import_tree
from hazeline.plans.satellite import pivot_pollutants
from hazeline.plans.surface_aqi import publish_surface_aqi
from hazeline.schema import CITY_MONTH_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables


def raw_folder_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cities_dir: str | None = None,
    net_config: NetConfig = LARGE_NET,
) -> DataFrame:
    """Import a directory tree of CSV, GeoTIFF and NetCDF files, then run the surface AQI and formaldehyde jobs.

    Imported tables and rejected records are written to ``out_dir/tables``, and the job outputs to ``out_dir``.
    Cities come from the ``cities`` table in ``cities_dir`` if given, otherwise from ``data_dir`` or, failing that,
    the built-in list. For the AQI, each raster is sampled using its own origin, so that rounding the origin cannot
    shift a city into an adjacent pixel.
    """
    out = Outputs(spark, out_dir)
    cities = Tables(spark, cities_dir).cities if cities_dir else None
    rasters = import_tree(Tables(spark, data_dir), out.within("tables"), cities)
    tables = Tables(spark, out.path("tables"))

    def write_satellite_database() -> DataFrame:
        samples = sample_raster_files(
            tables.cities, rasters.files, rasters.by_file, rasters.grids
        )
        return out.table(
            "satellite_database", pivot_pollutants(samples, CITY_MONTH_KEYS)
        )

    scored, _ = run_concurrently(
        spark,
        lambda: publish_surface_aqi(tables, write_satellite_database, out, net_config),
        lambda: hcho_hotspot_job(spark, tables.folder, out.folder),
    )
    return scored
