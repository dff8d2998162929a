"""Import raw provider files into the source tables that all other jobs read.

``data_dir`` contains either a ``raw`` directory tree or the same files packed into the ``landing_files``,
``geotiff_files`` and ``netcdf_files`` tables. The source tables are written to ``out_dir``.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.plans.ingest import RASTER_PARTITIONS, write_with_rejects
from hazeline.plans.satellite import report_missing_rasters
from hazeline.schema import ALL_MEASURES, SATELLITE_COLUMNS
from hazeline.sinks.outputs import Outputs
from hazeline.sources import geotiff, netcdf
from hazeline.sources.binary import load_delivered_files
from hazeline.sources.cities import indian_cities
from hazeline.sources.file_names import (
    fire_area,
    is_weather_file,
    raster_month,
    raster_pollutant,
    station_city,
)
from hazeline.sources.landing import (
    list_landing_paths,
    parse_fire_files,
    parse_station_files,
    read_landing,
)
from hazeline.sources.strips import (
    PIXEL_KEY,
    get_latest_pixels,
    join_strips_to_grids,
    explode_strips,
)
from hazeline.sources.tables import Tables
from hazeline.storage import stored

log = logging.getLogger(__name__)

_IMPORTED_TABLES = {
    "readings": "station_readings",
    "fires": "fire_detections",
    "weather": "weather_grid",
    "pixels": "raster_pixels",
    "grids": "raster_grids",
}


class ImportedRasters(NamedTuple):
    """Raster import result: grid-aligned file metadata, per-file pixels, deduplicated pixels and the common grids."""

    files: DataFrame
    by_file: DataFrame
    pixels: DataFrame
    grids: DataFrame


def import_rasters(tables: Tables, out: Outputs) -> ImportedRasters:
    """Write ``raster_grids`` and ``raster_pixels``, plus per-file pixels in ``raster_file_pixels`` if files overlap."""
    files = _filter_by_file_name(
        load_delivered_files(tables, "geotiff_files"),
        _is_raster_file(),
        out,
        "raster_files",
    )
    headers = geotiff.read_headers(files).withColumns(
        {"pollutant": raster_pollutant(), "month_no": raster_month()}
    )
    headers = _filter_readable_files(
        geotiff.flag_misaligned_files(stored(headers)), out, "raster_files"
    )
    aligned_files = stored(geotiff.align_to_common_grids(headers))
    grids, has_overlap, _ = run_concurrently(
        out.spark,
        lambda: out.table("raster_grids", geotiff.build_common_grids(aligned_files)),
        lambda: geotiff.has_overlapping_files(aligned_files, RASTER_PARTITIONS),
        lambda: report_missing_rasters(aligned_files, out),
    )
    decoded = explode_strips(
        join_strips_to_grids(geotiff.read_strips(aligned_files), grids)
    )
    by_file = out.table(
        "raster_file_pixels" if has_overlap else "raster_pixels",
        decoded,
        RASTER_PARTITIONS,
    )
    pixels = (
        out.table("raster_pixels", get_latest_pixels(by_file), RASTER_PARTITIONS)
        if has_overlap
        else by_file
    )
    return ImportedRasters(
        aligned_files, by_file, pixels.select(*PIXEL_KEY, "density"), grids
    )


def geotiff_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read monthly GeoTIFF files into ``raster_grids`` and ``raster_pixels``, using the latest file on overlap."""
    return import_rasters(Tables(spark, data_dir), Outputs(spark, out_dir)).pixels


def binary_raster_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import monthly GeoTIFF files, and return each pixel with its source file and its pollutant's grid."""
    rasters = import_rasters(Tables(spark, data_dir), Outputs(spark, out_dir))
    joined = rasters.by_file.join(F.broadcast(rasters.grids), "pollutant")
    return joined.select("file_path", *PIXEL_KEY, "density", *rasters.grids.columns[1:])


def binary_weather_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import NetCDF weather files, keeping the source file for each timestamp and grid cell."""
    out = Outputs(spark, out_dir)
    files = _filter_by_file_name(
        load_delivered_files(Tables(spark, data_dir), "netcdf_files"),
        is_weather_file(),
        out,
        "weather_files",
    )
    shapes = _filter_readable_files(
        stored(netcdf.read_shapes(files)), out, "weather_files"
    )
    return out.profiled_table("weather_grid", netcdf.read_weather(shapes))


def netcdf_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read NetCDF weather files into ``weather_grid``, one row per timestamp and grid cell."""
    return binary_weather_ingest(spark, data_dir, out_dir).drop("file_path")


def import_raw_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivered_on: str | None = None,
) -> DataFrame:
    """Import station, fire, raster and weather files as tables, and return their union tagged with ``source_table``.

    Each station file contains one city-wide series, which is stored as a single station. The delivery date of its
    readings is ``delivered_on`` (yyyy-mm-dd), defaulting to each reading's own date. Cities come from the ``cities``
    table in ``data_dir`` if it exists, otherwise from the built-in list. Files with unrecognised names are listed in
    ``skipped_files``.
    """
    out = Outputs(spark, out_dir)
    import_tree(Tables(spark, data_dir), out, delivered_on=delivered_on)
    tagged_dfs = [
        Tables(spark, out.folder)
        .read(table)
        .select(F.lit(name).alias("source_table"), "*")
        for name, table in _IMPORTED_TABLES.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    ).drop("station_id", "delivered_on")


def import_tree(
    tables: Tables,
    out: Outputs,
    cities: DataFrame | None = None,
    delivered_on: str | None = None,
) -> ImportedRasters:
    """Write all source tables as described in :func:`import_raw_folder`; ``cities`` overrides the default city list."""
    delivery_date = (
        F.lit(date.fromisoformat(delivered_on))
        if delivered_on
        else F.col("ts").cast("date")
    )
    if cities is None:
        cities = tables.cities if tables.has("cities") else indian_cities(out.spark)

    def import_readings() -> None:
        parsed = parse_station_files(read_landing(tables))
        readings = parsed.accepted.select(
            "city",
            F.xxhash64("city").alias("station_id"),
            "ts",
            delivery_date.alias("delivered_on"),
            *ALL_MEASURES,
        )
        write_with_rejects(out, "station_readings", readings, parsed.rejected)

    def import_fires() -> None:
        parsed = parse_fire_files(read_landing(tables))
        write_with_rejects(
            out, "fire_detections", parsed.accepted.drop("file_path"), parsed.rejected
        )

    rasters, *_ = run_concurrently(
        out.spark,
        lambda: import_rasters(tables, out),
        import_readings,
        import_fires,
        lambda: netcdf_ingest(out.spark, tables.folder, out.folder),
        lambda: out.table("cities", cities),
        lambda: out.report(
            "skipped_files",
            {
                "files": out.counted_table(
                    "skipped_files", _find_unrecognised_files(tables)
                )
            },
        ),
    )
    return rasters


def _is_raster_file() -> Column:
    return F.coalesce(raster_pollutant().isin(*SATELLITE_COLUMNS), F.lit(False))


def _filter_by_file_name(
    files: DataFrame, name_matches: Column, out: Outputs, name: str
) -> DataFrame:
    """Return the files that satisfy ``name_matches``, and list the rest in ``<name>_skipped``."""
    if count := out.counted_table(
        f"{name}_skipped", files.filter(~name_matches).select("file_path")
    ):
        log.info("%d files have other names; see %s_skipped", count, name)
    return files.filter(name_matches)


def _filter_readable_files(files: DataFrame, out: Outputs, name: str) -> DataFrame:
    """Return the files whose ``problem`` is null. List any others in ``<name>_rejected`` and log a warning."""
    rejected = files.filter("problem IS NOT NULL").select("file_path", "problem")
    if count := out.counted_table(f"{name}_rejected", rejected):
        log.warning("%d files could not be used; see %s_rejected", count, name)
    return files.filter("problem IS NULL")


def _find_unrecognised_files(tables: Tables) -> DataFrame:
    path_dfs = [
        tables.read(name).select("file_path")
        for name in ("geotiff_files", "netcdf_files")
        if tables.has(name)
    ]
    is_unrecognised = (
        F.coalesce(station_city(), fire_area()).isNull()
        & ~_is_raster_file()
        & ~is_weather_file()
    )
    return reduce(DataFrame.union, path_dfs, list_landing_paths(tables)).filter(
        is_unrecognised
    )
