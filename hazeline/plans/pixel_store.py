"""Store the raster stack bucketed by pixel, so that it is shuffled only once, at write time.

Rasters arrive monthly, but composites and anomalies are computed per pixel. The store is a ``raster_pixels`` table
that co-locates all months of each pixel. Its directory can be the ``data_dir`` of any job that reads only pixels,
such as ``pollutant_composites``, ``hcho_zscores`` and ``hotspot_frequency``, which then run without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from hazeline.buckets import is_bucketed, write_bucketed
from hazeline.concurrency import run_concurrently
from hazeline.operators.rasters import with_pixel_statistics
from hazeline.plans.satellite import report_missing_rasters, sample_satellite_at_points
from hazeline.schema import PIXEL_KEYS, SATELLITE_COLUMNS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables

# About 100 MB of Parquet. Each bucket is read by a single task.
ROWS_PER_BUCKET = 10_000_000
STORE_SORT_COLUMNS = ["pollutant", *PIXEL_KEYS, "month_no"]


def pixel_store_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute composites, anomalies, hotspots and city samples for all pollutants from the store in ``store_dir``.

    If ``store_dir`` is omitted, the store is first built at ``out_dir/pixel_store`` from the pixels in ``data_dir``.
    """
    out = Outputs(spark, out_dir)
    if store_dir is None:
        store_dir = write_pixel_store(
            Tables(spark, data_dir).pixels, out.within("pixel_store")
        )
    return analyse_pixel_store(spark, store_dir, data_dir, out.folder)


def write_pixel_store(pixels: DataFrame, store: Outputs) -> str:
    """Write the rows bucketed and sorted by pixel, overwriting any existing store, and return the store directory."""
    spark = store.spark
    target_buckets = max(
        math.ceil(pixels.count() / ROWS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    n_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    write_bucketed(
        pixels,
        store.claim("raster_pixels.parquet"),
        PIXEL_KEYS,
        STORE_SORT_COLUMNS,
        n_buckets,
    )
    return store.folder


def analyse_pixel_store(
    spark: SparkSession, store_dir: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the satellite samples for each city, and return the store's rows with per-pixel statistics added.

    The store is not modified and can be reused across sessions. ``data_dir`` only needs the ``cities`` and
    ``raster_grids`` tables.
    """
    store = Tables(spark, store_dir)
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    if not is_bucketed(spark, store.path("raster_pixels")):
        raise FileNotFoundError(f"{store_dir} holds no complete pixel store")
    pixels = store.pixels
    grids = tables.grids(SATELLITE_COLUMNS)
    run_concurrently(
        spark,
        lambda: out.table(
            "satellite_database",
            sample_satellite_at_points(tables.cities, ["city"], pixels, grids),
        ),
        lambda: report_missing_rasters(pixels, out),
    )
    return with_pixel_statistics(pixels)
