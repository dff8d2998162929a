"""Upsert new raster deliveries into a pixel store and report the resulting hotspot changes.

Only the incoming data is shuffled, to match the store's bucketing. Each task then merges one bucket with its updates
and writes the corresponding bucket of a new store. The existing store is never modified, so an interrupted run is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.buckets import bucket_count, read_parquet, write_bucketed
from hazeline.operators.rasters import with_zscores
from hazeline.plans.pixel_store import STORE_SORT_COLUMNS, write_pixel_store
from hazeline.schema import PIXEL_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.strips import (
    PIXEL_KEY,
    summarize_dropped_by_file,
    get_latest_pixels,
    join_strips_to_grids,
    explode_strips,
)
from hazeline.sources.tables import SCHEMAS, Tables
from hazeline.storage import qualify_path

_DELIVERED_PIXELS_SCHEMA = (
    f"{SCHEMAS['raster_pixels']}, delivered_at timestamp_ntz, file_path string"
)


def pixel_store_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge new raster deliveries with the pixel store in ``store_dir``, and return the raised or cleared hotspots.

    The new store is written to ``out_dir/refreshed_store``; for the next delivery, pass it as ``store_dir`` with a
    different ``out_dir``. If ``store_dir`` is omitted, the store is first built from the pixels in ``data_dir``.
    Skipped files and files with out-of-bounds samples are listed in the ``raster_strips_rejected`` table.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    if store_dir is None:
        store_dir = write_pixel_store(tables.pixels, out.within("pixel_store"))
    strips = join_strips_to_grids(
        tables.read("raster_strips"), tables.read("raster_grids")
    )
    refreshed_dir = refresh_store(
        store_dir, explode_strips(strips), out.within("refreshed_store")
    )
    out.table("raster_strips_rejected", summarize_dropped_by_file(strips))
    return detect_hotspot_changes(
        Tables(spark, store_dir).pixels, Tables(spark, refreshed_dir).pixels
    )


def refresh_store(store_dir: str, updates: DataFrame, out: Outputs) -> str:
    """Write the result of :func:`upsert_pixels` as a new store with the same bucketing, and return its directory."""
    spark = out.spark
    source = Tables(spark, store_dir).path("raster_pixels")
    target = out.claim("raster_pixels.parquet")
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise FileExistsError(
            f"{store_dir} is being read and will not be replaced; choose another output folder"
        )
    write_bucketed(
        upsert_pixels(source, updates),
        target,
        PIXEL_KEYS,
        STORE_SORT_COLUMNS,
        bucket_count(spark, source),
    )
    return out.folder


def upsert_pixels(bucketed_path: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` with the stored pixels bucket by bucket, keeping the latest row per pollutant, pixel and month.

    Rows retain their delivery metadata, so the merge is idempotent and order-independent. The updates are
    deduplicated first to avoid bucket skew when many files cover the same pixel.
    """
    spark = updates.sparkSession
    latest_updates = get_latest_pixels(updates).repartition(
        bucket_count(spark, bucketed_path), *PIXEL_KEYS
    )
    return get_latest_pixels(
        read_parquet(spark, bucketed_path, _DELIVERED_PIXELS_SCHEMA).unionByName(
            latest_updates
        )
    )


def detect_hotspot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the pixel-months in ``after`` whose hotspot status changed, with their old and new values.

    A new value shifts its pixel's baseline, so it can also change the status of a month that was not redelivered.
    Each pixel's previous values (twelve per pollutant) are collected into one row. The join then uses only the
    bucket keys, so two stores with the same bucketing are compared without a shuffle.
    """
    series_keys = ["pollutant", *PIXEL_KEYS]
    raster_key = F.struct("pollutant", "month_no")
    previous = (
        with_zscores(before, series_keys)
        .groupBy(*PIXEL_KEYS)
        .agg(
            F.collect_list(F.when(F.col("is_hotspot"), raster_key)).alias(
                "hot_rasters"
            ),
            F.collect_list(
                F.struct(raster_key.alias("raster"), "density", "zscore")
            ).alias("values"),
        )
    )
    was_hotspot = F.coalesce(F.array_contains("hot_rasters", raster_key), F.lit(False))
    changed = (
        with_zscores(after, series_keys)
        .join(previous, PIXEL_KEYS, "left")
        .filter(F.col("is_hotspot") != was_hotspot)
    )
    previous_value = F.get(
        F.filter("values", lambda entry: entry["raster"] == raster_key), 0
    )
    return changed.select(
        *PIXEL_KEY,
        previous_value["density"].alias("density_before"),
        "density",
        previous_value["zscore"].alias("zscore_before"),
        "zscore",
        F.when(F.col("is_hotspot"), "raised").otherwise("cleared").alias("change"),
    )
