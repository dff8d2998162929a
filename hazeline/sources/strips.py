"""Convert rasters delivered as strips of samples into pixel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import sum_or_zero
from hazeline.schema import PIXEL_KEYS
from hazeline.sources.file_names import raster_month, raster_pollutant

PIXEL_KEY = ["pollutant", "month_no", *PIXEL_KEYS]


def join_strips_to_grids(strips: DataFrame, grids: DataFrame) -> DataFrame:
    """Parse ``pollutant`` and ``month_no`` from the file name and join the pollutant's grid dimensions.

    ``n_rows`` and ``n_cols`` are null for unmatched files. ``grids`` has one row per pollutant, so it is broadcast.
    """
    parsed = strips.withColumns(
        {"pollutant": raster_pollutant(), "month_no": raster_month()}
    )
    return parsed.join(
        F.broadcast(grids.select("pollutant", "n_rows", "n_cols")), "pollutant", "left"
    )


def explode_strips(joined_strips: DataFrame) -> DataFrame:
    """Explode the output of :func:`join_strips_to_grids` into one row per sample within the grid bounds."""
    samples = joined_strips.filter("pixel_row >= 0 AND pixel_row < n_rows").select(
        "*", F.posexplode("samples")
    )
    return (
        samples.withColumn("pixel_col", F.try_add("first_col", "pos"))
        .filter("pixel_col >= 0 AND pixel_col < n_cols")
        .select(
            "file_path",
            *PIXEL_KEY,
            F.nanvl("col", F.lit(None)).alias("density"),
            "delivered_at",
        )
    )


def summarize_dropped_by_file(joined_strips: DataFrame) -> DataFrame:
    """Return files from :func:`join_strips_to_grids` that were ``skipped`` or have ``samples_outside`` their grid."""
    length = F.greatest(F.size("samples"), F.lit(0))
    overlap = F.least(F.try_add("first_col", length), "n_cols") - F.greatest(
        "first_col", F.lit(0)
    )
    in_bounds_count = F.when(
        F.expr("pixel_row >= 0 AND pixel_row < n_rows") & (overlap > 0), overlap
    ).otherwise(0)
    is_skipped = F.col("n_rows").isNull()
    by_file = joined_strips.groupBy("file_path", is_skipped.alias("skipped"))
    dropped_counts = by_file.agg(
        sum_or_zero(F.when(~is_skipped, length - in_bounds_count)).alias(
            "samples_outside"
        )
    )
    return dropped_counts.filter("skipped OR samples_outside > 0")


def get_latest_pixels(pixels: DataFrame) -> DataFrame:
    """Deduplicate pixels by latest ``delivered_at``, breaking ties by greatest ``file_path``; nulls rank lowest."""
    latest = F.max(F.struct("delivered_at", "file_path", "density")).alias("newest")
    return pixels.groupBy(*PIXEL_KEY).agg(latest).select(*PIXEL_KEY, "newest.*")
