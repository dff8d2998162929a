"""Point sampling, composites and anomaly detection for monthly rasters stored as pixel rows.

Each pixel has at most twelve rows per pollutant, so grouping or windowing by pixel causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import round_for_comparison, mask_negative
from hazeline.operators.frames import explode_labeled_rows
from hazeline.operators.joins import bloom_prefilter
from hazeline.schema import ALL_MONTHS, COMPOSITE_SEASONS, PIXEL_KEYS

HOTSPOT_ZSCORE = 2.0


@dataclass(frozen=True)
class RasterGrid:
    """Georeferencing for a pollutant's north-up raster: north-west origin, pixel size and shape."""

    pollutant: str
    x0: float
    dx: float
    y0: float
    dy: float
    n_rows: int
    n_cols: int

    def pixel_of_point(self) -> dict[str, Column]:
        """Return expressions mapping ``latitude`` and ``longitude`` to ``pixel_row``, ``pixel_col`` and ``on_grid``."""
        row = F.floor((self.y0 - F.col("latitude")) / self.dy)
        col = F.floor((F.col("longitude") - self.x0) / self.dx)
        on_grid = row.between(0, self.n_rows - 1) & col.between(0, self.n_cols - 1)
        return {"pixel_row": row, "pixel_col": col, "on_grid": on_grid}

    def centre_of_pixel(self) -> dict[str, Column]:
        """Return the centre ``latitude`` and ``longitude`` of the pixel at ``pixel_row`` and ``pixel_col``."""
        return {
            "latitude": self.y0 - (F.col("pixel_row") + 0.5) * self.dy,
            "longitude": self.x0 + (F.col("pixel_col") + 0.5) * self.dx,
        }


def with_pixel_indices(points: DataFrame, grid: RasterGrid) -> DataFrame:
    """Drop points with missing coordinates and add ``pixel_row``, ``pixel_col`` and ``on_grid``."""
    return points.dropna(subset=["latitude", "longitude"]).withColumns(
        grid.pixel_of_point()
    )


def sample(
    points: DataFrame, pixels: DataFrame, grids: Iterable[RasterGrid]
) -> DataFrame:
    """Match points to their pixel rows across all grids in one join. Points outside a grid get no rows for it.

    Pixels are Bloom-filtered during the scan to avoid shuffling unmatched ones, even when there are many points.
    """
    index_exprs = {grid.pollutant: grid.pixel_of_point() for grid in grids}
    indexed = (
        points.select("*", explode_labeled_rows("pollutant", index_exprs))
        .filter("on_grid")
        .drop("on_grid")
    )
    keys = ["pollutant", *PIXEL_KEYS]
    return indexed.join(
        bloom_prefilter(
            pixels.filter(F.col("pollutant").isin(*index_exprs)), indexed, keys
        ),
        keys,
    )


def sample_raster_files(
    cities: DataFrame, files: DataFrame, pixels: DataFrame, grids: DataFrame
) -> DataFrame:
    """Sample ``density`` per city, pollutant and month using each file's own origin.

    Where files overlap, the one with the greatest ``file_path`` takes precedence. ``files`` holds each file's
    geotransform and offset on the common ``grids``, and ``pixels`` must include ``file_path``. Files are
    misaligned by less than one pixel, so only the 3x3 neighbourhood around each city needs to be searched.
    """
    row = F.expr("floor((y0 - latitude) / dy)")
    col = F.expr("floor((longitude - x0) / dx)")
    all_grids = grids.agg(
        F.collect_list(F.struct("pollutant", "x0", "dx", "y0", "dy"))
    ).scalar()
    neighbours = cities.withColumn("grids", all_grids).select(
        *cities.columns, F.inline("grids")
    )
    for name, pixel_index in zip(PIXEL_KEYS, (row, col), strict=True):
        neighbours = neighbours.withColumn(
            name, F.explode(F.sequence(pixel_index - 1, pixel_index + 1))
        )
    keys = ["pollutant", *PIXEL_KEYS]
    neighbours = neighbours.select(*cities.columns, *keys)
    geotransforms = files.select(
        "file_path", "x0", "dx", "y0", "dy", "row_shift", "col_shift"
    )
    candidates = neighbours.join(bloom_prefilter(pixels, neighbours, keys), keys).join(
        geotransforms, "file_path"
    )
    matched = candidates.filter(
        (row == F.expr("pixel_row - row_shift"))
        & (col == F.expr("pixel_col - col_shift"))
    )
    return matched.groupBy("city", "pollutant", "month_no").agg(
        F.max_by("density", "file_path").alias("density")
    )


def mask_invalid_densities(pixels: DataFrame) -> DataFrame:
    """Replace negative densities, which indicate failed retrievals, with null."""
    return pixels.withColumn("density", mask_negative(F.col("density")))


def _season_mean_aggs_by_name() -> dict[str, Column]:
    seasonal_aggs = {
        f"{season}_mean": F.avg(
            F.when(F.col("month_no").isin(*months), F.col("density"))
        )
        for season, months in COMPOSITE_SEASONS.items()
    }
    return {"annual_mean": F.avg("density"), **seasonal_aggs}


def season_mean_aggs() -> list[Column]:
    """Return aggregate expressions for ``annual_mean`` and each composite season's ``<season>_mean``."""
    return [mean.alias(name) for name, mean in _season_mean_aggs_by_name().items()]


def composites(pixels: DataFrame) -> DataFrame:
    """Compute the valid month count and annual and seasonal means per pollutant and pixel in one shuffle."""
    by_pixel = mask_invalid_densities(pixels).groupBy("pollutant", *PIXEL_KEYS)
    return by_pixel.agg(F.count("density").alias("valid_months"), *season_mean_aggs())


def strict_annual_mean(pixels: DataFrame) -> DataFrame:
    """Compute the per-pixel mean for a single pollutant, including negative values.

    The mean is null unless the pixel has a value for every month in the input.
    """
    expected_months = pixels.agg(F.count_distinct("month_no")).scalar()
    means = pixels.groupBy(*PIXEL_KEYS).agg(
        F.count("density").alias("months"), F.avg("density").alias("mean")
    )
    return means.select(
        *PIXEL_KEYS,
        F.when(F.col("months") == expected_months, F.col("mean")).alias("annual_mean"),
    )


def with_zscores(
    pixels: DataFrame,
    series: Sequence[str] = PIXEL_KEYS,
    threshold: float = HOTSPOT_ZSCORE,
) -> DataFrame:
    """Mask invalid densities and add ``zscore`` and ``is_hotspot`` relative to the baseline of each ``series``.

    The baseline is the mean and population standard deviation of the series' valid months; a constant series
    gets null z-scores. The result stays partitioned by ``series``, so grouping on it needs no second shuffle.
    """
    window = Window.partitionBy(*series)
    density = F.col("density")
    zscore = F.col("zscore")
    has_variation = F.min(density).over(window) < F.max(density).over(window)
    zscore_expr = F.try_divide(
        density - F.avg(density).over(window), F.stddev_pop(density).over(window)
    )
    # Compare as doubles first to short-circuit the slower decimal comparison for nearly all rows.
    is_hotspot = (
        zscore.isNotNull()
        & (zscore > threshold)
        & (round_for_comparison(zscore) > threshold)
    )
    return (
        mask_invalid_densities(pixels)
        .withColumn("zscore", F.when(has_variation, zscore_expr))
        .withColumn("is_hotspot", is_hotspot)
    )


def with_pixel_statistics(pixels: DataFrame) -> DataFrame:
    """Add z-scores, per-pixel composites and hotspot month counts, preserving the raw ``density``.

    All windows are partitioned by pixel, so input bucketed by pixel row and column needs no shuffle.
    """
    series = ["pollutant", *PIXEL_KEYS]
    window = Window.partitionBy(*series)
    return with_zscores(
        pixels.withColumn("delivered", F.col("density")), series
    ).select(
        *series,
        "month_no",
        F.col("delivered").alias("density"),
        F.count("density").over(window).alias("valid_months"),
        *[
            mean.over(window).alias(name)
            for name, mean in _season_mean_aggs_by_name().items()
        ],
        "zscore",
        "is_hotspot",
        F.count_if("is_hotspot").over(window).alias("hotspot_months"),
    )


def hotspots_by_month(scored_pixels: DataFrame) -> DataFrame:
    """Return the hotspot count and maximum z-score per month from :func:`with_zscores` output."""
    return scored_pixels.groupBy("month_no").agg(
        F.count_if("is_hotspot").alias("hotspot_pixels"),
        F.max("zscore").alias("max_zscore"),
    )


def hotspots_by_pixel(
    scored_pixels: DataFrame, series: Sequence[str] = PIXEL_KEYS
) -> DataFrame:
    """Return the count and list of hotspot months per series from :func:`with_zscores` output."""
    month_bit = F.when(F.col("is_hotspot"), F.expr("shiftleft(1, month_no)")).otherwise(
        0
    )
    months = [
        F.when(F.bit_get("bits", F.lit(month)) == 1, month) for month in ALL_MONTHS
    ]
    return (
        scored_pixels.groupBy(*series)
        .agg(F.bit_or(month_bit).alias("bits"))
        .select(
            *series,
            F.bit_count("bits").cast("long").alias("hotspot_months"),
            F.array_compact(F.array(*months)).alias("month_list"),
        )
    )
