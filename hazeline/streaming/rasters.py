"""Streaming hotspot detection for monthly formaldehyde rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.rasters import with_zscores
from hazeline.schema import ALL_MONTHS, PIXEL_KEYS
from hazeline.sinks.outputs import Outputs
from hazeline.sinks.upserts import UpsertTable, upsert_by_key
from hazeline.sources.tables import Tables
from hazeline.streaming.runner import merge_batch, run_stream

PIXEL_ROWS_PER_SECTION = 1_024

_STORED_SCHEMA = "pixel_row long, pixel_col long, hotspots array<struct<month_no: int, density: double, zscore: double>>"


def stream_hotspot_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update formaldehyde hotspots as new monthly rasters shift each pixel's baseline.

    The streaming state holds twelve densities per pixel. Each batch rescores the affected pixels and upserts their
    full hotspot lists, which covers inserted, updated and deleted hotspots.
    """
    out = Outputs(spark, out_dir)
    partition_expr = F.floor(F.col("pixel_row") / PIXEL_ROWS_PER_SECTION)
    table = UpsertTable(
        spark, out.claim("pixel_hotspots"), _STORED_SCHEMA, partition_expr
    )

    def process_batch(pixel_series: DataFrame, batch_id: int) -> None:
        merge_batch(
            table, batch_id, _collect_hotspots(pixel_series), upsert_by_key(PIXEL_KEYS)
        )

    valid_pixels = (
        Tables(spark, data_dir)
        .stream("raster_pixels")
        .filter("pollutant = 'HCHO' AND density >= 0")
    )
    monthly_aggs = [
        F.max(F.when(F.col("month_no") == month, F.col("density")))
        for month in ALL_MONTHS
    ]
    pixel_series = valid_pixels.groupBy(*PIXEL_KEYS).agg(
        F.array(*monthly_aggs).alias("densities")
    )
    run_stream(
        pixel_series.writeStream.outputMode("update").foreachBatch(process_batch),
        out,
        "pixel_hotspots",
        every,
    )
    return (
        table.read()
        .select(*PIXEL_KEYS, F.inline("hotspots"))
        .select("month_no", *PIXEL_KEYS, "density", "zscore")
    )


def _collect_hotspots(pixel_series: DataFrame) -> DataFrame:
    monthly_pixels = pixel_series.select(
        *PIXEL_KEYS, F.posexplode("densities").alias("months_before", "density")
    )
    hotspot = F.struct(
        (F.col("months_before") + 1).alias("month_no"), "density", "zscore"
    )
    hotspots = F.collect_list(F.when(F.col("is_hotspot"), hotspot))
    return (
        with_zscores(monthly_pixels)
        .groupBy(*PIXEL_KEYS)
        .agg(hotspots.alias("hotspots"))
    )
