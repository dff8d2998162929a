"""Incremental upsert jobs. Rerun them with the same ``out_dir`` as new data arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.joins import broadcast_if_small
from hazeline.operators.rollups import (
    merge_total_aggs,
    means_from_totals,
    total_aggs,
    with_obs_date,
)
from hazeline.schema import CITY_DAY_KEYS, CORE_MEASURES
from hazeline.sinks.outputs import Outputs
from hazeline.sinks.upserts import UpsertTable, by_month
from hazeline.sources.strips import (
    PIXEL_KEY,
    get_latest_pixels,
    join_strips_to_grids,
    explode_strips,
)
from hazeline.sources.tables import SCHEMAS, Tables
from hazeline.storage import materialize


def daily_means_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert monthly loads into the stored daily table, updating the days affected by late-arriving readings.

    A load contains all readings delivered in one month. Each stored day keeps partial aggregates per load, and a
    load that has changed since it was applied, such as the current month's, is replaced. The readings table must
    therefore contain either all or none of a month's deliveries. It is scanned once, and each load rewrites only
    the month partitions it has, or previously had, readings for.
    """
    out = Outputs(spark, out_dir)
    readings = with_obs_date(Tables(spark, data_dir).readings)
    checksum = F.sum(F.hash("city", "ts", "delivered_on", *CORE_MEASURES)).alias(
        "checksum"
    )
    load_totals = readings.groupBy(
        by_month("delivered_on").alias("load"), *CITY_DAY_KEYS
    ).agg(
        F.max("delivered_on").alias("last_delivered_on"),
        *total_aggs(CORE_MEASURES),
        checksum,
    )
    loads = out.table(
        "delivered_loads", load_totals.filter("load IS NOT NULL"), partition_by=["load"]
    )
    partials = loads.drop("checksum")
    table = UpsertTable(
        spark,
        out.claim("daily_totals"),
        _aggregate_daily_partials(partials).schema,
        by_month("obs_date"),
    )

    digest_expr = F.concat_ws(
        ":", F.sum("readings"), F.sum(F.col("checksum").cast("decimal(38, 0)"))
    )
    load_summaries = loads.groupBy("load").agg(
        digest_expr, F.collect_set(by_month("obs_date"))
    )
    applied_loads = table.progress or {}
    for load, digest, months in sorted(load_summaries.collect()):
        previous_state = applied_loads.get(load, {"content": None, "months": []})
        if previous_state["content"] != digest:
            applied_loads = applied_loads | {
                load: {"content": digest, "months": sorted(months)}
            }
            replace_load = partial(
                _merge_load, load, partials.filter(F.col("load") == load)
            )
            table.revise(
                sorted({*months, *previous_state["months"]}),
                replace_load,
                progress=applied_loads,
            )
    return table.read().select(
        *CITY_DAY_KEYS,
        "readings",
        "loads",
        "last_delivered_on",
        *means_from_totals(CORE_MEASURES),
    )


def _merge_load(load: str, parts: DataFrame, stored_days: DataFrame) -> DataFrame:
    other_partials = stored_days.select(*CITY_DAY_KEYS, F.inline("parts")).filter(
        F.col("load") != load
    )
    return _aggregate_daily_partials(other_partials.unionByName(parts))


def _aggregate_daily_partials(parts: DataFrame) -> DataFrame:
    """Combine per-load partial aggregates into city-day totals, keeping the partials in the ``parts`` column."""
    return parts.groupBy(*CITY_DAY_KEYS).agg(
        F.count("*").alias("loads"),
        F.max("last_delivered_on").alias("last_delivered_on"),
        *merge_total_aggs(CORE_MEASURES),
        F.collect_list(F.struct(*parts.drop(*CITY_DAY_KEYS).columns)).alias("parts"),
    )


def current_pixels(out: Outputs) -> UpsertTable:
    """Return the stored pixel table with its delivery metadata, which is null for the original pixels."""
    schema = f"{SCHEMAS['raster_pixels']}, delivered_at timestamp_ntz, file_path string"
    return UpsertTable(
        out.spark,
        out.claim("current_pixels"),
        schema,
        F.concat_ws("-", "pollutant", "month_no"),
    )


def raster_redelivery_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert redelivered rasters into a stored copy of the pixel table, taking each pixel from its latest file.

    Each pixel records its source delivery, so applying files is idempotent and order-independent.
    """
    tables = Tables(spark, data_dir)
    table = current_pixels(Outputs(spark, out_dir))
    if table.progress is None:
        table.replace_sections(tables.pixels, progress="copied")
    incoming_pixels = explode_strips(
        join_strips_to_grids(tables.read("raster_strips"), tables.read("raster_grids"))
    )
    table.merge(
        materialize(get_latest_pixels(incoming_pixels)),
        _upsert_latest_pixels,
        progress="merged",
    )
    return table.read().select(
        *PIXEL_KEY, "density", F.col("file_path").alias("source_file")
    )


def _upsert_latest_pixels(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``stored``, keeping the latest record for each pixel.

    Only redelivered pixels are deduplicated, so a small delivery does not shuffle the rasters it updates.
    """
    changed_keys = broadcast_if_small(changes.select(*PIXEL_KEY))
    unchanged_df = stored.join(changed_keys, PIXEL_KEY, "left_anti")
    matched_df = stored.filter("delivered_at IS NOT NULL").join(
        changed_keys, PIXEL_KEY, "left_semi"
    )
    return unchanged_df.unionByName(get_latest_pixels(matched_df.unionByName(changes)))
