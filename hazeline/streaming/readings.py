"""Streaming jobs for station readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.functions.aqi import aqi_from_pm25, pm25_category
from hazeline.operators.rollups import (
    merge_total_aggs,
    means_from_totals,
    total_aggs,
    with_obs_date,
)
from hazeline.plans.stations import aqi_columns_from_mean
from hazeline.schema import CITY_DAY_KEYS, CORE_MEASURES
from hazeline.sinks.outputs import Outputs
from hazeline.sinks.upserts import UpsertTable
from hazeline.sources.landing import parse_station_files, read_landing
from hazeline.sources.tables import Tables
from hazeline.streaming.runner import (
    make_totals_combiner,
    daily_totals_table,
    merge_batch,
    run_stream,
    write_side_table,
)

# Allowed lateness: the maximum number of days between a reading's date and its delivery.
OPEN_DAYS = 2


def aggregate_daily_totals(
    readings: DataFrame, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return (
        with_obs_date(readings)
        .groupBy(*CITY_DAY_KEYS)
        .agg(*total_aggs(measures), *extra_aggs)
    )


def stream_reading_aqi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Label each incoming reading with its AQI and category, and append it to the output table."""
    out, pm25 = Outputs(spark, out_dir), F.col("pm25")
    labelled = (
        Tables(spark, data_dir)
        .stream("station_readings")
        .select(
            "city",
            "station_id",
            "ts",
            pm25,
            aqi_from_pm25(pm25).alias("aqi"),
            pm25_category(pm25).alias("aqi_category"),
        )
    )
    path = out.claim("reading_aqi.parquet")
    run_stream(
        labelled.writeStream.format("parquet").option("path", path),
        out,
        "reading_aqi",
        every,
    )
    return spark.read.schema(labelled.schema).parquet(path)


def stream_daily_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each city's daily means, accepting arbitrarily late readings."""
    out = Outputs(spark, out_dir)
    table = daily_totals_table(out, "daily_means", CORE_MEASURES)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        merge_batch(
            table,
            batch_id,
            aggregate_daily_totals(readings, CORE_MEASURES),
            make_totals_combiner(CORE_MEASURES),
        )

    stream = (
        Tables(spark, data_dir)
        .stream("station_readings")
        .select("city", "ts", *CORE_MEASURES)
    )
    run_stream(
        stream.writeStream.foreachBatch(process_batch), out, "daily_means", every
    )
    return table.read().select(
        *CITY_DAY_KEYS, "readings", *means_from_totals(CORE_MEASURES)
    )


def _published_table(out: Outputs) -> UpsertTable:
    return daily_totals_table(out, "published_days", ["pm25"], "last_delivered_on date")


def published_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output of :func:`stream_closed_day_aqi`, flagging days past the allowed lateness as ``is_final``."""
    totals = _published_table(Outputs(spark, out_dir)).read()
    latest_delivery = totals.agg(F.max("last_delivered_on")).scalar()
    means = totals.select(*CITY_DAY_KEYS, "readings", *means_from_totals(["pm25"]))
    return means.withColumns(
        aqi_columns_from_mean()
        | {"is_final": F.datediff(latest_delivery, "obs_date") > OPEN_DAYS}
    )


def stream_closed_day_aqi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish a daily AQI that is final after two days; route late and undated readings to a side table.

    Lateness is based on each reading's delivery date. A watermark would make it depend on batch
    boundaries, let one bad timestamp close days early, and silently drop late rows.
    """
    out = Outputs(spark, out_dir)
    table = _published_table(out)
    delay_days = F.datediff("delivered_on", F.col("ts").cast("date"))
    reject_reason = F.when(F.isnull("ts"), "undated").when(
        delay_days > OPEN_DAYS, "late"
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        latest_delivery = F.max("delivered_on").alias("last_delivered_on")
        changes = aggregate_daily_totals(
            readings.filter("reason IS NULL"), ["pm25"], latest_delivery
        )
        combine = make_totals_combiner(
            ["pm25"], F.max("last_delivered_on").alias("last_delivered_on")
        )
        run_concurrently(
            spark,
            lambda: write_side_table(
                out,
                "unpublished_readings",
                batch_id,
                readings.filter("reason IS NOT NULL"),
            ),
            lambda: merge_batch(table, batch_id, changes, combine),
        )

    stream = (
        Tables(spark, data_dir)
        .stream("station_readings")
        .withColumn("reason", reject_reason)
    )
    run_stream(
        stream.writeStream.foreachBatch(process_batch), out, "published_days", every
    )
    return published_days(spark, out.folder).drop("is_final")


def stream_station_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch the landing area and merge each new station file into the daily city means exactly once."""
    out = Outputs(spark, out_dir)
    table = daily_totals_table(out, "station_file_means", CORE_MEASURES, "files long")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        parsed = parse_station_files(files)
        by_file = (
            with_obs_date(parsed.accepted)
            .groupBy(*CITY_DAY_KEYS, "file_path")
            .agg(*total_aggs(CORE_MEASURES))
        )
        # Each file is ingested in full in exactly one batch, so file counts are additive across batches.
        changes = by_file.groupBy(*CITY_DAY_KEYS).agg(
            *merge_total_aggs(CORE_MEASURES), F.count("*").alias("files")
        )
        run_concurrently(
            spark,
            lambda: write_side_table(out, "rejected_lines", batch_id, parsed.rejected),
            lambda: merge_batch(
                table,
                batch_id,
                changes,
                make_totals_combiner(CORE_MEASURES, F.sum("files").alias("files")),
            ),
        )

    stream = read_landing(Tables(spark, data_dir), streaming=True)
    run_stream(
        stream.writeStream.foreachBatch(process_batch), out, "station_file_means", every
    )
    return table.read().select(
        *CITY_DAY_KEYS, "files", "readings", *means_from_totals(CORE_MEASURES)
    )
