"""Streaming jobs for daily fire counts and for daily features that combine them with station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.rollups import means_from_totals, total_aggs, with_obs_date
from hazeline.plans.fires import count_fires_by_day, with_fire_count
from hazeline.plans.weather import CityWeather
from hazeline.schema import CITY_DAY_KEYS, WEATHER_VARIABLES
from hazeline.sinks.outputs import Outputs
from hazeline.sinks.upserts import UpsertTable
from hazeline.sources.tables import Tables, double_columns_ddl
from hazeline.storage import materialize
from hazeline.streaming.runner import (
    make_totals_combiner,
    daily_totals_table,
    merge_batch,
    run_stream,
)


def _fire_count_table(out: Outputs, name: str) -> UpsertTable:
    return UpsertTable(
        out.spark, out.claim(name), "acq_date date, fire_count long", F.year("acq_date")
    )


def _add_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("acq_date")
        .agg(F.sum("fire_count").alias("fire_count"))
    )


def stream_daily_fire_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the national daily fire counts, accepting arbitrarily late detections."""
    out = Outputs(spark, out_dir)
    table = _fire_count_table(out, "daily_fire_counts")

    def process_batch(fires: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch_id, count_fires_by_day(fires), _add_counts)

    stream = Tables(spark, data_dir).stream("fire_detections").select("acq_date")
    run_stream(
        stream.writeStream.foreachBatch(process_batch), out, "daily_fire_counts", every
    )
    return table.read()


def stream_daily_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each city-day's PM2.5, weather and fire count from readings and fire detections.

    The two streams run as one query, so they share a checkpoint and the table has a single writer. Detections that
    arrive after a day's readings update the existing rows for that date.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    weather = CityWeather.of(tables.cities, tables.weather).materialized()
    fire_counts = _fire_count_table(out, "feature_fire_counts")
    features = daily_totals_table(
        out,
        "daily_features",
        ["pm25"],
        double_columns_ddl(WEATHER_VARIABLES),
        "fire_count long",
    )

    def merge_and_enrich(stored: DataFrame, changes: DataFrame) -> DataFrame:
        totals = make_totals_combiner(["pm25"])(stored, changes)
        return with_fire_count(weather.attach_to(totals), fire_counts.read())

    def process_batch(events: DataFrame, batch_id: int) -> None:
        totals = materialize(
            events.groupBy("is_fire", *CITY_DAY_KEYS).agg(*total_aggs(["pm25"]))
        )
        fire_days = totals.filter("is_fire").select(
            "obs_date", F.col("readings").alias("fire_count")
        )
        merge_batch(
            fire_counts,
            batch_id,
            fire_days.withColumnRenamed("obs_date", "acq_date"),
            _add_counts,
        )
        existing_keys = features.read_sections_of(fire_days).select(*CITY_DAY_KEYS)
        affected_keys = existing_keys.join(
            F.broadcast(fire_days), "obs_date", "left_semi"
        )
        changes = (
            totals.filter("NOT is_fire")
            .drop("is_fire")
            .unionByName(affected_keys, allowMissingColumns=True)
        )
        merge_batch(features, batch_id, changes, merge_and_enrich)

    readings = with_obs_date(tables.stream("station_readings")).select(
        F.lit(False).alias("is_fire"), *CITY_DAY_KEYS, "pm25"
    )
    fires = with_obs_date(tables.stream("fire_detections"), "acq_date").select(
        F.lit(True).alias("is_fire"), "obs_date"
    )
    events = readings.unionByName(fires, allowMissingColumns=True)
    run_stream(
        events.writeStream.foreachBatch(process_batch), out, "daily_features", every
    )
    return features.read().select(
        *CITY_DAY_KEYS, *means_from_totals(["pm25"]), *WEATHER_VARIABLES, "fire_count"
    )
