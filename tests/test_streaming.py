"""Test that streaming output matches the reference SQL across incremental loads, failures and restarts."""

from datetime import date, datetime

import pytest

from hazeline.plans import fires_sql, hotspots_sql
from hazeline.sinks import upserts
from hazeline.sources import tables
from hazeline.streaming import features, final_tables_sql, rasters, readings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, make_reading, station_file_path
from tests.stops import get_file_mtimes, stopped_at_record

FIRST_READINGS = [
    make_reading("A", "2024-01-01", pm25=10),
    make_reading("A", "2024-06-01", pm25=NAN),
    make_reading("A", None, pm25=7),
]
LATER_READINGS = [
    make_reading("A", "2024-01-01", "2024-01-03", pm25=50),
    make_reading("A", "2024-01-01", "2024-01-04", pm25=900),
    make_reading("a", "2024-06-01", "2024-06-02", pm25=-3),
]
PARAMETRIZE_FAILURE_POINTS = pytest.mark.parametrize(
    "completed",
    [False, True],
    ids=["before the table's record", "before the stream's commit"],
)


@PARAMETRIZE_FAILURE_POINTS
def test_daily_means_recover_after_failure(spark, data, out_dir, completed):
    readings.stream_daily_means(
        spark, data.add("station_readings", FIRST_READINGS).path, out_dir
    )
    data.add("station_readings", LATER_READINGS)
    with stopped_at_record(upserts, 1, completed):
        readings.stream_daily_means(spark, data.path, out_dir)
    assert_matches_sql(
        readings.stream_daily_means(spark, data.path, out_dir),
        final_tables_sql.DAILY_MEANS,
        data.path,
    )


def test_upsert_rewrites_only_affected_weekly_partitions(spark, data, out_dir):
    data.add(
        "station_readings",
        [
            make_reading("A", "2024-01-07", pm25=10),
            make_reading("A", "2024-01-08", pm25=20),
        ],
    )
    readings.stream_daily_means(spark, data.path, out_dir)
    first_week_mtimes = get_file_mtimes(f"{out_dir}/daily_means/section=2024-01-01")
    data.add("station_readings", [make_reading("A", "2024-01-08", pm25=40)])
    daily_df = readings.stream_daily_means(spark, data.path, out_dir)
    assert_same_rows(
        daily_df.select("obs_date", "pm25"),
        [(date(2024, 1, 7), 10.0), (date(2024, 1, 8), 30.0)],
    )
    assert (
        first_week_mtimes
        and get_file_mtimes(f"{out_dir}/daily_means/section=2024-01-01")
        == first_week_mtimes
    )
    with pytest.raises(FileExistsError, match="other sections"):
        upserts.UpsertTable(
            spark,
            f"{out_dir}/daily_means",
            daily_df.schema,
            upserts.by_month("obs_date"),
        )


def test_each_reading_is_labelled_exactly_once(spark, data, out_dir):
    for batch in (FIRST_READINGS, LATER_READINGS, FIRST_READINGS):
        labelled_df = readings.stream_reading_aqi(
            spark, data.add("station_readings", batch).path, out_dir
        )
    assert_matches_sql(labelled_df, final_tables_sql.READING_AQI, data.path)


def test_daily_aqi_is_finalized_after_two_days_regardless_of_batching(
    spark, data, out_dir, monkeypatch
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    data.add("station_readings", FIRST_READINGS).add("station_readings", LATER_READINGS)
    daily_df = readings.stream_closed_day_aqi(spark, data.path, out_dir)
    assert_matches_sql(daily_df, final_tables_sql.CLOSED_DAY_AQI, data.path)
    published_df = readings.published_days(spark, out_dir).select(
        "pm25", "aqi_category", "is_final"
    )
    assert_same_rows(
        published_df, [(30.0, "Good", True), (None, None, False), (-3.0, "Good", False)]
    )
    rejected_df = spark.read.parquet(f"{out_dir}/unpublished_readings.parquet")
    assert_same_rows(
        rejected_df.select("pm25", "reason"), [(7.0, "undated"), (900.0, "late")]
    )
    assert rejected_df.select("batch").distinct().count() == 2


def test_each_landing_file_is_ingested_exactly_once(spark, data, out_dir):
    content = "Timestamp,PM2.5 (µg/m³)\n2024-01-01 00:00:00,10\n2024-01-01 00:15:00,20\nnot a time,1\n"
    readings.stream_station_files(
        spark, data.add_file(station_file_path("New Town"), content).path, out_dir
    )
    data.add_file(
        station_file_path("New Town", "resent/again"),
        "PM2.5 (µg/m³),Timestamp\n60,2024-01-01 09:00:00\n",
    )
    data.add_file("notes.csv", content)
    with stopped_at_record(upserts, 1):
        readings.stream_station_files(spark, data.path, out_dir)
    daily_df = readings.stream_station_files(spark, data.path, out_dir)
    assert_same_rows(
        daily_df.select("city", "files", "readings", "pm25"), [("New Town", 2, 3, 30.0)]
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/rejected_lines.parquet").select("line"),
        [("not a time,1",)],
    )


def make_fires(*days: date | None) -> list[dict]:
    return [{"acq_date": day} for day in days]


def test_fire_counts_include_arbitrarily_late_detections(spark, data, out_dir):
    data.add("fire_detections", make_fires(date(2024, 1, 1), date(2024, 12, 31), None))
    features.stream_daily_fire_counts(spark, data.path, out_dir)
    data.add(
        "fire_detections",
        make_fires(date(2024, 1, 1), date(2024, 1, 1), date(2023, 5, 5)),
    )
    with stopped_at_record(upserts, 1, completed=True):
        features.stream_daily_fire_counts(spark, data.path, out_dir)
    counts_df = features.stream_daily_fire_counts(spark, data.path, out_dir)
    assert_matches_sql(counts_df, fires_sql.DAILY_FIRE_COUNTS, data.path)
    assert_same_rows(
        upserts.read_upsert_table(spark, f"{out_dir}/daily_fire_counts"), counts_df
    )


def test_features_update_when_either_stream_has_new_data(spark, data, out_dir):
    def refresh_and_check_features():
        features_df = features.stream_daily_features(spark, data.path, out_dir)
        assert_matches_sql(features_df, final_tables_sql.DAILY_FEATURES, data.path)

    data.add("cities", [("A", 25, 77)]).add(
        "weather_grid", [(datetime(2024, 1, 1), 25, 77, 1, 2, 3, 4, 5, NAN)]
    )
    data.add("station_readings", FIRST_READINGS).add(
        "fire_detections", make_fires(date(2024, 6, 1), date(2024, 9, 9))
    )
    refresh_and_check_features()
    data.add("fire_detections", make_fires(date(2024, 1, 1), date(2024, 1, 1), None))
    with stopped_at_record(upserts, 2):
        features.stream_daily_features(spark, data.path, out_dir)
    refresh_and_check_features()
    data.add("station_readings", [*LATER_READINGS, make_reading("A", "2024-09-09")])
    refresh_and_check_features()


@PARAMETRIZE_FAILURE_POINTS
def test_hotspots_are_inserted_and_deleted_when_baseline_changes(
    spark, data, out_dir, completed
):
    series = {
        0: [1, 1, 1, 1, 1, 9, 9, 9, 9],
        1: [5, 1, 1, -1, NAN, 1, 1, 1, 1],
        5_000: [1, 7, 1, 1, 1, 1],
    }
    pixels = [
        ("HCHO", month, row, 0, value)
        for row in series
        for month, value in enumerate(series[row], start=1)
    ]
    data.add(
        "raster_pixels",
        [pixel for pixel in pixels if pixel[1] <= 6] + [("CO", 7, 5_000, 0, 99)],
    )
    hotspots_df = rasters.stream_hotspot_refresh(spark, data.path, out_dir)
    assert_same_rows(hotspots_df.select("pixel_row", "month_no"), [(0, 6), (5_000, 2)])

    data.add("raster_pixels", [pixel for pixel in pixels if pixel[1] > 6])
    with stopped_at_record(upserts, 1, completed):
        rasters.stream_hotspot_refresh(spark, data.path, out_dir)
    hotspots_df = rasters.stream_hotspot_refresh(spark, data.path, out_dir)
    assert_same_rows(hotspots_df.select("pixel_row", "month_no"), [(1, 1), (5_000, 2)])
    assert_matches_sql(hotspots_df, hotspots_sql.HCHO_HOTSPOTS, data.path)
