from datetime import date
from pathlib import Path

import numpy as np
import pytest

from hazeline.operators.joins import UnknownCityError
from hazeline.plans import daily, quality, quality_sql, stations, stations_sql
from hazeline.schema import CORE_MEASURES, MEASURE_HEADERS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, make_reading, report


def test_daily_mean_skips_missing_values_and_null_timestamps(spark, data):
    values = {"00:00": 10, "00:15": 20, "00:30": None, "00:45": NAN}
    data.add(
        "station_readings",
        [
            make_reading("A", f"2024-01-01 {time}", pm25=pm25)
            for time, pm25 in values.items()
        ],
    )
    data.add("station_readings", [make_reading("A", None, pm25=99)])
    daily_df = stations.station_daily_means(spark, data.path).select(
        "city", "obs_date", "readings", "pm25", "pm10"
    )
    assert_same_rows(daily_df, [("A", date(2024, 1, 1), 4, 15.0, None)])


def test_dates_are_independent_of_session_time_zone(spark, data, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    times = [
        "2024-03-10 02:30",
        "2024-03-10 03:30",
        "2024-03-31 23:45",
        "2024-04-01 00:00",
    ]
    data.add(
        "station_readings", [make_reading("A", time, pm25=1) for time in times]
    ).add("cities", [])
    assert_matches_sql(
        stations.monthly_means_direct(spark, data.path),
        stations_sql.MONTHLY_MEANS_DIRECT,
        data.path,
    )
    assert_matches_sql(
        quality.city_coverage_check(spark, data.path),
        quality_sql.CITY_COVERAGE_CHECK,
        data.path,
    )


def test_cleaning_imputes_city_median_and_reports_remaining_nulls(spark, data, out_dir):
    rows = [
        ("b", "2024-02-01", 1),
        ("b", "2024-02-02", 3),
        ("b", "2024-02-03", None),
        ("Z", "2024-12-31", None),
    ]
    data.add(
        "station_readings",
        [make_reading(city, day, pm25=pm25) for city, day, pm25 in rows],
    )
    cleaned_df = stations.station_daily_clean(spark, data.path, out_dir).select(
        "city_id", "day_of_year", "pm25"
    )
    assert_same_rows(
        cleaned_df, [(1, 32, 1.0), (1, 33, 3.0), (1, 34, 2.0), (0, 366, None)]
    )
    assert report(out_dir, "station_daily_clean")["nulls"] == 1 + 4 * 15


def test_lag_uses_previous_reported_day(spark, data):
    values = {"2024-01-01": 1, "2024-01-03": 2, "2024-01-04": 5}
    data.add(
        "station_readings",
        [make_reading("A", day, pm25=pm25) for day, pm25 in values.items()],
    )
    lag_df = stations.pm25_lag(spark, data.path).drop("city", "obs_date")
    assert_same_rows(
        lag_df,
        [
            (1.0, None, None, 1.5, None),
            (2.0, 1.0, 2, 1.0, None),
            (5.0, 2.0, 1, 2.0, 2.0),
        ],
    )


def test_daily_join_keeps_days_without_weather_or_fires(spark, data, out_dir):
    data.add(
        "station_readings",
        [
            make_reading("A", "2024-01-01"),
            make_reading("A", "2024-01-02"),
            make_reading("a", "2024-01-01"),
        ],
    )
    data.add("cities", [("A", 25.1, 77.0)]).add(
        "fire_detections", [{"acq_date": date(2024, 1, 1)}] * 2 + [{}]
    )
    data.add(
        "weather_grid",
        [
            {
                "valid_time": make_reading("", "2024-01-01 06:00")["ts"],
                "lat": 25,
                "lon": 77,
                "blh": 900,
            }
        ],
    )
    merged_df = daily.daily_merged_table(spark, data.path, out_dir).select(
        "city", "day_of_year", "blh", "fire_count"
    )
    assert_same_rows(
        merged_df, [("A", 1, 900.0, 2), ("A", 2, None, 0), ("a", 1, None, 2)]
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/city_codes.parquet"), [("A", 0), ("a", 1)]
    )
    assert report(out_dir, "daily_merged")["rows"] == 3


def test_duplicate_counts_are_exact_for_irregular_timestamps(spark, data):
    times = [
        "00:00",
        "00:00",
        "00:00:00.000001",
        "00:00:01",
        "00:07",
        "00:15",
        "11:45",
        "12:00",
        "23:45",
        "23:45",
    ]
    data.add(
        "station_readings", [make_reading("A", f"2024-01-01 {time}") for time in times]
    )
    data.add(
        "station_readings",
        [
            make_reading("A", "2024-01-01", station_id=2),
            make_reading("A", None),
            make_reading("B", None),
        ],
    )
    data.add("cities", [("A", 1, 2), ("C", 3, 4)])
    coverage_df = quality.city_coverage_check(spark, data.path)
    assert_matches_sql(coverage_df, quality_sql.CITY_COVERAGE_CHECK, data.path)
    expected = [("A", "ok", 2), ("B", "no_coordinates", 0), ("C", "no_readings", 0)]
    assert_same_rows(
        coverage_df.select("city", "status", "repeated_readings"), expected
    )
    with pytest.raises(UnknownCityError, match="'B'"):
        quality.city_coverage_check(spark, data.path, strict=True)


def test_approx_city_medians_meet_rank_tolerance_and_only_fill_missing_values(
    spark, data, out_dir
):
    rng = np.random.default_rng(7)
    sizes = {"huge": 20_000, "one": 1, "two": 2, "three": 3, "silent": 0}
    observed = {city: rng.lognormal(size=size) - 1 for city, size in sizes.items()}
    for part in range(3):
        rows = [
            make_reading(city, None, pm25=value)
            for city in observed
            for value in [*observed[city][part::3], None, NAN]
        ]
        data.add("station_readings", rows)

    medians_df = stations.approx_city_median_fill(spark, data.path, out_dir)
    assert medians_df.count() == len(sizes) * len(CORE_MEASURES)
    expected = []
    for city, _, observed_count, missing_count, median in medians_df.filter(
        "measure = 'pm25'"
    ).collect():
        assert (observed_count, missing_count, median is None) == (
            sizes[city],
            6,
            city == "silent",
        )
        if median is not None:
            assert (
                max((observed[city] < median).mean(), (observed[city] > median).mean())
                <= 0.51
            )
        expected += [
            (city, value) for value in [*observed[city].tolist(), *[median] * 6]
        ]
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/filled_readings.parquet").select("city", "pm25"),
        expected,
    )


def test_csv_export_round_trips_and_overwrites_previous_output(spark, data, out_dir):
    names = ["Port, Upper", ' padded "quote" ', "back\\slash\\", "दिल्ली", "#1"]
    names += ["two\nlines", "a\r\nb", "", " ", "null"]
    data.add(
        "station_readings",
        [make_reading(name, "2024-01-01", pm25=0.1 + 0.2, co=1e-7) for name in names],
    )
    stations.daily_csv_export(spark, data.path, out_dir)
    exported_df = stations.daily_csv_export(spark, data.path, out_dir).select(
        "city", "pm25", "co", "no2"
    )
    assert sorted(map(tuple, exported_df.collect())) == [
        (name, 0.1 + 0.2, 1e-7, None) for name in sorted(names)
    ]
    for file in Path(out_dir).rglob("part-*.csv"):
        assert file.read_text().splitlines()[0] == ",".join(
            ["City", "Date", *MEASURE_HEADERS.values()]
        )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (stations.monthly_surface_means, stations_sql.MONTHLY_SURFACE_MEANS),
        (stations.station_daily_clean, stations_sql.STATION_DAILY_CLEAN),
        (stations.sparse_column_pruning, stations_sql.SPARSE_COLUMN_PRUNING),
        (quality.daily_null_profile, quality_sql.DAILY_NULL_PROFILE),
        (quality.reading_summary, quality_sql.READING_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_handle_empty_input(spark, data, job, sql):
    data.add("station_readings", [])
    assert_matches_sql(job(spark, data.path), sql, data.path)
