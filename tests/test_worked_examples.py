"""Test jobs on small synthetic tables against hand-calculated expected rows."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.models.net_training import NetConfig
from hazeline.plans import (
    daily,
    fire_hcho,
    fires,
    hotspots,
    ingest,
    monthly,
    quality,
    satellite,
    scoring,
    stations,
)
from hazeline.plans.processed_csv import processed_csv_job
from hazeline.plans.surface_aqi import direct_monthly_aqi_job, surface_aqi_job
from hazeline.schema import BASE_FEATURES, SATELLITE_COLUMNS
from tests.compare import assert_same_rows
from tests.folders import NAN, DataFolder, make_reading, station_file_path, unit_grid


@pytest.fixture(scope="module")
def towns(spark, tmp_path_factory) -> str:
    """Create cities A-C in adjacent pixels, plus D, absent from the cities table. The stored model predicts 100 * CO.

    A's daily PM2.5 is 10, 40, missing and, in February, 100; the missing value is imputed with its median, 40. B has
    no PM2.5 and is imputed with 70, the global median of 10, 40, 40, 100, C's 200 and D's 300.
    """
    data = DataFolder(tmp_path_factory.mktemp("towns"))
    readings = [make_reading("A", "2024-01-01", pm25=10, co=0.45)] * 3 + [
        make_reading("A", "2024-01-02", pm25=40),
        make_reading("A", "2024-01-03", pm25=NAN),
        make_reading("A", "2024-02-01", pm25=100, co=0.45),
        make_reading("A", None, pm25=999),
        make_reading("B", "2024-01-01", co=0.15),
        make_reading("C", "2024-01-01", pm25=200, co=15.5),
        make_reading("D", "2024-01-01", pm25=300, co=1),
    ]
    hcho = {
        (1, 0): 0.0001,
        (1, 1): NAN,
        (1, 2): 0.0008,
        (2, 0): -0.00002,
        (2, 1): None,
        (2, 2): 0.0004,
    }
    pixels = [("HCHO", month, 0, col, value) for (month, col), value in hcho.items()]
    pixels += [
        (gas, month, 0, col, 1) for gas in ("NO2", "SO2", "CO") for month, col in hcho
    ]
    data.add("station_readings", readings).add("raster_pixels", pixels)
    data.add("cities", [("A", 29.5, 70.5), ("B", 29.5, 71.5), ("C", 29.5, 72.5)])
    data.add("raster_grids", map(unit_grid, SATELLITE_COLUMNS)).add(
        "weather_grid", [(datetime(2024, 1, 1), *[1] * 8)]
    )
    data.add("fire_detections", [{"acq_date": date(2024, 1, 9)}] * 2 + [{}])
    return (
        data.add("net_inputs", [("co", 0, 0, 1)])
        .add("net_units", [(1, 0, 0, [100])])
        .path
    )


@pytest.fixture(scope="module")
def field(spark, tmp_path_factory) -> str:
    """Create three HCHO pixels over six months, with fire detections.

    The first is 1 until June, when it is 7: mean 2, stddev √5. The second is constant, the third never valid.
    """
    data = DataFolder(tmp_path_factory.mktemp("field")).add(
        "raster_grids", [unit_grid("HCHO"), unit_grid("CO")]
    )
    pixels = [("HCHO", month, 0, 0, 7 if month == 6 else 1) for month in range(1, 7)]
    pixels += [
        ("HCHO", 2, 0, 1, 0),
        ("HCHO", 6, 0, 1, 0),
        ("HCHO", 6, 0, 2, -1),
        ("HCHO", 11, 0, 2, NAN),
    ]
    pixels += [("CO", 7, 0, 0, 3)]
    fire_rows = [(date(2024, 6, 1), 29.5, 70.5, 4)] * 2 + [
        (date(2024, 1, 1), 29.5, 70.5, NAN),
        (date(2024, 6, 1), 29.5, 71.5, 9),
        (date(2024, 6, 1), 29.5, 72.5, 9),
        (date(2024, 9, 1), 29.5, 70.5, 9),
        (None, 29.5, 70.5, 9),
    ]
    return data.add("raster_pixels", pixels).add("fire_detections", fire_rows).path


def test_two_stage_mean_weights_days_equally_and_direct_mean_by_reading_count(
    spark, towns
):
    two_stage_df = stations.monthly_surface_means(spark, towns).select(
        "city", "month_no", "days", "pm25"
    )
    common_rows = [("A", 2, 1, 100.0), ("C", 1, 1, 200.0), ("D", 1, 1, 300.0)]
    assert_same_rows(two_stage_df, [("A", 1, 3, 30.0), ("B", 1, 1, 70.0), *common_rows])
    direct_df = stations.monthly_means_direct(spark, towns).select(
        "city", "month_no", "readings", "pm25"
    )
    assert_same_rows(direct_df, [("A", 1, 5, 17.5), ("B", 1, 1, None), *common_rows])


def test_monthly_database_imputes_city_then_global_then_post_join_medians(spark, towns):
    monthly_df = monthly.monthly_database(spark, towns).select(
        "city", "month_no", "pm25", "sat_hcho", "nh3"
    )
    expected = [
        ("A", 1, 30.0, 0.0001),
        ("A", 2, 100.0, -0.00002),
        ("B", 1, 70.0, 0.0001),
        ("C", 1, 200.0, 0.0008),
    ]
    assert_same_rows(monthly_df, [(*row, None) for row in expected])


def test_monthly_database_can_exclude_days_with_missing_target(spark, towns):
    monthly_df = monthly.monthly_database(spark, towns, impute_target=False).select(
        "city", "month_no", "pm25"
    )
    assert_same_rows(monthly_df, [("A", 1, 25.0), ("A", 2, 100.0), ("C", 1, 200.0)])


def test_direct_monthly_database_imputes_only_after_join(spark, towns):
    monthly_df = monthly.direct_monthly_database(spark, towns).select(
        "city", "month_no", "pm25"
    )
    assert_same_rows(
        monthly_df, [("A", 1, 17.5), ("A", 2, 100.0), ("B", 1, 100.0), ("C", 1, 200.0)]
    )


@pytest.mark.parametrize(
    ("job", "january"), [(surface_aqi_job, 25.0), (direct_monthly_aqi_job, 17.5)]
)
def test_aqi_jobs_train_without_target_imputation(spark, towns, job, january):
    aqi_df = job(
        spark, towns, recipe=NetConfig((2,), passes=2), impute_target=False
    ).select("city", "month_no", "pm25")
    assert_same_rows(aqi_df, [("A", 1, january), ("A", 2, 100.0), ("C", 1, 200.0)])


def test_daily_null_profile(spark, towns):
    profile_df = quality.daily_null_profile(spark, towns).filter(
        "measure IN ('air_temp', 'xylene', 'co', 'pm25')"
    )
    expected = [
        ("air_temp", 9, 7, 7, 1),
        ("xylene", 9, 7, 7, 20),
        ("co", 2, 2, 0, 21),
        ("pm25", 2, 2, 1, 22),
    ]
    assert_same_rows(profile_df, expected)


def test_hcho_markers(spark, towns):
    expected = [
        ("A", 29.5, 70.5, 0.00004, 4.0, "red", "A<br>Mean HCHO=0.000040"),
        ("C", 29.5, 72.5, 0.0006, 60.0, "red", "C<br>Mean HCHO=0.000600"),
    ]
    assert_same_rows(hotspots.hcho_map_markers(spark, towns), expected)


def test_aqi_markers(spark, towns):
    expected = [
        (
            "A",
            1,
            29.5,
            70.5,
            75.0,
            10,
            "yellow",
            "City: A<br>AQI: 75.0<br>Category: Satisfactory<br>PM2.5: 45.0",
        ),
        (
            "B",
            1,
            29.5,
            71.5,
            25.0,
            10,
            "green",
            "City: B<br>AQI: 25.0<br>Category: Good<br>PM2.5: 15.0",
        ),
        (
            "C",
            1,
            29.5,
            72.5,
            1400.0,
            10,
            "darkred",
            "City: C<br>AQI: 1400.0<br>Category: Severe<br>PM2.5: 1550.0",
        ),
    ]
    assert_same_rows(scoring.aqi_map_markers(spark, towns), expected)


def test_pm25_heat_points_and_markers(spark, towns):
    expected = [
        ("A", 29.5, 70.5, 45.0, "Satisfactory", "lightgreen"),
        ("B", 29.5, 71.5, 15.0, "Good", "green"),
        ("C", 29.5, 72.5, 1550.0, "Severe", "darkred"),
    ]
    assert_same_rows(scoring.pm25_heat_feed(spark, towns), expected)
    expected_markers = [
        ("lightgreen", "<b>A</b><br>PM2.5: 45.0<br>AQI: Satisfactory"),
        ("green", "<b>B</b><br>PM2.5: 15.0<br>AQI: Good"),
        ("darkred", "<b>C</b><br>PM2.5: 1550.0<br>AQI: Severe"),
    ]
    assert_same_rows(
        scoring.pm25_map_markers(spark, towns).select("color", "popup"),
        expected_markers,
    )


def test_residual_feed(spark, towns):
    expected = [
        ("A", 1, 30.0, 45.0, -15.0),
        ("A", 2, 100.0, 45.0, 55.0),
        ("B", 1, 70.0, 15.0, 55.0),
        ("C", 1, 200.0, 1550.0, -1350.0),
    ]
    assert_same_rows(
        scoring.residual_feed(spark, towns), [(*row, 30.0, 200.0) for row in expected]
    )


def test_fire_hcho_scatter(spark, towns):
    january_rows = [("A", 1, 0.0001, 2), ("B", 1, None, 2), ("C", 1, 0.0008, 2)]
    february_rows = [
        ("A", 2, -0.00002, None),
        ("B", 2, None, None),
        ("C", 2, 0.0004, None),
    ]
    assert_same_rows(
        fire_hcho.fire_hcho_scatter(spark, towns), january_rows + february_rows
    )


def test_processed_csv_job_writes_display_headers_and_is_idempotent(
    spark, towns, out_dir
):
    def read_csv(name):
        parts = [
            file.read_text().splitlines()
            for file in Path(out_dir, f"{name}.csv").glob("*.csv")
        ]
        return parts[0][0], sorted(line for part in parts for line in part[1:])

    for _ in range(2):
        df = processed_csv_job(spark, towns, out_dir)
    assert_same_rows(
        df.filter("city = 'B'").select("pm25", "nh3", "sat_hcho", "aqi"),
        [(70.0, None, 0.0001, 25.0)],
    )
    header, rows = read_csv("final_aqi")
    assert header.startswith("City,Month,PM2.5 (µg/m³),") and len(rows) == 4
    assert header.endswith(
        ",SR (W/mt2),HCHO,NO2,SO2,CO,Pred_PM25,Error,AQI,AQI_Category,Latitude,Longitude"
    )
    assert (
        read_csv("satellite_database")[0] == "City,Month,HCHO,NO2,SO2,CO"
        and len(read_csv("daily_merged")[1]) == 7
    )
    expected_series = [
        "A,1,1.0E-4",
        "A,2,-2.0E-5",
        "B,1,",
        "B,2,",
        "C,1,8.0E-4",
        "C,2,4.0E-4",
    ]
    assert read_csv("city_hcho_series") == ("City,Month,HCHO", expected_series)


def test_raster_month_coverage(spark, field):
    coverage_df = quality.raster_month_coverage(spark, field)
    assert coverage_df.count() == 24
    expected = [("HCHO", 6, 3, 0, 1, 2, False), ("HCHO", 11, 1, 1, 0, 0, False)]
    expected += [("CO", 6, 0, 0, 0, 0, True), ("CO", 11, 0, 0, 0, 0, True)]
    assert_same_rows(coverage_df.filter("month_no IN (6, 11)"), expected)


def test_composite_value_range(spark, field):
    expected = [
        ("HCHO", "annual", 2, 0.0, 2.0),
        ("HCHO", "burning", 1, 1.0, 1.0),
        ("HCHO", "forest", 1, 1.0, 1.0),
    ]
    expected += [
        ("CO", "annual", 1, 3.0, 3.0),
        ("CO", "burning", 0, None, None),
        ("CO", "forest", 0, None, None),
    ]
    assert_same_rows(satellite.composite_value_range(spark, field), expected)


def test_monthly_hotspot_stats(spark, field):
    expected = [(month, 0, -(5**-0.5)) for month in range(1, 6)] + [
        (6, 1, 5**0.5),
        (11, 0, None),
    ]
    assert_same_rows(hotspots.monthly_hotspot_stats(spark, field), expected)


def test_pixel_fire_hcho_correlation(spark, field):
    # Deviations -1, -1, -1, -1, -1, 5 vs. fire counts 1, 0, 0, 0, 0, 2: sum of products 9, sums of squares 30 and 3.5.
    expected = [(0, 0, 6, 3, 9 / (30 * 3.5) ** 0.5), (0, 1, 2, 1, None)]
    assert_same_rows(fire_hcho.pixel_fire_hcho_correlation(spark, field), expected)


def test_hotspot_fire_overlap(spark, field):
    no_fire_rows = [(month, False, 1, 0, 0, 0.0) for month in range(2, 6)]
    expected = [(1, False, 1, 1, 1, 0.0), *no_fire_rows, (6, True, 1, 1, 2, 8.0)]
    assert_same_rows(fire_hcho.hotspot_fire_overlap(spark, field), expected)


def test_point_no2_sampling(spark, data):
    data.add("raster_grids", [unit_grid("NO2")])
    data.add(
        "raster_pixels",
        [("NO2", 1, 0, 0, 5), ("NO2", 2, 0, 0, -1), ("NO2", 3, 0, 0, NAN)],
    )
    data.add("raster_pixels", [("CO", 1, 0, 1, 9), ("NO2", 1, 0, -1, 9)])
    points = {
        "in": (3, "70.5, 29.5"),
        "nan": (NAN, "70, 30"),
        "bare": (1, "71.5, 29.5"),
        "west": (1, "69.5, 29.5"),
        "3d": (1, "70, 30, 1"),
    }
    data.add(
        "point_exports",
        [
            (name, no2, f'{{"coordinates": [{coords}]}}')
            for name, (no2, coords) in points.items()
        ],
    )
    expected = [
        ("in", 29.5, 70.5, 3.0, 2, 2.0, 1.0),
        ("nan", 30.0, 70.0, None, 2, 2.0, None),
        ("bare", 29.5, 71.5, 1.0, 0, None, None),
        ("west", 29.5, 69.5, 1.0, 0, None, None),
    ]
    assert_same_rows(satellite.point_no2_sampling(spark, data.path), expected)


def test_fire_hexbins_share_grid_across_seasons_and_accept_custom_extent(spark, data):
    southwest_fires = [
        (date(2024, 10, 1), 20, 70, 5),
        (date(2024, 4, 1), 20, 70, 2),
        (None, 20, 70, 1),
    ]
    data.add(
        "fire_detections",
        [
            *southwest_fires,
            (date(2024, 12, 1), 30, 80, 9),
            (date(2024, 4, 1), 50, 90, NAN),
        ],
    )
    hexbins_df = fires.fire_season_comparison(spark, data.path).drop("center_lon")
    # A grid 60 hexagons wide has 34 rows.
    assert_same_rows(
        hexbins_df,
        [(1, 60, 34, 30.0, 1, 9.0, 0.0, 0.0, 1), (1, 0, 0, 20.0, 3, 8.0, 5.0, 2.0, 2)],
    )
    bounded_df = fires.fire_density_hexbins(spark, data.path, "70,90,20,40").select(
        "hex_i", "hex_j", "fire_count"
    )
    assert_same_rows(bounded_df, [(0, 0, 3), (25, 14, 1)])


def test_feature_coverage_and_null_profile(spark, data):
    """A has four days of readings, the last without weather data. B has no coordinates, and C has no ozone values."""
    measures = dict.fromkeys(["pm25", *BASE_FEATURES], 1)
    readings = [
        make_reading("A", f"2024-01-0{day}", **measures) for day in (1, 2, 3, 4)
    ]
    readings += [
        make_reading("B", "2024-01-01", **measures),
        make_reading("C", "2024-01-01", **measures | {"ozone": NAN}),
    ]
    data.add("station_readings", readings).add(
        "cities", [("A", 1, 1), ("C", 1, 1)]
    ).add("fire_detections", [])
    data.add("weather_grid", [(datetime(2024, 1, day), *[1] * 8) for day in (1, 2, 3)])
    expected = [
        ("base", 9, 5, 1, 2),
        ("calendar", 12, 5, 1, 2),
        ("weather", 18, 3, 3, 1),
        ("fire", 19, 3, 3, 1),
    ]
    assert_same_rows(
        daily.feature_set_coverage(spark, data.path), [*expected, ("lag", 20, 2, 4, 1)]
    )
    weather_rows = [
        (name, 2, rank_no)
        for rank_no, name in enumerate(["blh", "d2m", "sp", "t2m", "u10", "v10"], 2)
    ]
    profile_df = daily.feature_null_profile(spark, data.path).filter("rank_no <= 9")
    assert_same_rows(
        profile_df,
        [("pm25_lag1", 3, 1), *weather_rows, ("ozone", 1, 8), ("air_temp", 0, 9)],
    )


def test_discovers_measures_in_station_files(spark, data):
    lines = [
        "Timestamp,Radon,Note,,Radon",
        "2024-01-01 00:00:00,2,ok,5,9",
        "2024-01-01 01:00:00,NA",
        "late,1,1",
    ]
    data.add_file(station_file_path("A"), "\n".join(lines))
    data.add_file(station_file_path("B"), 'Timestamp,"radon"\n2024-01-01 00:00:00,-3\n')
    expected = [("A", "Radon", 2, 1, 2.0), ("A", "radon", 2, 0, None)]
    expected += [("B", "Radon", 1, 0, None), ("B", "radon", 1, 1, -3.0)]
    assert_same_rows(
        ingest.discovered_measures_daily(spark, data.path).drop("obs_date"), expected
    )


def test_averages_arbitrary_numeric_reading_columns(spark, data):
    data.add(
        "station_readings",
        [
            make_reading("A", "2024-01-01", pm25=10),
            make_reading("A", "2024-01-01", pm25=NAN),
        ],
    )
    new_schema_table = pa.table(
        {
            "city": ["A"],
            "ts": [datetime(2024, 1, 2)],
            "PM0.1": [4],
            "remark": ["new sensor"],
        }
    )
    pq.write_table(
        new_schema_table, data.folder / "station_readings.parquet" / "newer.parquet"
    )
    assert len(stations.any_measures_monthly(spark, data.path).columns) == 3 + 23
    selected_df = stations.any_measures_monthly(
        spark, data.path, "PM0.1,remark,absent,pm25"
    )
    assert selected_df.first().asDict() == {
        "city": "A",
        "month_no": 1,
        "readings": 3,
        "PM0.1": 4.0,
        "pm25": 10.0,
    }
