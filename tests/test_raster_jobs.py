import logging

import pytest

from hazeline.plans import (
    fire_hcho_sql,
    fires_sql,
    hcho_job,
    hotspots,
    hotspots_sql,
    satellite,
)
from hazeline.schema import ALL_MONTHS, SATELLITE_COLUMNS
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.folders import NAN, read_map_features, make_reading, report, unit_grid


def year(
    col: int, densities: list, pollutant: str = "HCHO", row: int = 0
) -> list[tuple]:
    """Build one row per month for a single pixel, starting in January."""
    return [
        (pollutant, month, row, col, density)
        for month, density in enumerate(densities, start=1)
    ]


def test_composites_assign_seasons_by_month_number(spark, data):
    data.add(
        "raster_pixels",
        year(0, ALL_MONTHS) + year(1, [-1, NAN, None, 0]) + [("HCHO", 12, 0, 2, 5)],
    )
    composites_df = satellite.pollutant_composites(spark, data.path).drop(
        "pollutant", "pixel_row"
    )
    assert_same_rows(
        composites_df,
        [(0, 12, 6.5, 8.5, 4.0), (1, 1, 0.0, None, 0.0), (2, 1, 5.0, 5.0, None)],
    )


def test_unmasked_mean_keeps_negatives_and_requires_every_delivered_month(spark, data):
    data.add(
        "raster_pixels",
        year(0, [-3, 1, 8])
        + year(1, [1, NAN, 1])
        + year(2, [1, 1])
        + year(3, [1] * 4, "CO"),
    )
    assert_same_rows(
        satellite.unmasked_annual_hcho(spark, data.path),
        [(0, 0, 2.0), (0, 1, None), (0, 2, None)],
    )


def test_hotspots_require_six_valid_months_and_nonzero_variance(spark, data):
    spike = [0] * 11 + [1]
    five_months = [0.1] * 4 + [0.7]
    constant = [0.1] * 12
    masked = [-1] * 12
    data.add(
        "raster_pixels",
        year(0, spike) + year(1, five_months) + year(2, constant) + year(3, masked),
    )
    max_zscores_df = (
        hotspots.hcho_zscores(spark, data.path).groupBy("pixel_col").max("zscore")
    )
    assert_same_rows(max_zscores_df, [(0, 11**0.5), (1, 2.0), (2, None), (3, None)])
    frequency_df = hotspots.hotspot_frequency(spark, data.path).drop(
        "pollutant", "pixel_row"
    )
    assert_same_rows(frequency_df, [(0, 1, [12]), (1, 0, []), (2, 0, []), (3, 0, [])])


def test_city_sampling_uses_containing_pixel_without_index_wraparound(spark, data):
    data.add("raster_grids", [unit_grid("HCHO")])
    data.add(
        "cities",
        [
            ("inside", 28.6, 77.2),
            ("north", 30.5, 77.2),
            ("on the east edge", 28.6, 80.0),
        ],
    )
    data.add(
        "raster_pixels",
        year(7, [-2, NAN], row=1) + year(7, [5], row=9) + year(7, [6], row=-1),
    )
    data.add("raster_pixels", year(10, [7], row=1))
    expected = [("inside", 1, 1, 7, -2.0), ("inside", 2, 1, 7, None)]
    assert_same_rows(hotspots.city_hcho_series(spark, data.path), expected)


def test_city_ranking_breaks_ties_by_name_and_sorts_nulls_last(spark, data):
    data.add("raster_grids", [unit_grid("HCHO")]).add(
        "cities", [("b", 29.5, 70.5), ("a", 29.6, 70.6), ("A", 29.5, 71)]
    )
    for pixel in year(0, [0.1, 0.2, 0.3, 1e-9]) + year(1, [None]):
        data.add("raster_pixels", [pixel])
    assert_same_rows(
        hotspots.top_hcho_cities(spark, data.path).drop("mean_hcho"),
        [(1, "a"), (2, "b"), (3, "A")],
    )


def test_exposure_includes_annual_mean_when_hotspot_month_has_no_readings(spark, data):
    data.add("raster_grids", [unit_grid("HCHO")]).add(
        "raster_pixels", year(0, [0] * 11 + [1])
    )
    data.add("cities", [("A", 29.5, 70.5), ("silent", 29.5, 70.5)])
    pm25_by_day = {
        "2024-01-01": 10,
        "2024-01-02": 20,
        "2024-02-01": 60,
        "2024-03-01": NAN,
        None: 999,
    }
    data.add(
        "station_readings",
        [make_reading("A", day, pm25=pm25) for day, pm25 in pm25_by_day.items()],
    )
    exposure_df = hotspots.city_hotspot_exposure(spark, data.path).drop(
        "hcho", "zscore"
    )
    assert_same_rows(exposure_df, [("A", 12, None, 30.0), ("silent", 12, None, None)])


def test_month_requires_all_four_rasters_and_missing_ones_are_reported(
    spark, data, out_dir, caplog
):
    data.add("raster_grids", map(unit_grid, SATELLITE_COLUMNS)).add(
        "cities", [("A", 29.5, 70.5)]
    )
    densities = {"HCHO": [1, 1], "NO2": [-2, 2], "SO2": [NAN, 3], "CO": [4]}
    data.add(
        "raster_pixels",
        [
            pixel
            for pollutant, values in densities.items()
            for pixel in year(0, values, pollutant)
        ],
    )
    with caplog.at_level(logging.WARNING):
        satellite_df = satellite.satellite_database(spark, data.path, out_dir)
    assert_same_rows(satellite_df, [("A", 1, 1.0, -2.0, None, 4.0)])
    assert "no CO raster for month 2" in caplog.text
    assert len(report(out_dir, "absent_rasters")) == 48 - 7


def test_raises_when_pollutant_has_no_grid(spark, data):
    data.add("raster_grids", [unit_grid("CO")]).add("cities", []).add(
        "raster_pixels", []
    )
    with pytest.raises(ValueError, match="no row for HCHO"):
        hotspots.top_hcho_cities(spark, data.path)


def test_hotspot_job_writes_side_tables_and_reports(spark, sample_dir, out_dir):
    hcho_job.hcho_hotspot_job(spark, sample_dir, out_dir)
    table_queries = {
        "city_hcho_series": hotspots_sql.CITY_HCHO_SERIES,
        "fire_source_regions": fires_sql.FIRE_SOURCE_REGIONS,
        "hcho_markers": hotspots_sql.HCHO_MAP_MARKERS,
    }
    for name, sql in table_queries.items():
        assert_matches_sql(
            spark.read.parquet(f"{out_dir}/{name}.parquet"), sql, sample_dir
        )
    report_queries = {
        "monthly_hotspot_stats": hotspots_sql.MONTHLY_HOTSPOT_STATS,
        "top_hcho_cities": hotspots_sql.TOP_HCHO_CITIES,
        "monthly_fire_counts": fires_sql.MONTHLY_FIRE_COUNTS,
        "fire_hcho_correlation": fire_hcho_sql.FIRE_HCHO_CORRELATION,
    }
    with connect(sample_dir) as connection:
        for name, sql in report_queries.items():
            assert_same_rows(
                [row.values() for row in report(out_dir, name)],
                connection.sql(sql).fetchall(),
            )
        expected_locations = connection.sql(
            f"SELECT city, longitude, latitude FROM ({hotspots_sql.HCHO_MAP_MARKERS})"
        ).fetchall()
    features = read_map_features(out_dir, "hcho_markers")
    assert_same_rows(
        [(f["properties"]["city"], *f["geometry"]["coordinates"]) for f in features],
        expected_locations,
    )
    assert report(out_dir, "hcho_rasters")["months"] == list(ALL_MONTHS)
