from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeline.functions import aqi, geo, seasons, text
from hazeline.operators.frames import create_local_df
from hazeline.schema import FIRE_SEASONS


def apply(spark, column_fn, values, dtype="double"):
    return [
        result
        for (result,) in create_local_df(spark, zip(values), f"v {dtype}")
        .select(column_fn(F.col("v")))
        .collect()
    ]


def assert_maps(spark, column_fn, expected, dtype="string"):
    assert (
        dict(zip(expected, apply(spark, column_fn, expected, dtype), strict=True))
        == expected
    )


def test_aqi_interpolates_between_breakpoints_and_extrapolates_beyond_them(spark):
    aqi_values = apply(
        spark, aqi.aqi_from_pm25, [-6, 0, 30, 45, 60, 90, 120, 250, 380, 510, None]
    )
    assert aqi_values == pytest.approx(
        [-10, 0, 50, 75, 100, 200, 300, 400, 500, 600, None]
    )


def test_aqi_can_be_capped(spark):
    assert apply(
        spark, lambda pm25: aqi.aqi_from_pm25(pm25, cap=500), [30, 1000, None]
    ) == [50, 500, None]


def test_band_upper_bounds_are_inclusive_and_nulls_propagate(spark):
    values = [-1, 30, 60, 90, 120, 250, 250.001, None]
    assert apply(spark, aqi.pm25_category, values) == ["Good", *aqi.CATEGORIES, None]
    assert apply(spark, aqi.pm25_color, values) == ["green", *aqi.PM25_COLORS, None]
    assert apply(spark, aqi.aqi_color, [50, 100, 200, 300, 400, 401, None]) == [
        *aqi.AQI_COLORS,
        None,
    ]


def test_aqi_increases_with_pm25_and_categories_match(spark):
    values = np.arange(-5, 420, 0.25).tolist()
    assert (np.diff(apply(spark, aqi.aqi_from_pm25, values)) > 0).all()
    aqi_categories = apply(
        spark, lambda pm25: aqi.aqi_category(aqi.aqi_from_pm25(pm25)), values
    )
    assert aqi_categories == apply(spark, aqi.pm25_category, values)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"3.5": 3.5, "-7": -7, "+.5": 0.5, "2.": 2, "1e3": 1000, "1E-2": 0.01}
    invalid = [
        "",
        "NA",
        "None",
        "NaN",
        "inf",
        "Infinity",
        "--",
        "1d",
        "2f",
        "0x1p3",
        "1e999",
        "9" * 400,
        "1.2.3",
        None,
    ]
    assert_maps(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_parses_only_valid_timestamps_and_dates_in_exact_format(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-1-1 1:00:00",
        "2024-01-01",
    ]
    assert_maps(
        spark,
        text.parse_timestamp,
        {"2024-02-29 23:45:00": datetime(2024, 2, 29, 23, 45)} | dict.fromkeys(invalid),
    )
    invalid = ["2023-02-29", "2024-13-01", "0000-01-01", "2024", "2024-01-01 00:00:00"]
    assert_maps(
        spark,
        text.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_split_fields_strips_quotes_and_whitespace(spark):
    expected = {
        "a,,c d,": ["a", "", "c d", ""],
        " a,b ": ["a", "b"],
        ' a , " b " ,""': ["a", "b", ""],
        '"x, y","say ""hi""",z': ["x, y", 'say "hi"', "z"],
        '5" pipe,"open,"': ['5" pipe', "open,"],
        '"never closed,b': ['"never closed', "b"],
    }
    assert_maps(spark, text.split_fields, expected)


@pytest.mark.parametrize("decimals", [1, 6])
def test_format_decimal_matches_python_formatting(spark, decimals):
    values = [12.25, 0.35, 1234.56, -3.14159265, 0.00018, 0.0001805, -0.0000001, 0.0]
    formatted = apply(spark, lambda value: text.format_decimal(value, decimals), values)
    assert formatted == [f"{value:.{decimals}f}" for value in values]


def test_geojson_position_requires_valid_json_with_two_numeric_coordinates(spark):
    valid = {
        '{"type":"Point","coordinates":[77.2,28.6]}': [77.2, 28.6],
        ' { "coordinates": [ 77, 2.86e1 ], "extra": {"coordinates": 1} }\n': [77, 28.6],
    }
    # Synthetic examples of malformed exports.
    invalid = [
        None,
        "",
        "null",
        '{"coordinates":[77.2,',
        '{"coordinates":[77.2,28.6],"type":"Po',
        '{"coordinates":[77.2,28.6]',
        '{"coordinates":[77.2,28.6]} trailing',
        '{"coordinates":[77.2,28.6]},{"coordinates":[1,2]}',
        '[{"coordinates":[77.2,28.6]}]',
        "{'coordinates':[77.2,28.6]}",
        '{"Coordinates":[77.2,28.6]}',
        '{"coordinates":[77.2,28.6,10]}',
        '{"coordinates":[null,28.6]}',
        '{"coordinates":["77.2","28.6"]}',
        '{"coordinates":[NaN,28.6]}',
        '{"coordinates":[1e999,28.6]}',
        '{"coordinates":[true,28.6]}',
        '{"coordinates":[[77.2,28.6],[1,2]]}',
    ]
    assert_maps(spark, geo.geojson_position, valid | dict.fromkeys(invalid))


def test_distances_along_the_equator(spark):
    distances = apply(
        spark,
        lambda lon: geo.distance_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), lon),
        [0, 1, 180, 359],
    )
    assert distances == pytest.approx([0, 111.19493, 20015.087, 111.19493])


def test_season_name_is_other_for_out_of_season_or_null_dates(spark):
    expected = {
        date(2024, 11, 30): "stubble",
        date(2023, 3, 1): "forest",
        date(2024, 12, 1): "other",
        None: "other",
    }
    assert_maps(
        spark, lambda day: seasons.season_name(day, FIRE_SEASONS), expected, "date"
    )
