"""Extract metadata from file names. Directories are ignored, and patterns must match the full name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.text import file_name

# File naming conventions used by the data providers.
STATION_FILE_PATTERN = r"City_wise_raw_data_15Min_2024_(.+)_15Min\.csv"
FIRE_FILE_PATTERN = r"viirs-jpss1_2024_(.+)\.csv"
RASTER_FILE_PATTERN = r"(.+)_2024_Month_([1-9]|1[0-2])\.tif"
WEATHER_FILE_NAME = "data_stream-oper_stepType-instant.nc"


def _extract_from_file_name(pattern: str, group: int) -> Column:
    matches = F.regexp_extract_all(
        file_name(F.col("file_path")), F.lit(rf"(?s)\A{pattern}\z"), group
    )
    return F.get(matches, 0)


def station_city() -> Column:
    """Extract the city from a station file's ``file_path``; null for any other file."""
    return _extract_from_file_name(STATION_FILE_PATTERN, 1)


def fire_area() -> Column:
    """Extract the area from a fire file's ``file_path``; null for any other file."""
    return _extract_from_file_name(FIRE_FILE_PATTERN, 1)


def raster_pollutant() -> Column:
    """Extract the pollutant from a monthly raster's ``file_path``; null for any other file."""
    return _extract_from_file_name(RASTER_FILE_PATTERN, 1)


def raster_month() -> Column:
    """Extract the month from a monthly raster's ``file_path``; null for any other file."""
    return _extract_from_file_name(RASTER_FILE_PATTERN, 2).cast("int")


def is_weather_file() -> Column:
    """Check whether ``file_path`` refers to a file of instantaneous weather values."""
    return file_name(F.col("file_path")) == WEATHER_FILE_NAME
