"""DuckDB SQL equivalents of the satellite jobs."""

from hazeline.functions.fragments_sql import pixel_coordinates_sql, present
from hazeline.plans.ingest_sql import USABLE_POINTS

PIXELS = f"SELECT * REPLACE ({present('density')} AS density) FROM raster_pixels"


def city_samples_sql(pollutant: str, column: str) -> str:
    """Build a query that samples one pollutant's monthly rasters at each city."""
    return f"""
    SELECT city, month_no, pixel_row, pixel_col, density AS {column}
    FROM ({pixel_coordinates_sql("cities", pollutant)}) JOIN ({PIXELS}) USING (pixel_row, pixel_col)
    WHERE on_grid AND pollutant = '{pollutant}'"""


SATELLITE_DATABASE = f"""
SELECT city, month_no, sat_hcho, sat_no2, sat_so2, sat_co
FROM ({city_samples_sql("HCHO", "sat_hcho")})
JOIN ({city_samples_sql("NO2", "sat_no2")}) USING (city, month_no)
JOIN ({city_samples_sql("SO2", "sat_so2")}) USING (city, month_no)
JOIN ({city_samples_sql("CO", "sat_co")}) USING (city, month_no)"""

POLLUTANT_COMPOSITES = f"""
SELECT pollutant, pixel_row, pixel_col, count(*) FILTER (density >= 0) AS valid_months,
    avg(density) FILTER (density >= 0) AS annual_mean,
    avg(density) FILTER (density >= 0 AND month_no IN (10, 11, 12, 1)) AS burning_mean,
    avg(density) FILTER (density >= 0 AND month_no IN (3, 4, 5)) AS forest_mean
FROM ({PIXELS}) GROUP BY ALL"""

UNMASKED_ANNUAL_HCHO = f"""
WITH hcho AS (SELECT * FROM ({PIXELS}) WHERE pollutant = 'HCHO')
SELECT pixel_row, pixel_col,
    CASE WHEN count(density) = (SELECT count(DISTINCT month_no) FROM hcho) THEN avg(density) END AS annual_mean
FROM hcho GROUP BY pixel_row, pixel_col"""

COMPOSITE_VALUE_RANGE = f"""
SELECT pollutant, replace(composite, '_mean', '') AS season, count(mean) AS pixels,
    min(mean) AS min_mean, max(mean) AS max_mean
FROM ({POLLUTANT_COMPOSITES}) UNPIVOT INCLUDE NULLS (mean FOR composite IN (annual_mean, burning_mean, forest_mean))
GROUP BY ALL"""

POINT_NO2_SAMPLING = f"""
SELECT system_index, latitude, longitude, no2_density, count(density) AS months, avg(density) AS raster_mean,
    no2_density - avg(density) AS difference
FROM ({pixel_coordinates_sql("(" + USABLE_POINTS + ")", "NO2")}) p
LEFT JOIN ({PIXELS}) r ON on_grid AND pollutant = 'NO2' AND p.pixel_row = r.pixel_row AND p.pixel_col = r.pixel_col
GROUP BY system_index, latitude, longitude, no2_density"""
