"""DuckDB SQL equivalents of the data quality checks."""

from hazeline.functions.fragments_sql import (
    render_per_column,
    correlation_sql,
    summary_stats_sql,
)
from hazeline.plans.satellite_sql import PIXELS
from hazeline.plans.stations_sql import FILLED_DAYS, READINGS, STATION_DAILY_MEANS
from hazeline.schema import ALL_MEASURES, CORE_MEASURES

_MEASURE_NULL_COUNT_TEMPLATE = """
    SELECT '{c}' AS measure,
        (SELECT count(*) FROM readings WHERE ts IS NOT NULL AND {c} IS NULL) AS missing_readings,
        (SELECT count(*) FROM days WHERE {c} IS NULL) AS null_days,
        (SELECT count(*) FROM filled WHERE {c} IS NULL) AS null_days_after_fill"""

DAILY_NULL_PROFILE = f"""
WITH readings AS ({READINGS}), days AS ({STATION_DAILY_MEANS}), filled AS ({FILLED_DAYS})
SELECT *, (row_number() OVER (ORDER BY null_days DESC, measure))::INT AS rank_no
FROM ({render_per_column(_MEASURE_NULL_COUNT_TEMPLATE, ALL_MEASURES, " UNION ALL ")})"""

CITY_COVERAGE_CHECK = """
SELECT city,
    CASE WHEN latitude IS NULL THEN 'no_coordinates' WHEN count(station_id) = 0 THEN 'no_readings' ELSE 'ok' END
        AS status,
    latitude, longitude, count(station_id) AS readings, count(station_id) - count(ts) AS undated_readings,
    count(ts) - count(DISTINCT (station_id, ts)) FILTER (ts IS NOT NULL) AS repeated_readings,
    count(DISTINCT ts::DATE) AS days, min(ts::DATE) AS first_date, max(ts::DATE) AS last_date
FROM station_readings FULL JOIN cities USING (city) GROUP BY city, latitude, longitude"""

READING_SUMMARY = f"""
WITH readings AS ({READINGS})
{render_per_column("SELECT '{c}' AS measure, " + summary_stats_sql("{c}") + " FROM readings", ALL_MEASURES, " UNION ALL ")}"""

MEASURE_CORRELATION_MATRIX = f"""
SELECT measure_x, measure_y, {correlation_sql("x", "y")}
FROM (
    SELECT measure_x, x, unnest({list(CORE_MEASURES)}) AS measure_y, unnest(measures) AS y
    FROM (
        SELECT [{render_per_column("{c}", CORE_MEASURES)}] AS measures, unnest({list(CORE_MEASURES)}) AS measure_x,
            unnest(measures) AS x
        FROM ({READINGS} UNION ALL BY NAME SELECT 'a blank row, so that every pair appears' AS city)))
GROUP BY ALL"""

RASTER_MONTH_COVERAGE = f"""
SELECT pollutant, month_no, count(pixel_row) AS pixels, count(pixel_row) - count(density) AS missing_pixels,
    count(*) FILTER (density < 0) AS negative_pixels, count(*) FILTER (density >= 0) AS valid_pixels,
    count(pixel_row) = 0 AS is_absent
FROM (SELECT pollutant, unnest(range(1, 13))::INT AS month_no FROM raster_grids)
LEFT JOIN ({PIXELS}) USING (pollutant, month_no) GROUP BY ALL"""
