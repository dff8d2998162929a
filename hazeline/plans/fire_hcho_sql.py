"""DuckDB SQL equivalents of the fire and formaldehyde jobs."""

from hazeline.functions.fragments_sql import pixel_coordinates_sql, correlation_sql
from hazeline.plans.fires_sql import LOCATED_FIRES, MONTHLY_FIRE_COUNTS
from hazeline.plans.hotspots_sql import CITY_HCHO_SERIES, HCHO_ZSCORES

FIRE_HCHO_SCATTER = f"""
SELECT city, month_no, hcho, fire_count FROM ({CITY_HCHO_SERIES}) LEFT JOIN ({MONTHLY_FIRE_COUNTS}) USING (month_no)"""

FIRE_HCHO_CORRELATION = (
    f"SELECT {correlation_sql('hcho', 'fire_count')} FROM ({FIRE_HCHO_SCATTER})"
)

CITY_FIRE_HCHO_CORRELATION = f"""
SELECT city, {correlation_sql("hcho", "fire_count")} FROM ({FIRE_HCHO_SCATTER}) GROUP BY city"""

_PIXEL_MONTHS = f"""
SELECT z.*, count(acq_date) AS fires, coalesce(sum(frp), 0) AS power
FROM ({HCHO_ZSCORES}) z LEFT JOIN ({pixel_coordinates_sql("(" + LOCATED_FIRES + ")", "HCHO")}) f
    ON z.pixel_row = f.pixel_row AND z.pixel_col = f.pixel_col AND month_no = month(acq_date)
GROUP BY ALL"""

PIXEL_FIRE_HCHO_CORRELATION = f"""
SELECT pixel_row, pixel_col, pairs, fire_count, r
FROM (
    SELECT pixel_row, pixel_col, sum(fires)::BIGINT AS fire_count, {correlation_sql("density", "fires")}
    FROM ({_PIXEL_MONTHS}) WHERE density IS NOT NULL GROUP BY ALL)
WHERE fire_count > 0"""

HOTSPOT_FIRE_OVERLAP = f"""
SELECT month_no, is_hotspot, count(*) AS pixels, count(*) FILTER (fires > 0) AS pixels_with_fire,
    sum(fires)::BIGINT AS fire_count, sum(power) AS total_frp
FROM ({_PIXEL_MONTHS}) WHERE zscore IS NOT NULL GROUP BY ALL"""
