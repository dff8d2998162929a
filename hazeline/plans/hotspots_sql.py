"""DuckDB SQL equivalents of the hotspot jobs."""

from hazeline.operators.regions_sql import label_regions_sql
from hazeline.plans.satellite_sql import PIXELS, city_samples_sql
from hazeline.plans.stations_sql import MONTHLY_MEANS_DIRECT, READINGS


def zscores_sql(pixels_sql: str) -> str:
    """Build a query that adds a z-score and hotspot flag to each pixel-month."""
    return f"""
    SELECT *, coalesce(round(zscore, 9) > 2, false) AS is_hotspot
    FROM (
        SELECT *, CASE WHEN count(DISTINCT density) OVER w > 1
            THEN (density - avg(density) OVER w) / stddev_pop(density) OVER w END AS zscore
        FROM (SELECT * REPLACE (if(density >= 0, density, NULL) AS density) FROM ({pixels_sql}))
        WINDOW w AS (PARTITION BY pollutant, pixel_row, pixel_col))"""


ZSCORES = zscores_sql(PIXELS)

HCHO_ZSCORES = f"SELECT * EXCLUDE (pollutant) FROM ({ZSCORES}) WHERE pollutant = 'HCHO'"

HCHO_HOTSPOTS = f"SELECT * EXCLUDE (is_hotspot) FROM ({HCHO_ZSCORES}) WHERE is_hotspot"

MONTHLY_HOTSPOT_STATS = f"""
SELECT month_no, count(*) FILTER (is_hotspot) AS hotspot_pixels, max(zscore) AS max_zscore
FROM ({HCHO_ZSCORES}) GROUP BY ALL"""

HOTSPOT_FREQUENCY = f"""
SELECT pollutant, pixel_row, pixel_col, count(*) FILTER (is_hotspot) AS hotspot_months,
    coalesce(list(month_no ORDER BY month_no) FILTER (is_hotspot), []) AS month_list
FROM ({ZSCORES}) GROUP BY ALL"""

HOTSPOT_REGIONS = f"""
SELECT month_no, top_row, top_col, count(*) AS pixels, avg(density) AS mean_density, max(zscore) AS max_zscore
FROM ({label_regions_sql(HCHO_HOTSPOTS, "month_no")}) GROUP BY ALL"""

HCHO_PIXEL_MAPS = f"""
SELECT pixel_row, pixel_col, avg(density) AS annual_mean,
    if(count(DISTINCT density) = 1, 0, stddev_pop(density)) AS annual_std,
    avg(density) FILTER (month_no IN (10, 11, 12, 1)) AS burning_mean,
    avg(density) FILTER (month_no IN (3, 4, 5)) AS forest_mean, count(*) FILTER (is_hotspot) AS hotspot_months
FROM ({HCHO_ZSCORES}) GROUP BY ALL"""

CITY_HCHO_SERIES = city_samples_sql("HCHO", "hcho")

_CITY_MEANS = f"SELECT city, list_avg(list(hcho ORDER BY hcho)) AS mean_hcho FROM ({CITY_HCHO_SERIES}) GROUP BY city"

TOP_HCHO_CITIES = f"""
SELECT (row_number() OVER (ORDER BY mean_hcho DESC NULLS LAST, city))::INT AS rank_no, city, mean_hcho
FROM ({_CITY_MEANS}) QUALIFY rank_no <= 10"""

HCHO_MAP_MARKERS = f"""
SELECT city, latitude, longitude, mean_hcho, mean_hcho * 100000 AS radius, 'red' AS color,
    printf('%s<br>Mean HCHO=%.6f', city, mean_hcho) AS popup
FROM ({_CITY_MEANS}) JOIN cities USING (city) WHERE mean_hcho IS NOT NULL"""

CITY_HOTSPOT_EXPOSURE = f"""
SELECT city, month_no, hcho, zscore, pm25, annual_pm25
FROM ({CITY_HCHO_SERIES}) JOIN ({HCHO_HOTSPOTS}) USING (month_no, pixel_row, pixel_col)
LEFT JOIN ({MONTHLY_MEANS_DIRECT}) USING (city, month_no)
LEFT JOIN (SELECT city, avg(pm25) AS annual_pm25 FROM ({READINGS}) WHERE ts IS NOT NULL GROUP BY city) USING (city)"""
