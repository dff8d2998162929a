"""DuckDB SQL equivalents of the station jobs."""

from hazeline.functions.aqi import AQI_COLORS, CATEGORIES, PM25_LIMITS
from hazeline.functions.fragments_sql import (
    aqi,
    band_label_sql,
    render_per_column,
    present,
)
from hazeline.schema import ALL_MEASURES, CORE_MEASURES

READINGS = f"SELECT * REPLACE ({render_per_column(present('{c}') + ' AS {c}', ALL_MEASURES)}) FROM station_readings"

STATION_DAILY_MEANS = f"""
SELECT city, ts::DATE AS obs_date, count(*) AS readings, {render_per_column("avg({c}) AS {c}", ALL_MEASURES)}
FROM ({READINGS}) WHERE ts IS NOT NULL GROUP BY ALL"""

DAILY_CSV_EXPORT = f"SELECT * EXCLUDE (readings) FROM ({STATION_DAILY_MEANS})"

FILLED_DAYS = f"""
SELECT city, obs_date, {render_per_column("coalesce({c}, median({c}) OVER (PARTITION BY city)) AS {c}", ALL_MEASURES)}
FROM ({STATION_DAILY_MEANS})"""

STATION_DAILY_CLEAN = f"""
SELECT city, obs_date, {render_per_column("{c}", CORE_MEASURES)}, month(obs_date)::INT AS month_no,
    dayofyear(obs_date)::INT AS day_of_year, (dense_rank() OVER (ORDER BY city) - 1)::INT AS city_id
FROM ({FILLED_DAYS})"""

MONTHLY_SURFACE_MEANS = f"""
SELECT city, month(obs_date)::INT AS month_no, count(*) AS days, {render_per_column("avg({c}) AS {c}", CORE_MEASURES)}
FROM (SELECT city, obs_date, {render_per_column("coalesce({c}, median({c}) OVER ()) AS {c}", CORE_MEASURES)} FROM ({FILLED_DAYS}))
GROUP BY ALL"""

MONTHLY_MEANS_DIRECT = f"""
SELECT city, month(ts)::INT AS month_no, count(*) AS readings, {render_per_column("avg({c}) AS {c}", CORE_MEASURES)}
FROM ({READINGS}) WHERE ts IS NOT NULL GROUP BY ALL"""

READINGS_MEDIAN_FILL = f"""
SELECT city, station_id, ts, {render_per_column("coalesce({c}, median({c}) OVER ()) AS {c}", CORE_MEASURES)} FROM ({READINGS})"""

SPARSE_COLUMN_PRUNING = f"""
SELECT city, obs_date, measure, daily_value
FROM ({FILLED_DAYS}) UNPIVOT INCLUDE NULLS (daily_value FOR measure IN ({render_per_column("{c}", ALL_MEASURES)}))
QUALIFY 2 * count(daily_value) OVER (PARTITION BY measure) >= count(*) OVER (PARTITION BY measure)"""

CITY_CODES = """
SELECT city, (row_number() OVER (ORDER BY city) - 1)::INT AS city_id
FROM station_readings WHERE ts IS NOT NULL GROUP BY city"""

PM25_LAG = f"""
SELECT *, coalesce(pm25_lag1, median(pm25_lag1) OVER (PARTITION BY city)) AS pm25_lag1_filled,
    CASE WHEN gap_days = 1 THEN pm25_lag1 END AS pm25_day_before
FROM (
    SELECT city, obs_date, pm25, lag(pm25) OVER w AS pm25_lag1, (obs_date - lag(obs_date) OVER w)::INT AS gap_days
    FROM ({FILLED_DAYS}) WINDOW w AS (PARTITION BY city ORDER BY obs_date))"""

DAILY_CITY_AQI = f"""
SELECT city, obs_date, pm25, {aqi("pm25")} AS aqi,
    {band_label_sql("round(pm25, 9)", PM25_LIMITS, CATEGORIES)} AS aqi_category,
    {band_label_sql("round(pm25, 9)", PM25_LIMITS, AQI_COLORS)} AS color
FROM ({STATION_DAILY_MEANS})"""
