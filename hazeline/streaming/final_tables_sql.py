"""DuckDB reference queries for the streaming output tables after all input has been processed.

Fire counts and hotspots converge to their batch results, so they reuse the batch queries.
"""

from hazeline.functions.aqi import CATEGORIES, PM25_LIMITS
from hazeline.functions.fragments_sql import aqi, band_label_sql, render_per_column
from hazeline.plans.fires_sql import DAILY_FIRE_COUNTS
from hazeline.plans.ingest_sql import STATION_CSV_INGEST
from hazeline.plans.stations_sql import READINGS, STATION_DAILY_MEANS
from hazeline.plans.weather_sql import CITY_DAILY_WEATHER
from hazeline.schema import CORE_MEASURES, WEATHER_VARIABLES

DAILY_MEANS = f"SELECT city, obs_date, readings, {render_per_column('{c}', CORE_MEASURES)} FROM ({STATION_DAILY_MEANS})"

CLOSED_DAY_AQI = f"""
SELECT *, {aqi("pm25")} AS aqi, {band_label_sql("round(pm25, 9)", PM25_LIMITS, CATEGORIES)} AS aqi_category
FROM (
    SELECT city, ts::DATE AS obs_date, count(*) AS readings, avg(pm25) AS pm25
    FROM ({READINGS}) WHERE delivered_on - ts::DATE <= 2 GROUP BY ALL)"""

WATERMARKED_DAYS = f"""
WITH dated AS (SELECT *, ts::DATE AS obs_date, last_day(delivered_on) AS load FROM ({READINGS}) WHERE ts IS NOT NULL),
loads AS (
    SELECT load, max(max(ts)) OVER () - INTERVAL 48 HOURS AS last_watermark,
        max(max(ts)) OVER (ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOURS
            AS watermark_before
    FROM dated GROUP BY load)
SELECT city, obs_date, count(*) AS readings, {render_per_column("avg({c}) AS {c}", CORE_MEASURES)}
FROM dated JOIN loads USING (load)
WHERE obs_date + 1 <= last_watermark AND coalesce(obs_date + 1 > watermark_before, true) GROUP BY ALL"""

POLLUTION_EPISODES = f"""
SELECT *, {aqi("peak_pm25")} AS peak_aqi, {band_label_sql("round(peak_pm25, 9)", PM25_LIMITS, CATEGORIES)} AS peak_category
FROM (
    SELECT city, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS days, avg(pm25) AS mean_pm25,
        max(pm25) AS peak_pm25
    FROM (
        SELECT *, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INT AS run
        FROM ({WATERMARKED_DAYS}) WHERE round(pm25, 9) > 90)
    GROUP BY city, run)
WHERE last_day + 2 <= (SELECT max(ts) - INTERVAL 48 HOURS FROM station_readings)"""

WATERMARKED_FIRE_COUNTS = f"SELECT * FROM ({DAILY_FIRE_COUNTS}) QUALIFY acq_date + 1 <= max(acq_date) OVER () - 2"

READING_AQI = f"""
SELECT city, station_id, ts, pm25, {aqi("pm25")} AS aqi, {band_label_sql("pm25", PM25_LIMITS, CATEGORIES)} AS aqi_category
FROM ({READINGS})"""

STATION_FILE_MEANS = f"""
SELECT city, ts::DATE AS obs_date, count(DISTINCT file_path) AS files, count(*) AS readings,
    {render_per_column("avg({c}) AS {c}", CORE_MEASURES)}
FROM ({STATION_CSV_INGEST}) GROUP BY ALL"""

DAILY_FEATURES = f"""
SELECT city, obs_date, pm25, {render_per_column("{c}", WEATHER_VARIABLES)}, coalesce(fire_count, 0) AS fire_count
FROM ({STATION_DAILY_MEANS}) LEFT JOIN ({CITY_DAILY_WEATHER}) USING (city, obs_date)
LEFT JOIN ({DAILY_FIRE_COUNTS}) ON acq_date = obs_date"""
