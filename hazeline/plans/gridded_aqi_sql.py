"""DuckDB SQL equivalent of the gridded model's training and scoring dataset."""

from hazeline.functions.fragments_sql import render_per_column, pixel_coordinates_sql
from hazeline.plans.fires_sql import MONTHLY_FIRE_COUNTS
from hazeline.plans.monthly_sql import MONTHLY_DATABASE
from hazeline.plans.satellite_sql import SATELLITE_DATABASE
from hazeline.plans.weather_sql import CITY_DAILY_WEATHER
from hazeline.schema import SATELLITE_MEASURES, WEATHER_VARIABLES

_CENTRES_AS_CITIES = f"""
WITH cities AS (
    SELECT DISTINCT pixel_row || '/' || pixel_col AS city, y0 - (pixel_row + 0.5) * dy AS latitude,
        x0 + (pixel_col + 0.5) * dx AS longitude
    FROM raster_pixels JOIN raster_grids USING (pollutant) WHERE pollutant = 'HCHO')
SELECT split_part(city, '/', 1)::BIGINT AS pixel_row, split_part(city, '/', 2)::BIGINT AS pixel_col, month_no,
    latitude, longitude, {render_per_column("{c}", SATELLITE_MEASURES + WEATHER_VARIABLES)}, coalesce(fire_count, 0) AS fire_count
FROM ({SATELLITE_DATABASE}) JOIN cities USING (city)
LEFT JOIN (
    SELECT city, month(obs_date)::INT AS month_no, {render_per_column("avg({c}) AS {c}", WEATHER_VARIABLES)}
    FROM ({CITY_DAILY_WEATHER}) GROUP BY ALL) USING (city, month_no)
LEFT JOIN ({MONTHLY_FIRE_COUNTS}) USING (month_no)"""

PIXEL_FEATURES_AND_PM25 = f"""
SELECT * FROM ({_CENTRES_AS_CITIES})
LEFT JOIN (
    SELECT pixel_row, pixel_col, month_no, avg(pm25) AS pm25
    FROM ({MONTHLY_DATABASE}) JOIN ({pixel_coordinates_sql("cities", "HCHO")}) USING (city) GROUP BY ALL)
USING (pixel_row, pixel_col, month_no)"""
