"""DuckDB SQL equivalents of the weather jobs."""

from hazeline.functions.fragments_sql import render_per_column, present
from hazeline.schema import WEATHER_VARIABLES

NEAREST_WEATHER_CELL = """
SELECT city, latitude, longitude,
    (SELECT lat FROM (SELECT DISTINCT lat FROM weather_grid) ORDER BY abs(lat - latitude), lat DESC LIMIT 1)
        AS cell_lat,
    (SELECT lon FROM (SELECT DISTINCT lon FROM weather_grid) ORDER BY abs(lon - longitude), lon DESC LIMIT 1)
        AS cell_lon
FROM cities WHERE EXISTS (SELECT * FROM weather_grid)"""

WEATHER_GRID_DAILY = f"""
SELECT lat, lon, valid_time::DATE AS obs_date, count(*) AS time_steps,
    {render_per_column("avg(" + present("{c}") + ") AS {c}", WEATHER_VARIABLES)}
FROM weather_grid GROUP BY ALL"""

CITY_DAILY_WEATHER = f"""
SELECT city, obs_date, {render_per_column("{c}", WEATHER_VARIABLES)}
FROM ({NEAREST_WEATHER_CELL}) JOIN ({WEATHER_GRID_DAILY}) ON lat = cell_lat AND lon = cell_lon"""
