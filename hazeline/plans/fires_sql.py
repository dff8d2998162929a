"""DuckDB SQL equivalents of the fire jobs."""

from hazeline.functions.fragments_sql import (
    render_per_column,
    pixel_coordinates_sql,
    present,
)
from hazeline.operators.regions_sql import label_regions_sql

LOCATED_FIRES = f"""
SELECT * FROM (
    SELECT acq_date, {render_per_column(present("{c}") + " AS {c}", ["latitude", "longitude", "frp"])} FROM fire_detections)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

DAILY_FIRE_COUNTS = """
SELECT acq_date, count(*) AS fire_count FROM fire_detections WHERE acq_date IS NOT NULL GROUP BY ALL"""

MONTHLY_FIRE_COUNTS = """
SELECT month(acq_date)::INT AS month_no, count(*) AS fire_count
FROM fire_detections WHERE acq_date IS NOT NULL GROUP BY ALL"""

FIRE_POINT_FEED = f"""
SELECT longitude, latitude, acq_date, frp,
    CASE WHEN month(acq_date) IN (10, 11) THEN 'stubble' WHEN month(acq_date) IN (3, 4, 5) THEN 'forest'
        ELSE 'other' END AS season
FROM ({LOCATED_FIRES})"""


def _hexbin_sql(points_sql: str, n_cols: int, n_rows: int) -> str:
    """Build a query that assigns each point to a hex cell, on a grid spanning the extent of its ``layer``."""
    return f"""
    WITH framed AS (
        SELECT *, 1e-9 * (max(longitude) OVER w - min(longitude) OVER w) AS padding,
            min(longitude) OVER w - padding AS west, (max(longitude) OVER w + padding - west) / {n_cols} AS step_x,
            min(latitude) OVER w AS south, (max(latitude) OVER w - south) / {n_rows} AS step_y
        FROM ({points_sql}) WINDOW w AS (PARTITION BY layer)),
    scaled AS (
        SELECT *, coalesce((longitude - west) / nullif(step_x, 0), 0) AS x,
            coalesce((latitude - south) / nullif(step_y, 0), 0) AS y
        FROM framed),
    centred AS (
        SELECT *, if(pow(x - round_even(x, 0), 2) + 3 * pow(y - round_even(y, 0), 2)
                < pow(x - floor(x) - 0.5, 2) + 3 * pow(y - floor(y) - 0.5, 2), 1, 2) AS lattice,
            if(lattice = 1, round_even(x, 0), floor(x) + 0.5) AS center_x,
            if(lattice = 1, round_even(y, 0), floor(y) + 0.5) AS center_y
        FROM scaled)
    SELECT *, floor(center_x)::INT AS hex_i, floor(center_y)::INT AS hex_j,
        west + center_x * step_x AS center_lon, south + center_y * step_y AS center_lat
    FROM centred"""


_HEXBIN_COLUMNS = (
    "lattice, hex_i, hex_j, center_lon, center_lat, count(*) AS fire_count"
)
_ANNUAL_POWER = (
    f"SELECT *, 'annual' AS layer FROM ({FIRE_POINT_FEED}) WHERE frp IS NOT NULL"
)
_SEASONAL_POWER = f"SELECT *, season AS layer FROM ({FIRE_POINT_FEED}) WHERE frp IS NOT NULL AND season <> 'other'"

FIRE_SOURCE_REGIONS = f"""
SELECT layer AS season, {_HEXBIN_COLUMNS}, sum(frp) AS total_frp
FROM ({_hexbin_sql(_ANNUAL_POWER + " UNION ALL " + _SEASONAL_POWER, 60, 34)}) GROUP BY ALL"""

FIRE_DENSITY_HEXBINS = f"""
SELECT {_HEXBIN_COLUMNS} FROM ({_hexbin_sql("SELECT *, 0 AS layer FROM (" + LOCATED_FIRES + ")", 50, 28)}) GROUP BY ALL"""

FIRE_SEASON_COMPARISON = f"""
SELECT *, (row_number() OVER (ORDER BY round(total_frp, 2) DESC, lattice, hex_i, hex_j))::INT AS rank_no
FROM (
    SELECT {_HEXBIN_COLUMNS}, sum(frp) AS total_frp, sum(if(season = 'stubble', frp, 0)) AS stubble_frp,
        sum(if(season = 'forest', frp, 0)) AS forest_frp
    FROM ({_hexbin_sql(_ANNUAL_POWER, 60, 34)}) GROUP BY ALL)"""

REGIONAL_FIRE_COUNTS = f"""
SELECT city, acq_date, count(*) AS fire_count, coalesce(sum(frp), 0) AS total_frp
FROM cities c JOIN ({LOCATED_FIRES}) f
    ON f.latitude BETWEEN c.latitude - 0.25 AND c.latitude + 0.25
    AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(f.latitude - c.latitude) / 2), 2)
        + cos(radians(c.latitude)) * cos(radians(f.latitude)) * pow(sin(radians(f.longitude - c.longitude) / 2), 2))))
        <= 25
WHERE acq_date IS NOT NULL GROUP BY ALL"""

_FIRES_ON_GRID = f"SELECT * FROM ({pixel_coordinates_sql('(' + LOCATED_FIRES + ')', 'HCHO')}) WHERE on_grid"
_ACTIVE_PIXELS = f"SELECT pixel_row, pixel_col FROM ({_FIRES_ON_GRID}) GROUP BY ALL HAVING count(*) >= 20"

FIRE_SOURCE_CLUSTERS = f"""
SELECT top_row, top_col, count(DISTINCT (pixel_row, pixel_col)) AS pixels, count(*) AS fire_count,
    avg(latitude) AS center_lat, avg(longitude) AS center_lon, coalesce(sum(frp), 0) AS total_frp
FROM ({label_regions_sql(_ACTIVE_PIXELS)}) JOIN ({_FIRES_ON_GRID}) USING (pixel_row, pixel_col) GROUP BY ALL"""
