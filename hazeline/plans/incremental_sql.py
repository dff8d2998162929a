"""DuckDB SQL for the expected final state of the incrementally updated tables."""

from hazeline.functions.fragments_sql import render_per_column
from hazeline.plans.ingest_sql import RASTER_INGEST
from hazeline.plans.satellite_sql import PIXELS
from hazeline.plans.stations_sql import READINGS
from hazeline.schema import CORE_MEASURES

DAILY_MEANS_UPSERT = f"""
SELECT city, ts::DATE AS obs_date, count(*) AS readings, count(DISTINCT date_trunc('month', delivered_on)) AS loads,
    max(delivered_on) AS last_delivered_on, {render_per_column("avg({c}) AS {c}", CORE_MEASURES)}
FROM ({READINGS}) WHERE ts IS NOT NULL GROUP BY ALL"""

RASTER_REDELIVERY_UPSERT = f"""
SELECT pollutant, month_no, pixel_row, pixel_col, density, file_path AS source_file
FROM ({PIXELS} UNION ALL BY NAME {RASTER_INGEST})
QUALIFY row_number() OVER (
    PARTITION BY pollutant, month_no, pixel_row, pixel_col ORDER BY delivered_at DESC NULLS LAST, file_path DESC) = 1"""
