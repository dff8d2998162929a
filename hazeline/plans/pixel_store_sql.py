"""DuckDB SQL equivalents of the pixel store analysis and refresh jobs."""

from hazeline.plans.hotspots_sql import HOTSPOT_FREQUENCY, ZSCORES, zscores_sql
from hazeline.plans.incremental_sql import RASTER_REDELIVERY_UPSERT
from hazeline.plans.satellite_sql import PIXELS, POLLUTANT_COMPOSITES

PIXEL_STATISTICS = f"""
SELECT pollutant, pixel_row, pixel_col, month_no, delivered.density, valid_months, annual_mean, burning_mean,
    forest_mean, zscore, is_hotspot, hotspot_months
FROM ({PIXELS}) delivered
JOIN ({ZSCORES}) USING (pollutant, pixel_row, pixel_col, month_no)
JOIN ({POLLUTANT_COMPOSITES}) USING (pollutant, pixel_row, pixel_col)
JOIN ({HOTSPOT_FREQUENCY}) USING (pollutant, pixel_row, pixel_col)"""

HOTSPOT_CHANGES = f"""
SELECT pollutant, month_no, pixel_row, pixel_col, earlier.density AS density_before, later.density,
    earlier.zscore AS zscore_before, later.zscore, if(later.is_hotspot, 'raised', 'cleared') AS change
FROM ({zscores_sql(RASTER_REDELIVERY_UPSERT)}) later
LEFT JOIN ({ZSCORES}) earlier USING (pollutant, month_no, pixel_row, pixel_col)
WHERE later.is_hotspot != coalesce(earlier.is_hotspot, false)"""
