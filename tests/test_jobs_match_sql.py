"""Tests that each job with an exact result matches its reference SQL query on the sample tables."""

import pytest

from hazeline.plans import (
    daily,
    daily_sql,
    fire_hcho,
    fire_hcho_sql,
    fires,
    fires_sql,
    hcho_job,
    hotspots,
    hotspots_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    monthly,
    monthly_sql,
    processed_csv,
    quality,
    quality_sql,
    satellite,
    satellite_sql,
    scoring,
    scoring_sql,
    stations,
    stations_sql,
    weather,
    weather_sql,
)
from hazeline.streaming import (
    features,
    final_tables_sql,
    rasters,
    readings,
    watermarked,
)
from tests.compare import assert_matches_sql

CASES = [
    (hcho_job.hcho_hotspot_job, hotspots_sql.HCHO_PIXEL_MAPS),
    (ingest.station_csv_ingest, ingest_sql.STATION_CSV_INGEST),
    (ingest.fire_csv_ingest, ingest_sql.FIRE_CSV_INGEST),
    (ingest.discovered_measures_daily, ingest_sql.DISCOVERED_MEASURES_DAILY),
    (processed_csv.processed_csv_job, scoring_sql.AQI_WITH_FEATURES),
    (ingest.point_export_ingest, ingest_sql.POINT_EXPORT_INGEST),
    (ingest.raster_ingest, ingest_sql.RASTER_INGEST),
    (ingest.raw_file_discovery, ingest_sql.RAW_FILE_DISCOVERY),
    (ingest.station_header_audit, ingest_sql.STATION_HEADER_AUDIT),
    (stations.station_daily_means, stations_sql.STATION_DAILY_MEANS),
    (stations.station_daily_clean, stations_sql.STATION_DAILY_CLEAN),
    (stations.monthly_surface_means, stations_sql.MONTHLY_SURFACE_MEANS),
    (stations.monthly_means_direct, stations_sql.MONTHLY_MEANS_DIRECT),
    (stations.readings_median_fill, stations_sql.READINGS_MEDIAN_FILL),
    (stations.sparse_column_pruning, stations_sql.SPARSE_COLUMN_PRUNING),
    (stations.city_codes, stations_sql.CITY_CODES),
    (stations.pm25_lag, stations_sql.PM25_LAG),
    (stations.daily_city_aqi, stations_sql.DAILY_CITY_AQI),
    (stations.daily_csv_export, stations_sql.DAILY_CSV_EXPORT),
    (quality.daily_null_profile, quality_sql.DAILY_NULL_PROFILE),
    (quality.city_coverage_check, quality_sql.CITY_COVERAGE_CHECK),
    (quality.reading_summary, quality_sql.READING_SUMMARY),
    (quality.measure_correlation_matrix, quality_sql.MEASURE_CORRELATION_MATRIX),
    (quality.raster_month_coverage, quality_sql.RASTER_MONTH_COVERAGE),
    (weather.nearest_weather_cell, weather_sql.NEAREST_WEATHER_CELL),
    (weather.city_daily_weather, weather_sql.CITY_DAILY_WEATHER),
    (weather.weather_grid_daily, weather_sql.WEATHER_GRID_DAILY),
    (fires.daily_fire_counts, fires_sql.DAILY_FIRE_COUNTS),
    (fires.monthly_fire_counts, fires_sql.MONTHLY_FIRE_COUNTS),
    (fires.fire_source_regions, fires_sql.FIRE_SOURCE_REGIONS),
    (fires.fire_density_hexbins, fires_sql.FIRE_DENSITY_HEXBINS),
    (fires.fire_season_comparison, fires_sql.FIRE_SEASON_COMPARISON),
    (fires.fire_point_feed, fires_sql.FIRE_POINT_FEED),
    (fires.regional_fire_counts, fires_sql.REGIONAL_FIRE_COUNTS),
    (fires.fire_source_clusters, fires_sql.FIRE_SOURCE_CLUSTERS),
    (satellite.satellite_database, satellite_sql.SATELLITE_DATABASE),
    (satellite.pollutant_composites, satellite_sql.POLLUTANT_COMPOSITES),
    (satellite.unmasked_annual_hcho, satellite_sql.UNMASKED_ANNUAL_HCHO),
    (satellite.composite_value_range, satellite_sql.COMPOSITE_VALUE_RANGE),
    (satellite.point_no2_sampling, satellite_sql.POINT_NO2_SAMPLING),
    (hotspots.hcho_zscores, hotspots_sql.HCHO_ZSCORES),
    (hotspots.monthly_hotspot_stats, hotspots_sql.MONTHLY_HOTSPOT_STATS),
    (hotspots.hotspot_frequency, hotspots_sql.HOTSPOT_FREQUENCY),
    (hotspots.hotspot_regions, hotspots_sql.HOTSPOT_REGIONS),
    (hotspots.city_hcho_series, hotspots_sql.CITY_HCHO_SERIES),
    (hotspots.top_hcho_cities, hotspots_sql.TOP_HCHO_CITIES),
    (hotspots.hcho_map_markers, hotspots_sql.HCHO_MAP_MARKERS),
    (hotspots.city_hotspot_exposure, hotspots_sql.CITY_HOTSPOT_EXPOSURE),
    (fire_hcho.fire_hcho_scatter, fire_hcho_sql.FIRE_HCHO_SCATTER),
    (fire_hcho.fire_hcho_correlation, fire_hcho_sql.FIRE_HCHO_CORRELATION),
    (fire_hcho.city_fire_hcho_correlation, fire_hcho_sql.CITY_FIRE_HCHO_CORRELATION),
    (fire_hcho.pixel_fire_hcho_correlation, fire_hcho_sql.PIXEL_FIRE_HCHO_CORRELATION),
    (fire_hcho.hotspot_fire_overlap, fire_hcho_sql.HOTSPOT_FIRE_OVERLAP),
    (daily.daily_merged_table, daily_sql.DAILY_MERGED_TABLE),
    (daily.daily_training_rows, daily_sql.DAILY_TRAINING_ROWS),
    (daily.feature_set_coverage, daily_sql.FEATURE_SET_COVERAGE),
    (daily.feature_null_profile, daily_sql.FEATURE_NULL_PROFILE),
    (daily.pm25_driver_correlations, daily_sql.PM25_DRIVER_CORRELATIONS),
    (monthly.monthly_database, monthly_sql.MONTHLY_DATABASE),
    (monthly.direct_monthly_database, monthly_sql.DIRECT_MONTHLY_DATABASE),
    (monthly.ground_satellite_agreement, monthly_sql.GROUND_SATELLITE_AGREEMENT),
    (scoring.saved_net_aqi, scoring_sql.SAVED_NET_AQI),
    (scoring.what_if_scoring, scoring_sql.WHAT_IF_SCORING),
    (scoring.aqi_category_counts, scoring_sql.AQI_CATEGORY_COUNTS),
    (scoring.aqi_map_markers, scoring_sql.AQI_MAP_MARKERS),
    (scoring.pm25_heat_feed, scoring_sql.PM25_HEAT_FEED),
    (scoring.pm25_map_markers, scoring_sql.PM25_MAP_MARKERS),
    (scoring.aqi_summary, scoring_sql.AQI_SUMMARY),
    (scoring.prediction_error_histogram, scoring_sql.PREDICTION_ERROR_HISTOGRAM),
    (scoring.prediction_metrics, scoring_sql.PREDICTION_METRICS),
    (scoring.residual_feed, scoring_sql.RESIDUAL_FEED),
    (incremental.daily_means_upsert, incremental_sql.DAILY_MEANS_UPSERT),
    (incremental.raster_redelivery_upsert, incremental_sql.RASTER_REDELIVERY_UPSERT),
    (readings.stream_reading_aqi, final_tables_sql.READING_AQI),
    (readings.stream_daily_means, final_tables_sql.DAILY_MEANS),
    (readings.stream_closed_day_aqi, final_tables_sql.CLOSED_DAY_AQI),
    (readings.stream_station_files, final_tables_sql.STATION_FILE_MEANS),
    (watermarked.stream_watermarked_days, final_tables_sql.WATERMARKED_DAYS),
    (features.stream_daily_fire_counts, fires_sql.DAILY_FIRE_COUNTS),
    (features.stream_daily_features, final_tables_sql.DAILY_FEATURES),
    (rasters.stream_hotspot_refresh, hotspots_sql.HCHO_HOTSPOTS),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)
