"""Export the processed tables as CSV for use in spreadsheets and notebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.concurrency import run_concurrently
from hazeline.models.dense_net import DenseNet
from hazeline.plans.daily import merge_days
from hazeline.plans.hotspots import sample_hcho_at_cities
from hazeline.plans.monthly import join_and_impute
from hazeline.plans.satellite import sample_satellite_at_cities
from hazeline.plans.scoring import AQI_COLUMNS, with_aqi
from hazeline.plans.stations import monthly_means_from_daily
from hazeline.schema import CITY_MONTH_KEYS, MONTHLY_MEASURES
from hazeline.sinks.csv_export import read_csv, write_csv
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize


def processed_csv_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    net_dir: str | None = None,
) -> DataFrame:
    """Export the AQI table with all its features, and the daily, satellite and city formaldehyde tables, as CSV.

    Each table is computed once. Returns the AQI table read back from the exported files.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    daily_df, satellite, net = run_concurrently(
        spark,
        lambda: materialize(merge_days(tables).with_filled_lag()),
        lambda: materialize(sample_satellite_at_cities(tables)),
        lambda: DenseNet.load(Tables(spark, net_dir or data_dir)),
    )
    scored = with_aqi(
        join_and_impute(monthly_means_from_daily(daily_df), satellite),
        net,
        tables.cities,
    )
    aqi_df = scored.select(*CITY_MONTH_KEYS, *MONTHLY_MEASURES, *AQI_COLUMNS)
    aqi_path, *_ = run_concurrently(
        spark,
        lambda: write_csv(out, "final_aqi", aqi_df),
        lambda: write_csv(out, "daily_merged", daily_df),
        lambda: write_csv(out, "satellite_database", satellite),
        lambda: write_csv(
            out,
            "city_hcho_series",
            sample_hcho_at_cities(tables).select(*CITY_MONTH_KEYS, "hcho"),
        ),
    )
    return read_csv(spark, aqi_path, aqi_df.schema).fillna({"city": ""})
