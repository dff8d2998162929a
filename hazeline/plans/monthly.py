"""Build the monthly feature table of ground and satellite measures used by the dense networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.models.scaling import fit_scales, scales_to_df
from hazeline.models.split import with_train_flag
from hazeline.operators.correlation import correlate_pairwise
from hazeline.operators.imputation import fill_with_median
from hazeline.plans.satellite import sample_satellite_at_cities
from hazeline.plans.stations import (
    build_clean_daily_means,
    build_imputed_daily_means,
    monthly_means_from_daily,
    monthly_means_from_readings,
)
from hazeline.schema import (
    CITY_MONTH_KEYS,
    MONTHLY_FEATURES,
    MONTHLY_MEASURES,
    SATELLITE_MEASURES,
    TARGET,
)
from hazeline.sinks.outputs import Outputs
from hazeline.sinks.stages import Stage, run_stage
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

# Ground measures that may correlate with the satellite columns.
COMPARED_GROUND_MEASURES = ("pm25", "no2", "so2", "co")


def join_and_impute(ground: DataFrame, satellite: DataFrame) -> DataFrame:
    """Inner-join ground and satellite data on city and month, and impute nulls with the column median."""
    joined = materialize(
        ground.join(satellite, CITY_MONTH_KEYS).select(
            *CITY_MONTH_KEYS, *MONTHLY_MEASURES
        )
    )
    return fill_with_median(joined, MONTHLY_MEASURES)


def monthly_database(
    spark: SparkSession, data_dir: str, impute_target: bool = True
) -> DataFrame:
    """Join monthly means of the cleaned daily data with the satellite columns, and impute missing values.

    If ``impute_target`` is false, days with no PM2.5 measurement are dropped instead of imputed.
    """
    tables = Tables(spark, data_dir)
    ground, satellite = run_concurrently(
        spark,
        lambda: monthly_means_from_daily(
            materialize(
                build_imputed_daily_means(
                    tables.readings, required=[] if impute_target else [TARGET]
                )
            )
        ),
        lambda: materialize(sample_satellite_at_cities(tables)),
    )
    return join_and_impute(ground, satellite)


def direct_monthly_database(
    spark: SparkSession, data_dir: str, impute_target: bool = True
) -> DataFrame:
    """Join monthly means of the raw readings with the satellite columns, and impute missing values.

    If ``impute_target`` is false, months with no PM2.5 measurement are dropped instead of imputed.
    """
    tables = Tables(spark, data_dir)
    ground = monthly_means_from_readings(tables.readings)
    return join_and_impute(
        ground if impute_target else ground.dropna(subset=TARGET),
        sample_satellite_at_cities(tables),
    )


def run_daily_stage(tables: Tables, out: Outputs) -> Stage:
    fingerprints = [tables.fingerprint("station_readings")]
    return run_stage(
        out,
        "station_daily_clean",
        fingerprints,
        lambda: build_clean_daily_means(tables.readings),
    )


def run_satellite_stage(tables: Tables, out: Outputs) -> Stage:
    fingerprints = [
        tables.fingerprint(name) for name in ("cities", "raster_grids", "raster_pixels")
    ]
    return run_stage(
        out,
        "satellite_database",
        fingerprints,
        lambda: sample_satellite_at_cities(tables),
    )


def staged_monthly_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly table in three persisted stages, skipping completed stages whose inputs are unchanged."""
    tables = Tables(spark, str(data_dir))
    out = Outputs(spark, out_dir)
    daily_stage = run_daily_stage(tables, out)
    satellite_stage = run_satellite_stage(tables, out)
    monthly_stage = run_stage(
        out,
        "monthly_database",
        [daily_stage.token, satellite_stage.token],
        lambda: join_and_impute(
            monthly_means_from_daily(daily_stage.rows), satellite_stage.rows
        ),
    )
    return monthly_stage.rows


def ground_satellite_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each satellite column with ground-level pollutant measurements, without imputation."""
    tables = Tables(spark, data_dir)
    monthly_df = monthly_means_from_readings(tables.readings).join(
        sample_satellite_at_cities(tables), CITY_MONTH_KEYS
    )
    correlations = correlate_pairwise(
        monthly_df, COMPARED_GROUND_MEASURES, SATELLITE_MEASURES
    )
    return correlations.withColumnsRenamed(
        {"measure_x": "ground_measure", "measure_y": "satellite_measure"}
    )


def feature_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the monthly features using training-set statistics only, and save those for later scoring."""
    monthly_df = with_train_flag(monthly_database(spark, data_dir), CITY_MONTH_KEYS)
    fitted_scales = scales_to_df(
        spark, fit_scales(monthly_df.filter("is_train"), MONTHLY_FEATURES)
    )
    scales = Outputs(spark, out_dir).table("net_inputs", fitted_scales)
    long_df = monthly_df.unpivot(
        [*CITY_MONTH_KEYS, "is_train"], list(MONTHLY_FEATURES), "feature", "raw_value"
    )
    scaled = (F.col("raw_value") - F.col("center")) / F.col("spread")
    return long_df.join(F.broadcast(scales), "feature").select(
        *CITY_MONTH_KEYS,
        "feature",
        "is_train",
        "raw_value",
        "center",
        "spread",
        scaled.alias("scaled_value"),
    )
