"""Train a dense neural network on the monthly table and publish the predicted surface air quality index."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.concurrency import run_concurrently
from hazeline.models.dense_net import DenseNet, load_scales
from hazeline.models.net_training import LARGE_NET, SMALL_NET, NetConfig, train_net
from hazeline.models.scaling import Scale, fit_scales
from hazeline.models.split import with_train_flag
from hazeline.operators.feeds import residual_points
from hazeline.operators.imputation import fill_with_city_median
from hazeline.operators.rollups import daily_means
from hazeline.operators.statistics import regression_metrics
from hazeline.plans.daily import merge_filled_days
from hazeline.plans.monthly import (
    direct_monthly_database,
    join_and_impute,
    monthly_database,
)
from hazeline.plans.satellite import write_satellite_database
from hazeline.plans.scoring import (
    AQI_COLUMNS,
    MAP_MONTHS,
    count_by_aqi_category,
    error_histogram,
    write_aqi_markers,
    summarise_aqi,
    with_aqi,
)
from hazeline.plans.stations import monthly_means_from_daily
from hazeline.schema import (
    CITY_MONTH_KEYS,
    CORE_MEASURES,
    MONTHLY_FEATURES,
    PREDICTION,
    TARGET,
)
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

DECEMBER = 12

_SUMMARY_COLUMNS = [*CITY_MONTH_KEYS, TARGET, "is_train", *AQI_COLUMNS]


def surface_aqi_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: NetConfig = LARGE_NET,
    impute_target: bool = True,
) -> DataFrame:
    """Process readings, weather, fires and rasters, train a PM2.5 model, and publish monthly AQI per city.

    If ``impute_target`` is false, days with no measured PM2.5 are dropped to avoid training on imputed medians.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    scored = publish_surface_aqi(
        tables,
        lambda: write_satellite_database(tables, outputs),
        outputs,
        recipe,
        impute_target,
    )
    return scored.select(*_SUMMARY_COLUMNS)


def publish_surface_aqi(
    tables: Tables,
    write_satellite: Callable[[], DataFrame],
    outputs: Outputs,
    recipe: NetConfig,
    impute_target: bool = True,
) -> DataFrame:
    """Write the daily table, model, reports and maps, and return the scored city-months with all their measures.

    ``write_satellite`` writes and returns the satellite table. The model uses no weather or fire features, so the
    daily table is merged and written concurrently with training.
    """
    means = daily_means(tables.readings, CORE_MEASURES)
    imputed = fill_with_city_median(
        means if impute_target else means.dropna(subset=TARGET), CORE_MEASURES
    )
    daily_df, satellite_df = run_concurrently(
        outputs.spark, lambda: materialize(imputed), write_satellite
    )
    scored, _ = run_concurrently(
        outputs.spark,
        lambda: _train_and_publish(
            join_and_impute(monthly_means_from_daily(daily_df), satellite_df),
            recipe,
            MAP_MONTHS,
            tables,
            outputs,
        ),
        lambda: merge_filled_days(tables, daily_df).store(outputs),
    )
    return scored


def direct_monthly_aqi_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: NetConfig = SMALL_NET,
    impute_target: bool = True,
) -> DataFrame:
    """Publish monthly AQI using a smaller model trained on readings aggregated directly by month.

    If ``impute_target`` is false, months with no measured PM2.5 are dropped.
    """
    monthly_df = direct_monthly_database(spark, data_dir, impute_target)
    scored = _train_and_publish(
        monthly_df, recipe, [DECEMBER], Tables(spark, data_dir), Outputs(spark, out_dir)
    )
    return scored.select(*_SUMMARY_COLUMNS)


def dense_net_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: NetConfig = SMALL_NET,
    impute_target: bool = True,
) -> DataFrame:
    """Train on the full monthly table with the saved feature scaling, and return weights in the ``net_units`` schema.

    If ``impute_target`` is false, days with no measured PM2.5 are dropped.
    """
    scales = load_scales(Tables(spark, data_dir))
    model = _train_and_save(
        monthly_database(spark, data_dir, impute_target),
        scales,
        recipe,
        Outputs(spark, out_dir),
    )
    return model.units_table(spark)


def _train_and_save(
    train_df: DataFrame, scales: Sequence[Scale], recipe: NetConfig, outputs: Outputs
) -> DenseNet:
    model, history = train_net(train_df, CITY_MONTH_KEYS, scales, recipe)
    model_outputs = outputs.within("models", "pm25_net")
    run_concurrently(
        outputs.spark,
        lambda: model.save(model_outputs),
        lambda: model_outputs.table("history", history),
    )
    return model


def _train_and_publish(
    monthly_df: DataFrame,
    recipe: NetConfig,
    map_months: Sequence[int],
    tables: Tables,
    outputs: Outputs,
) -> DataFrame:
    """Fit scaling and the model on an 80% training split, score all city-months, and write tables, maps and reports."""
    monthly_df = with_train_flag(monthly_df, CITY_MONTH_KEYS)
    train_df = monthly_df.filter("is_train")
    # Exclude all-null features, which would make every prediction null.
    scales = [
        scale
        for scale in fit_scales(train_df, MONTHLY_FEATURES)
        if scale.center is not None
    ]
    model = _train_and_save(train_df, scales, recipe, outputs)

    scored = outputs.table("surface_aqi", with_aqi(monthly_df, model, tables.cities))
    test_df = scored.filter("NOT is_train")
    run_concurrently(
        outputs.spark,
        lambda: outputs.report(
            "test_metrics", regression_metrics(test_df, TARGET, PREDICTION)
        ),
        lambda: outputs.report("category_counts", count_by_aqi_category(scored)),
        lambda: outputs.report(
            "error_histogram", error_histogram(scored).orderBy("bin_no")
        ),
        lambda: outputs.report("aqi_summary", summarise_aqi(scored)),
        lambda: outputs.table(
            "validation_points", residual_points(test_df, CITY_MONTH_KEYS)
        ),
        lambda: write_aqi_markers(scored, map_months, outputs),
    )
    return scored
