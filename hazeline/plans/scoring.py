"""Batch scoring with a saved neural network, and reports on its predictions.

The model is loaded from the ``net_inputs`` and ``net_units`` tables in the data directory. Set ``net_dir`` to
load it from elsewhere, such as the ``models/pm25_net`` directory written by a training job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.functions.aqi import aqi_category, aqi_from_pm25
from hazeline.models.dense_net import DenseNet
from hazeline.operators.feeds import (
    aqi_markers,
    heat_points,
    pm25_markers,
    residual_points,
)
from hazeline.operators.joins import with_coordinates
from hazeline.operators.ranking import category_counts
from hazeline.operators.statistics import describe, histogram, regression_metrics
from hazeline.plans.monthly import monthly_database
from hazeline.schema import CITY_MONTH_KEYS, PREDICTION, TARGET
from hazeline.sinks.outputs import Outputs
from hazeline.sources.scenarios import build_scenario_features
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

# Representative months for midwinter, monsoon, stubble burning and early winter.
MAP_MONTHS = (1, 6, 10, 12)
ERROR_BINS = 30

AQI_COLUMNS = [PREDICTION, "pred_error", "aqi", "aqi_category", "latitude", "longitude"]


def with_aqi(monthly_df: DataFrame, model: DenseNet, cities: DataFrame) -> DataFrame:
    """Add predicted PM2.5, the prediction error, the derived AQI and category, and city coordinates."""
    prediction = F.col(PREDICTION)
    scored = model.score(monthly_df).withColumns(
        {"pred_error": prediction - F.col(TARGET), "aqi": aqi_from_pm25(prediction)}
    )
    return with_coordinates(
        scored.withColumn("aqi_category", aqi_category(F.col("aqi"))), cities
    )


def count_by_aqi_category(scored: DataFrame) -> DataFrame:
    return category_counts(scored, "aqi_category", "city_months")


def error_histogram(scored: DataFrame) -> DataFrame:
    return histogram(scored, "pred_error", ERROR_BINS, "city_months")


def summarise_aqi(scored: DataFrame) -> DataFrame:
    return describe(scored, ["aqi"]).drop("measure")


def write_aqi_markers(
    scored: DataFrame, months: Sequence[int], outputs: Outputs
) -> DataFrame:
    return outputs.map_layer(
        "aqi_markers", aqi_markers(scored, months), partition_by=["month_no"]
    )


def _score_city_months(
    spark: SparkSession, data_dir: str, net_dir: str | None
) -> DataFrame:
    monthly_df, model = run_concurrently(
        spark,
        lambda: monthly_database(spark, data_dir),
        lambda: DenseNet.load(Tables(spark, net_dir or data_dir)),
    )
    return with_aqi(monthly_df, model, Tables(spark, data_dir).cities).select(
        *CITY_MONTH_KEYS, TARGET, *AQI_COLUMNS
    )


def saved_net_aqi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    net_dir: str | None = None,
) -> DataFrame:
    """Score the monthly table with the saved model and write each city-month's AQI and category."""
    return Outputs(spark, out_dir).table(
        "scored_months", _score_city_months(spark, data_dir, net_dir)
    )


def what_if_scoring(
    spark: SparkSession, data_dir: str, net_dir: str | None = None
) -> DataFrame:
    """Predict PM2.5 for user-defined scenarios, rejecting any with unknown features. Unset features default to zero."""
    model = DenseNet.load(Tables(spark, net_dir or data_dir))
    scenarios = build_scenario_features(
        Tables(spark, data_dir).read("scenarios"), model.features
    )
    return model.score(scenarios).select("scenario_id", "accepted", PREDICTION)


def aqi_category_counts(
    spark: SparkSession, data_dir: str, net_dir: str | None = None
) -> DataFrame:
    """Count the scored city-months in each AQI category."""
    return count_by_aqi_category(_score_city_months(spark, data_dir, net_dir))


def aqi_map_markers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    net_dir: str | None = None,
    months: Sequence[int] = MAP_MONTHS,
) -> DataFrame:
    """Write city markers coloured by predicted AQI, by default for January, June, October and December."""
    return write_aqi_markers(
        _score_city_months(spark, data_dir, net_dir), months, Outputs(spark, out_dir)
    )


def _build_heatmap_points(
    spark: SparkSession, data_dir: str, net_dir: str | None
) -> DataFrame:
    by_city = _score_city_months(spark, data_dir, net_dir).groupBy(
        "city", "latitude", "longitude"
    )
    return heat_points(by_city.agg(F.avg(PREDICTION).alias(PREDICTION)))


def pm25_heat_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    net_dir: str | None = None,
) -> DataFrame:
    """Write one heatmap point per city, weighted by its mean predicted PM2.5."""
    return Outputs(spark, out_dir).map_layer(
        "pm25_heat_points", _build_heatmap_points(spark, data_dir, net_dir)
    )


def pm25_map_markers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    net_dir: str | None = None,
) -> DataFrame:
    """Write one marker per city, coloured by its mean predicted PM2.5."""
    return Outputs(spark, out_dir).map_layer(
        "pm25_markers", pm25_markers(_build_heatmap_points(spark, data_dir, net_dir))
    )


def aqi_summary(
    spark: SparkSession, data_dir: str, net_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for predicted monthly AQI, with exact quartiles."""
    return summarise_aqi(
        materialize(_score_city_months(spark, data_dir, net_dir).select("aqi"))
    )


def prediction_error_histogram(
    spark: SparkSession, data_dir: str, net_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of PM2.5 prediction errors with 30 equal-width bins."""
    return error_histogram(
        materialize(_score_city_months(spark, data_dir, net_dir).select("pred_error"))
    )


def prediction_metrics(
    spark: SparkSession, data_dir: str, net_dir: str | None = None
) -> DataFrame:
    """Compute R-squared, MAE and RMSE for the saved model over all city-months."""
    return regression_metrics(
        _score_city_months(spark, data_dir, net_dir), TARGET, PREDICTION
    )


def residual_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    net_dir: str | None = None,
) -> DataFrame:
    """Write the points and 1:1 reference line for the observed vs. predicted and residual plots."""
    scored = materialize(
        _score_city_months(spark, data_dir, net_dir).select(
            *CITY_MONTH_KEYS, TARGET, PREDICTION
        )
    )
    return Outputs(spark, out_dir).table(
        "residual_points", residual_points(scored, CITY_MONTH_KEYS)
    )
