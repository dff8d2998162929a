"""Surface PM2.5 and AQI predictions for every satellite pixel, from a model trained on city measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.functions.aqi import aqi_category, aqi_from_pm25
from hazeline.models.split import with_train_flag
from hazeline.models.trees import Forest, TreeModel
from hazeline.operators.imputation import count_nulls
from hazeline.operators.joins import broadcast_if_small, lookup_join
from hazeline.operators.nearest import with_nearest_cell
from hazeline.operators.rasters import RasterGrid, with_pixel_indices
from hazeline.operators.statistics import regression_metrics
from hazeline.plans.fires import count_fires_by_month
from hazeline.plans.monthly import monthly_database
from hazeline.plans.satellite import sample_satellite_at_points
from hazeline.plans.weather import monthly_means_by_cell
from hazeline.schema import (
    PIXEL_KEYS,
    PREDICTION,
    SATELLITE_COLUMNS,
    SATELLITE_MEASURES,
    TARGET,
    WEATHER_VARIABLES,
)
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize, stored

# Only features available at every pixel, which excludes station measures.
PIXEL_FEATURES = (*SATELLITE_MEASURES, *WEATHER_VARIABLES, "fire_count")
# The minimum leaf size keeps the trees from overfitting to individual cities.
PIXEL_FOREST = Forest(trees=60, depth=6, leaf_rows=10)

_PIXEL_MONTH_KEYS = [*PIXEL_KEYS, "month_no"]
_CELL_MONTH_KEYS = ["cell_lat", "cell_lon", "month_no"]


def gridded_aqi_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Forest = PIXEL_FOREST,
) -> DataFrame:
    """Predict monthly PM2.5 and AQI on the formaldehyde grid from satellite columns, weather and fires.

    20% of the pixels that contain a city are held out across all months, so the reported metrics measure error at
    unseen locations. The ``gridded_aqi`` table is partitioned by month.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    grids = {grid.pollutant: grid for grid in tables.grids(SATELLITE_COLUMNS)}
    features, labels = run_concurrently(
        spark,
        lambda: stored(
            build_pixel_features(tables, grids["HCHO"], list(grids.values()))
        ),
        lambda: _build_pixel_labels(
            monthly_database(spark, data_dir), tables.cities, grids["HCHO"]
        ),
    )
    dataset = features.join(broadcast_if_small(labels), _PIXEL_MONTH_KEYS, "left")
    model = _fit(learner, materialize(dataset.filter("is_train")))

    scored = model.score(dataset).withColumn("aqi", aqi_from_pm25(F.col(PREDICTION)))
    written_df, _ = run_concurrently(
        spark,
        lambda: out.table(
            "gridded_aqi",
            scored.withColumn("aqi_category", aqi_category(F.col("aqi"))),
            ["month_no"],
        ),
        lambda: model.save(out.within("models", "pixel_forest")),
    )
    out.report(
        "gridded_test_metrics",
        regression_metrics(written_df.filter("NOT is_train"), TARGET, PREDICTION),
    )
    return written_df


def build_pixel_features(
    tables: Tables, grid: RasterGrid, source_grids: Sequence[RasterGrid]
) -> DataFrame:
    """Return the centre and ``PIXEL_FEATURES`` of each ``grid`` pixel, for months covered by all ``source_grids``."""
    centres = (
        tables.pixels_of(grid.pollutant)
        .select(*PIXEL_KEYS)
        .distinct()
        .withColumns(grid.centre_of_pixel())
    )
    points = centres.toDF("own_row", "own_col", "latitude", "longitude")
    satellite = sample_satellite_at_points(
        points, points.columns, tables.pixels, source_grids
    )
    pixels = _with_weather(
        stored(satellite.toDF(*PIXEL_KEYS, *satellite.columns[2:])), tables.weather
    )
    features = pixels.join(
        F.broadcast(count_fires_by_month(tables.fires)), "month_no", "left"
    ).fillna({"fire_count": 0})
    return features.select(*_PIXEL_MONTH_KEYS, "latitude", "longitude", *PIXEL_FEATURES)


def _with_weather(pixels: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the monthly weather means of each pixel's nearest cell.

    All pixels beyond a corner of the weather grid map to the same cell, so the join guards against key skew.
    """
    monthly_weather = materialize(monthly_means_by_cell(weather))
    if monthly_weather.isEmpty():
        return pixels.withColumns(
            dict.fromkeys(WEATHER_VARIABLES, F.lit(None).cast("double"))
        )
    weather_lookup = monthly_weather.toDF(*_CELL_MONTH_KEYS, *WEATHER_VARIABLES)
    return lookup_join(
        with_nearest_cell(pixels, monthly_weather),
        weather_lookup,
        _CELL_MONTH_KEYS,
        "left",
    )


def _build_pixel_labels(
    city_months: DataFrame, cities: DataFrame, grid: RasterGrid
) -> DataFrame:
    joined = city_months.join(
        with_pixel_indices(cities, grid).filter("on_grid"), "city"
    )
    return materialize(
        with_train_flag(
            joined.groupBy(*_PIXEL_MONTH_KEYS).agg(F.avg(TARGET).alias(TARGET)),
            PIXEL_KEYS,
        )
    )


def _fit(learner: Forest, train_df: DataFrame) -> TreeModel:
    """Fit the model, excluding features that are null in every training row."""
    n_rows, null_counts = count_nulls(train_df, [*PIXEL_FEATURES, "month_no"])
    return learner.fit(
        train_df,
        _PIXEL_MONTH_KEYS,
        [name for name, count in null_counts.items() if count < n_rows],
    )
