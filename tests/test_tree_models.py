"""Tests for the daily models: behaviour on synthetic tables with small ensembles, and accuracy at full size."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hazeline.models.split import with_train_flag
from hazeline.plans import daily, daily_sql
from hazeline.schema import BASE_FEATURES, DAILY_FEATURES, WEATHER_VARIABLES
from tests.compare import assert_matches_sql, from_pandas
from tests.folders import NAN, DataFolder, make_reading, report


@pytest.fixture(scope="module")
def land(spark, tmp_path_factory) -> str:
    """Write synthetic tables where PM2.5 correlates with CO. One city has no coordinates and another has no PM2.5."""
    rng = np.random.default_rng(12)
    data = DataFolder(tmp_path_factory.mktemp("land"))
    days = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(200)]
    co_levels = {
        "Low": 1,
        "Middle": 2,
        "High": 3,
        "Highest": 4,
        "Unlisted": 2.5,
        "Silent": 2,
    }
    readings = [make_reading("Low", None, pm25=1_000)]
    for city, co_level in co_levels.items():
        for day in days:
            measures = dict(zip(BASE_FEATURES, rng.random(9), strict=True))
            measures["co"] = co_level * rng.uniform(0.5, 1.5)
            pm25 = NAN if city == "Silent" else 40 * measures["co"] + rng.normal()
            readings.append(make_reading(city, str(day), pm25=pm25, **measures))
    data.add("station_readings", readings).add(
        "fire_detections", [{"acq_date": date(2024, 3, 1)}, {}]
    )
    data.add("cities", [(city, 25, 77) for city in co_levels if city != "Unlisted"])
    data.add(
        "weather_grid",
        [(day, 25, 77, *rng.random(len(WEATHER_VARIABLES))) for day in days[:-5]],
    )
    return data.path


@pytest.fixture(scope="module")
def curve() -> pd.DataFrame:
    rng = np.random.default_rng(13)
    pdf = pd.DataFrame(
        {
            "id": range(900),
            "a": rng.uniform(-2, 2, 900),
            "b": rng.integers(0, 4, 900),
            "c": 7,
        }
    )
    return pdf.assign(
        pm25=100 + 20 * pdf.a**2 + 5 * pdf.a * pdf.b + rng.normal(0, 3, 900)
    )


def test_split_is_proportional_per_group_and_independent_of_row_order(spark):
    df = spark.range(20_000).select(
        (F.col("id") % 20).alias("city"), (F.col("id") / 20).cast("int").alias("day")
    )
    split_df = with_train_flag(df, ["city", "day"])
    for _, holdout_count in (
        split_df.where("NOT is_train").groupBy("city").count().collect()
    ):
        assert abs(holdout_count - 1_000 / 5) <= 1.5 * 1_000**0.5
    assert split_df.exceptAll(
        with_train_flag(df.repartition(3).orderBy(F.desc("day")), ["city", "day"])
    ).isEmpty()


def test_split_job_covers_all_training_rows(spark, land):
    split_df = daily.train_test_split(spark, land)
    training_rows_sql = (
        f"SELECT city, obs_date, pm25 FROM ({daily_sql.DAILY_TRAINING_ROWS})"
    )
    assert_matches_sql(split_df.drop("is_train"), training_rows_sql, land)
    split_counts = dict(split_df.groupBy("is_train").count().collect())
    assert (
        abs(split_counts[False] - sum(split_counts.values()) / 5)
        <= 1.5 * sum(split_counts.values()) ** 0.5
    )
