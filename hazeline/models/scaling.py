"""Feature standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import has_variation
from hazeline.operators.frames import create_local_df, unpivot_numeric
from hazeline.sources.tables import SCHEMAS


class Scale(NamedTuple):
    """Scaling parameters for one feature. ``center`` and ``spread`` are None if it had no non-null values."""

    feature: str
    center: float | None
    spread: float | None

    def apply(self) -> Column:
        return (F.col(self.feature) - self.center) / self.spread


def fit_scales(train_df: DataFrame, features: Sequence[str]) -> list[Scale]:
    """Compute each feature's mean and population standard deviation. Constant features get a ``spread`` of 1."""
    mean = F.when(has_variation("value"), F.avg("value")).otherwise(F.min("value"))
    stddev = F.when(has_variation("value"), F.stddev_pop("value")).otherwise(1.0)
    stats_df = (
        unpivot_numeric(train_df, features).groupBy("column_no").agg(mean, stddev)
    )
    stats_by_column = {column_no: stats for column_no, *stats in stats_df.collect()}
    return [
        Scale(feature, *stats_by_column.get(column_no, (None, None)))
        for column_no, feature in enumerate(features)
    ]


def scales_to_df(spark: SparkSession, scales: Sequence[Scale]) -> DataFrame:
    """Return the scaling parameters as a DataFrame with the ``net_inputs`` schema."""
    rows = [
        (scale.feature, input_no, scale.center, scale.spread)
        for input_no, scale in enumerate(scales)
    ]
    return create_local_df(spark, rows, SCHEMAS["net_inputs"])
