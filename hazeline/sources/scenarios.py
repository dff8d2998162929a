"""Convert manually entered what-if scenarios into feature columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.frames import create_local_df
from hazeline.sources.tables import SCHEMAS


def scenarios_from_dicts(
    spark: SparkSession, scenarios: Sequence[Mapping[str, float]]
) -> DataFrame:
    """Create a small ``scenarios`` DataFrame from dicts, e.g. in a notebook, with IDs starting at 0."""
    rows = [
        (scenario_id, list(settings.items()))
        for scenario_id, settings in enumerate(scenarios)
    ]
    return create_local_df(spark, rows, SCHEMAS["scenarios"])


def build_scenario_features(scenarios: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``scenario_id``, ``accepted`` and one column per feature.

    Each feature uses its last setting, or 0 if that is missing, null or NaN. A scenario that sets an unknown
    feature is rejected and gets null features, so a misspelt name cannot silently default to zero.
    """
    reversed_settings = F.reverse(F.coalesce("settings", F.array()))
    settings_df = scenarios.select(
        "scenario_id",
        reversed_settings["feature"].alias("_names"),
        reversed_settings["amount"].alias("_amounts"),
    )
    validated_df = settings_df.withColumn(
        "accepted", F.size(F.array_except("_names", F.lit(list(features)))) == 0
    )

    def build_feature_column(feature: str):
        last_value = F.get(
            "_amounts", (F.array_position("_names", feature) - 1).cast("int")
        )
        return F.when(
            F.col("accepted"), F.coalesce(F.nanvl(last_value, F.lit(0.0)), F.lit(0.0))
        ).alias(feature)

    return validated_df.select(
        "scenario_id",
        "accepted",
        *[build_feature_column(feature) for feature in features],
    )
