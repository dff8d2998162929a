"""Read satellite point exports, which store each point's coordinates as a GeoJSON string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.geo import geojson_position
from hazeline.functions.text import parse_number
from hazeline.operators.frames import evaluate_once

# Metadata columns added by the exporter: the row ID and the geometry.
INDEX_HEADER = "system:index"
GEO_HEADER = ".geo"


def read_point_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV files into the ``point_exports`` schema; the single value column becomes ``no2_density``."""
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    value_cols = [
        header for header in raw_df.columns if header not in (INDEX_HEADER, GEO_HEADER)
    ]
    if len(value_cols) != 1:
        raise ValueError(
            f"a point export has one value column, but {path} has {value_cols}"
        )
    return raw_df.select(
        F.col(f"`{INDEX_HEADER}`").alias("system_index"),
        parse_number(F.col(f"`{value_cols[0]}`")).alias("no2_density"),
        F.col(f"`{GEO_HEADER}`").alias("geo"),
    )


def with_position(exports: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` parsed from ``geo``; both are null if it is not a valid point."""
    parsed = exports.withColumn(
        "position", evaluate_once(geojson_position(F.col("geo")))
    )
    position = F.col("position")
    return parsed.withColumns({"latitude": position[1], "longitude": position[0]}).drop(
        "position"
    )
