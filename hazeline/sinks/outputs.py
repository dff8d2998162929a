"""Output folder for a job's tables, map layers and reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.frames import observe_metrics
from hazeline.storage import exists, join_path, new_run_folder, write_json

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 1_000


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire output, regardless of the session's partition overwrite mode."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


class Outputs:
    """Writes named outputs into ``folder``, or into a new run folder on shared storage if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_run_folder(spark)

    def path(self, *names: str) -> str:
        return join_path(self.folder, *names)

    def within(self, *names: str) -> Outputs:
        return Outputs(self.spark, self.path(*names))

    def claim(self, *names: str) -> str:
        """Register ownership of an output path and return it. The path must be new or owned by an earlier run.

        This prevents data loss when ``out_dir`` is misconfigured, for example set to the data folder itself.
        """
        path = self.path(*names)
        marker_path = self.path("_outputs", *names) + ".json"
        if not exists(self.spark, marker_path):
            if exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by these jobs and will not be replaced"
                )
            write_json(self.spark, marker_path, {"path": path})
        return path

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``<name>.parquet`` and read it back, so downstream steps use the persisted data."""
        path = self.claim(f"{name}.parquet")
        overwrite_writer(df).partitionBy(*partition_by).parquet(path)
        log.info("wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def counted_table(self, name: str, df: DataFrame) -> int:
        """Write a table and return its row count, collected during the write."""
        observed_df, observation = observe_metrics(df, rows=F.count("*"))
        self.table(name, observed_df)
        return observation.get["rows"]

    def profiled_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Call :meth:`table`, then :meth:`report_gaps` with counts collected during the write to avoid a rescan."""
        null_counts = {
            f"nulls of {column}": F.expr(f"count_if(`{column}` IS NULL)")
            for column in df.columns
        }
        observed_df, observation = observe_metrics(df, rows=F.count("*"), **null_counts)
        stored_df = self.table(name, observed_df, partition_by)
        metrics = observation.get
        self.report_gaps(
            name,
            metrics["rows"],
            dict(zip(df.columns, map(metrics.get, null_counts), strict=True)),
        )
        return stored_df

    def report_gaps(
        self, name: str, row_count: int, null_counts: Mapping[str, int]
    ) -> None:
        """Report a table's row count and its total and per-column null counts."""
        nonzero = {column: count for column, count in null_counts.items() if count}
        self.report(
            name,
            {
                "rows": row_count,
                "nulls": sum(nonzero.values()),
                "nulls_by_column": nonzero,
            },
        )

    def map_layer(
        self, name: str, points_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the points as a table, and as newline-delimited GeoJSON in ``maps/<name>`` for mapping tools."""
        stored_df = self.table(name, points_df, partition_by)
        properties = [
            column
            for column in stored_df.columns
            if column not in ("latitude", "longitude")
        ]
        geometry = F.struct(
            F.lit("Point").alias("type"),
            F.array("longitude", "latitude").alias("coordinates"),
        )
        feature = F.struct(
            F.lit("Feature").alias("type"),
            geometry.alias("geometry"),
            F.struct(*properties).alias("properties"),
        )
        features_df = stored_df.select(F.to_json(feature), *partition_by)
        overwrite_writer(features_df).partitionBy(*partition_by).text(
            self.claim("maps", name)
        )
        return stored_df

    def report(self, name: str, content: Any) -> Any:
        """Log a small result, write it to ``reports/<name>.json`` and return it. DataFrames are collected as dicts."""
        if isinstance(content, DataFrame):
            content = [row.asDict() for row in content.take(MAX_REPORT_ROWS + 1)]
            if len(content) > MAX_REPORT_ROWS:
                raise ValueError(
                    f"{name} is too large for a report; store it as a table"
                )
        log.info("%s: %s", name, content)
        write_json(self.spark, self.claim("reports", f"{name}.json"), content)
        return content
