"""National daily fire counts, each published once when the watermark passes the end of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.numbers import sum_or_zero
from hazeline.operators.frames import observe_metrics
from hazeline.plans.fires import count_fires_by_day
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.streaming.event_days import (
    run_append_stream,
    group_by_day_window,
    window_date,
)

_NAME = "closed_fire_days"


def closed_fire_days(fires: DataFrame, wait_days: int = 2) -> DataFrame:
    """Aggregate a stream of detections into a daily ``fire_count``, to be written in append mode.

    A day closes once any detection is ``wait_days`` past its end. Partial aggregation handles skew: even a day with
    a third of all fires sends only one row per task to the state store.
    """
    daily_counts = group_by_day_window(fires, "acq_date", wait_days).agg(
        F.count("*").alias("fire_count")
    )
    return daily_counts.select(window_date().alias("acq_date"), "fire_count")


def stream_watermarked_fire_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wait_days: int = 2,
    every: str | None = None,
) -> DataFrame:
    """Append each day's national fire count to a table once, after a watermark delay of ``wait_days``.

    A rerun with the same ``out_dir`` processes only new files. Published counts are never updated. Instead, each run
    ends by writing ``late_fire_counts``, the number of dropped late detections per day up to the last published day.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    daily_counts = closed_fire_days(tables.stream("fire_detections"), wait_days)
    run_append_stream(daily_counts, out, _NAME, every)
    published = spark.read.schema(daily_counts.schema).parquet(
        out.path(f"{_NAME}.parquet")
    )
    late_counts, metrics = observe_metrics(
        _find_unpublished_fires(published, tables.fires),
        days=F.count("*"),
        detections=sum_or_zero(F.col("late")),
    )
    out.table("late_fire_counts", late_counts)
    out.report("late_fire_counts", metrics.get)
    return published


def _find_unpublished_fires(published: DataFrame, fires: DataFrame) -> DataFrame:
    """Count late detections per day by reconciling with the source, since Spark counts dropped groups, not rows."""
    source_counts = count_fires_by_day(fires).filter(
        F.col("acq_date") <= F.lit(published.agg(F.max("acq_date")).first()[0])
    )
    joined = source_counts.join(
        published.withColumnRenamed("fire_count", "published"), "acq_date", "left"
    )
    return joined.selectExpr(
        "acq_date", "fire_count - coalesce(published, 0) AS late"
    ).filter("late > 0")
