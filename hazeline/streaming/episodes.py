"""Pollution episodes: consecutive days of poor or worse air quality in a city, each emitted once after it ends.

Two stateful aggregations share one watermark. The first computes daily means, and the second groups polluted days
into session windows. State holds only the open days and one row per ongoing episode, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.aqi import CATEGORIES, PM25_LIMITS, aqi_from_pm25, pm25_category
from hazeline.functions.numbers import round_for_comparison
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.streaming.event_days import group_by_day_window, window_date
from hazeline.streaming.watermarked import publish_by_load

POOR_PM25_THRESHOLD = float(PM25_LIMITS[CATEGORIES.index("Poor") - 1])


def ended_episodes(
    readings: DataFrame, wait_days: int = 2, limit: float = POOR_PM25_THRESHOLD
) -> DataFrame:
    """Sessionize a stream of readings into per-city episodes of consecutive days with mean PM2.5 above ``limit``.

    An episode ends on the first day at or below the limit or without PM2.5, and is emitted when that day closes.
    """
    daily_means = group_by_day_window(readings, "ts", wait_days, "city").agg(
        F.avg("pm25").alias("pm25")
    )
    polluted_days = daily_means.filter(
        round_for_comparison(F.col("pm25")) > limit
    ).select(
        "city",
        "pm25",
        window_date().alias("obs_date"),
        F.window_time("window").alias("clock"),
    )
    episodes = polluted_days.groupBy("city", F.session_window("clock", "1 day")).agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count("*").alias("days"),
        F.avg("pm25").alias("mean_pm25"),
        F.max("pm25").alias("peak_pm25"),
    )
    peak = F.col("peak_pm25")
    peak_cols = {
        "peak_aqi": aqi_from_pm25(peak),
        "peak_category": pm25_category(round_for_comparison(peak)),
    }
    return episodes.drop("session_window").withColumns(peak_cols)


def stream_pollution_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: float = POOR_PM25_THRESHOLD,
    wait_days: int = 2,
    max_lead_days: int | None = None,
) -> DataFrame:
    """Append each city's pollution episodes to a table, writing each episode once after it ends.

    Loads, restarts, ``wait_days`` and ``max_lead_days`` work as in ``stream_watermarked_days``. Excluded readings
    are written to ``pollution_episodes_left_out``.
    """
    readings = Tables(spark, data_dir).readings
    out = Outputs(spark, out_dir)
    settings = {"wait_days": wait_days, "limit": limit}
    return publish_by_load(
        readings, out, "pollution_episodes", ended_episodes, settings, max_lead_days
    )
