"""Daily event-time windows for append-mode streams, which emit each result once and then evict its state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hazeline.session import overridden
from hazeline.sinks.outputs import Outputs
from hazeline.streaming.runner import run_stream

# Event time is the row's timezone-naive date. The epoch is year 1 because the initial watermark is zero.
FIRST_DAY = "0001-01-01"

_MICROS_PER_DAY = 24 * 3600 * 10**6
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def group_by_day_window(
    events: DataFrame, time_col: str, wait_days: int, *keys: str
) -> GroupedData:
    """Group events by ``keys`` and a one-day ``window`` with a ``wait_days`` watermark, dropping undated events."""
    event_time = F.timestamp_micros(
        F.expr(f"unix_date(date({time_col})) - unix_date(DATE '{FIRST_DAY}')")
        * _MICROS_PER_DAY
    )
    dated_events = events.filter(F.col(time_col).isNotNull()).withColumn(
        "clock", event_time
    )
    return dated_events.withWatermark("clock", f"{wait_days} days").groupBy(
        *keys, F.window("clock", "1 day")
    )


def window_date() -> Column:
    """Return the calendar date of a ``window`` from :func:`group_by_day_window`."""
    return F.expr(
        f"DATE '{FIRST_DAY}' + int(unix_micros(window.start) div {_MICROS_PER_DAY})"
    )


def run_append_stream(
    df: DataFrame, out: Outputs, name: str, every: str | None = None
) -> None:
    """Run a stateful stream in append mode, writing to the table ``<name>.parquet``.

    AQE does not coalesce streaming partitions and the state is small, so shuffle partitions are capped at one per core.
    """
    spark = out.spark
    writer = df.writeStream.format("parquet").option(
        "path", out.claim(f"{name}.parquet")
    )
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    with overridden(spark, _SHUFFLE_PARTITIONS_KEY, num_partitions):
        run_stream(writer, out, name, every)
