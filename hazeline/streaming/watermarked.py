"""Daily means that are emitted once, after the event-time watermark passes the end of the day.

The other streams keep updating a day indefinitely. This one holds only open windows in Spark's state store and appends
each day to its table when the window closes, so downstream readers never have to reprocess a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.frames import observe_metrics
from hazeline.schema import CORE_MEASURES
from hazeline.sinks.outputs import Outputs, overwrite_writer
from hazeline.sources.tables import Tables
from hazeline.storage import join_path, read_json, write_json
from hazeline.streaming.event_days import (
    FIRST_DAY,
    run_append_stream,
    group_by_day_window,
    window_date,
)
from hazeline.streaming.runner import write_side_table

SummaryFn = Callable[..., DataFrame]


def closed_days(readings: DataFrame, wait_days: int = 2) -> DataFrame:
    """Aggregate a stream of readings into a ``readings`` count and means per city and day, for append output mode.

    A day's window closes once any reading is ``wait_days`` past its end. Late and undated readings are dropped.
    """
    means = [F.avg(measure).alias(measure) for measure in CORE_MEASURES]
    daily_df = group_by_day_window(readings, "ts", wait_days, "city").agg(
        F.count("*").alias("readings"), *means
    )
    return daily_df.select(
        "city", window_date().alias("obs_date"), "readings", *CORE_MEASURES
    )


def stream_watermarked_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wait_days: int = 2,
    max_lead_days: int | None = None,
) -> DataFrame:
    """Append each city's daily means to a table once, when event time reaches two days past the end of that day.

    Each month's deliveries form one load and one micro-batch, so lateness does not depend on the table's file layout.
    A rerun on the same ``out_dir`` resumes after the last recorded delivery date; all deliveries for a day must
    therefore appear in the table together.

    A single monitor whose clock runs far ahead would close every window for all cities. With ``max_lead_days``, a
    reading dated more than that many days after its delivery is flagged ``ahead`` and excluded. The report counts
    ``ahead``, ``late`` and ``undated`` readings, and the ``closed_days_left_out`` table stores each with its ``reason``.
    """
    readings = Tables(spark, data_dir).readings
    out = Outputs(spark, out_dir)
    return publish_by_load(
        readings,
        out,
        "closed_days",
        closed_days,
        {"wait_days": wait_days},
        max_lead_days,
    )


def publish_by_load(
    readings: DataFrame,
    out: Outputs,
    name: str,
    summary_fn: SummaryFn,
    settings: Mapping,
    max_lead_days: int | None,
) -> DataFrame:
    """Process new loads with ``summary_fn(stream, **settings)`` and return the table the results are appended to.

    ``settings`` must include ``wait_days`` and must not change between runs that append to the same table.
    """
    feeder = _LoadFeeder(
        out, name, _to_inbox_rows(readings, F.lit("")).limit(0), summary_fn, settings
    )
    feeder.catch_up()
    for start_date, end_date in _get_monthly_load_ranges(
        readings, feeder.delivered_through
    ):
        feeder.add(
            readings.filter(F.col("delivered_on").between(start_date, end_date)),
            end_date,
            max_lead_days,
        )
    metrics = [
        "readings",
        "undated",
        "late",
        *(["ahead"] if any("ahead" in load for load in feeder.loads) else []),
    ]
    totals = {
        metric: sum(load.get(metric, 0) for load in feeder.loads) for metric in metrics
    }
    out.report(
        name,
        {"loads": len(feeder.loads), **totals, "first_open_day": feeder.first_open_day},
    )
    return feeder.published()


def _get_monthly_load_ranges(
    readings: DataFrame, after_date: str
) -> list[tuple[str, str]]:
    """Return the first and last delivery date of each month, for deliveries after ``after_date``."""
    by_month = readings.filter(F.col("delivered_on") > after_date).groupBy(
        F.trunc("delivered_on", "month")
    )
    month_ranges = by_month.agg(F.min("delivered_on"), F.max("delivered_on")).collect()
    return sorted(
        (str(start_date), str(end_date)) for _, start_date, end_date in month_ranges
    )


def _to_inbox_rows(readings: DataFrame, reason: Column) -> DataFrame:
    return readings.select(
        "city",
        "station_id",
        "ts",
        "delivered_on",
        *CORE_MEASURES,
        reason.alias("reason"),
    )


class _LoadFeeder:
    """Stages loads in the stream's input directory, one at a time and only while the stream is stopped.

    A load is committed once its commit record is written, after its data files. Spark's checkpoint and file sink
    handle recovery from there.
    """

    def __init__(
        self,
        out: Outputs,
        name: str,
        empty_df: DataFrame,
        summary_fn: SummaryFn,
        settings: Mapping,
    ):
        self.out = out
        self._name = name
        self._no_readings = empty_df
        self._settings = settings
        self._inbox = out.claim(f"{name}_inbox")
        self._table = out.claim(f"{name}.parquet")
        commit_records = (
            read_json(out.spark, self._record_path(number)) for number in count()
        )
        self.loads: list[dict] = list(takewhile(bool, commit_records))
        for setting, value in settings.items():
            if any(load[setting] != value for load in self.loads):
                raise FileExistsError(
                    f"{self._table} was begun with another {setting}; use a new output folder"
                )
        stream = out.spark.readStream.schema(empty_df.schema).parquet(
            join_path(self._inbox, "load-*")
        )
        self._rows = summary_fn(
            stream.filter("reason IS DISTINCT FROM 'ahead'"), **settings
        )

    @property
    def delivered_through(self) -> str:
        return self.loads[-1]["delivered_through"] if self.loads else FIRST_DAY

    @property
    def first_open_day(self) -> str | None:
        latest_day = max(
            filter(None, [load["latest_day"] for load in self.loads]), default=None
        )
        return latest_day and str(
            date.fromisoformat(latest_day) - timedelta(self._settings["wait_days"])
        )

    def catch_up(self) -> None:
        """Complete any pending work from an interrupted run."""
        if self.loads:
            self._run()
            self._run_empty_batch()

    def add(
        self, load_df: DataFrame, delivered_through: str, max_lead_days: int | None
    ) -> None:
        """Ingest one load. Readings are counted during the write, since Spark counts late groups, not rows."""
        event_date = F.col("ts").cast("date")
        rejection_rules = {
            "undated": event_date.isNull(),
            "late": event_date < F.lit(self.first_open_day),
        }
        if max_lead_days is not None:
            rejection_rules["ahead"] = (
                F.datediff(event_date, "delivered_on") > max_lead_days
            )
        reason = F.coalesce(
            *[F.when(condition, name) for name, condition in rejection_rules.items()]
        )
        observed_df, observation = observe_metrics(
            _to_inbox_rows(load_df, reason),
            readings=F.count("*"),
            latest_day=F.max(F.when(F.col("reason").isNull(), event_date)).cast(
                "string"
            ),
            **{name: F.count_if(F.col("reason") == name) for name in rejection_rules},
        )
        load_path = join_path(self._inbox, f"load-{len(self.loads)}")
        overwrite_writer(observed_df).parquet(load_path)
        rejected_df = (
            self.out.spark.read.schema(observed_df.schema)
            .parquet(load_path)
            .filter("reason IS NOT NULL")
        )
        write_side_table(
            self.out, f"{self._name}_left_out", len(self.loads), rejected_df
        )
        commit_record = observation.get | {
            "delivered_through": delivered_through,
            **self._settings,
        }
        write_json(self.out.spark, self._record_path(len(self.loads)), commit_record)
        self.loads.append(commit_record)
        self._run()
        if (
            self.out.spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
            == "false"
        ):
            self._run_empty_batch()

    def published(self) -> DataFrame:
        if not self.loads:
            self._run_empty_batch()
        return self.out.spark.read.schema(self._rows.schema).parquet(self._table)

    def _run(self) -> None:
        run_append_stream(self._rows, self.out, self._name)

    def _run_empty_batch(self) -> None:
        """Run an empty micro-batch to apply the latest watermark.

        A load's watermark only takes effect in the next batch. Spark runs that batch itself, but not after a restart.
        """
        self._no_readings.write.mode("append").parquet(
            join_path(self._inbox, "load-empty")
        )
        self._run()

    def _record_path(self, number: int) -> str:
        return join_path(self._inbox, f"_load-{number}.json")
