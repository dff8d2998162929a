"""Test that each day is published exactly once across restarts and the state store retains only open days."""

from datetime import date

import pytest

from hazeline.streaming import watermarked
from hazeline.streaming.final_tables_sql import WATERMARKED_DAYS
from hazeline.streaming.watermarked import stream_watermarked_days
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, make_reading, report
from tests.stops import get_file_mtimes, stopped_at_record

JANUARY_READINGS = [
    make_reading("A", "2024-01-27 23:45", pm25=10),
    make_reading("A", "2024-01-27 23:45", pm25=10),
    make_reading("A", "2024-01-27 08:00", pm25=NAN),
    make_reading("A", "2024-01-28 00:00", pm25=20),
    make_reading("B", "2024-01-30 00:00", pm25=-4),
    make_reading("Reset", "1969-12-31 12:00", "2024-01-05", pm25=1),
    make_reading("A", None, "2024-01-31", pm25=99),
]
FEBRUARY_READINGS = [
    make_reading("A", "2024-01-27 10:00", "2024-02-01", pm25=900),
    make_reading("A", "2024-01-27 11:00", "2024-02-01", pm25=900),
    make_reading("a", "2024-01-20 11:00", "2024-02-01", pm25=900),
    make_reading("A", "2024-01-28 12:00", "2024-02-20", pm25=40),
    make_reading("B", "2024-02-01 23:59:59", pm25=5),
]
EXPECTED_PUBLISHED = [
    ("Reset", date(1969, 12, 31), 1, 1.0),
    ("A", date(2024, 1, 27), 3, 10.0),
    ("A", date(2024, 1, 28), 2, 30.0),
]
EXPECTED_REJECTED = [
    ("A", 99.0, "undated"),
    ("A", 900.0, "late"),
    ("A", 900.0, "late"),
    ("a", 900.0, "late"),
]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


def read_rejected_rows(spark, out_dir):
    return spark.read.parquet(f"{out_dir}/closed_days_left_out.parquet").select(
        "city", "pm25", "reason"
    )


def test_closed_days_are_emitted_once_and_evicted_from_state(
    spark, data, out_dir, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    first_run_df = stream_watermarked_days(
        spark, data.add("station_readings", JANUARY_READINGS).path, out_dir
    )
    assert_same_rows(
        first_run_df.select(first_run_df.columns[:4]), EXPECTED_PUBLISHED[:2]
    )
    first_run_mtimes = get_file_mtimes(f"{out_dir}/closed_days.parquet")

    second_run_df = stream_watermarked_days(
        spark, data.add("station_readings", FEBRUARY_READINGS).path, out_dir
    )
    assert_same_rows(
        second_run_df.select(second_run_df.columns[:4]), EXPECTED_PUBLISHED
    )
    assert (
        first_run_mtimes.items()
        <= get_file_mtimes(f"{out_dir}/closed_days.parquet").items()
    )
    expected_report = {
        "loads": 2,
        "readings": 12,
        "undated": 1,
        "late": 3,
        "first_open_day": "2024-01-30",
    }
    assert report(out_dir, "closed_days") == expected_report
    state_df = spark.read.load(f"{out_dir}/_streams/closed_days", format="statestore")
    assert_same_rows(state_df.select("key.city"), [("B",), ("B",)])
    with pytest.raises(FileExistsError, match="another wait"):
        stream_watermarked_days(spark, data.path, out_dir, wait_days=5)


@pytest.mark.parametrize(
    "completed",
    [False, True],
    ids=["before the load's record", "before the load's batch"],
)
def test_recovers_from_failure_while_staging_load(spark, data, out_dir, completed):
    data.add("station_readings", FEBRUARY_READINGS + JANUARY_READINGS)
    with stopped_at_record(watermarked, 2, completed):
        stream_watermarked_days(spark, data.path, out_dir)
    assert_matches_sql(
        stream_watermarked_days(spark, data.path, out_dir), WATERMARKED_DAYS, data.path
    )
    assert report(out_dir, "closed_days")["readings"] == 12
    assert_same_rows(read_rejected_rows(spark, out_dir), EXPECTED_REJECTED)


def test_future_timestamps_do_not_advance_watermark(spark, data, out_dir):
    data.add(
        "station_readings",
        [
            *JANUARY_READINGS,
            make_reading("Fast", "2031-01-01 00:00", "2024-01-29", pm25=7),
            *FEBRUARY_READINGS,
        ],
    )
    daily_df = stream_watermarked_days(spark, data.path, out_dir, max_lead_days=1)
    assert_same_rows(daily_df.select(daily_df.columns[:4]), EXPECTED_PUBLISHED)
    assert_same_rows(
        read_rejected_rows(spark, out_dir), [*EXPECTED_REJECTED, ("Fast", 7.0, "ahead")]
    )
    expected_report = {
        "loads": 2,
        "readings": 13,
        "undated": 1,
        "late": 3,
        "ahead": 1,
        "first_open_day": "2024-01-30",
    }
    assert report(out_dir, "closed_days") == expected_report


def test_recovers_from_failure_between_load_and_finalizing_batch(
    spark, data, out_dir, configure, monkeypatch
):
    def raise_interrupted(feeder):
        raise InterruptedError

    data.add("station_readings", JANUARY_READINGS + FEBRUARY_READINGS)
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(watermarked._LoadFeeder, "_run_empty_batch", raise_interrupted)
        stream_watermarked_days(spark, data.path, out_dir)
    configure("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    assert_matches_sql(
        stream_watermarked_days(spark, data.path, out_dir), WATERMARKED_DAYS, data.path
    )


def test_empty_input_produces_empty_output(spark, data):
    data.add("station_readings", [])
    assert_matches_sql(
        stream_watermarked_days(spark, data.path), WATERMARKED_DAYS, data.path
    )
