"""Tests that each pollution episode is emitted exactly once and in full, even when it spans loads and restarts."""

from datetime import date

import pytest

from hazeline.streaming import watermarked
from hazeline.streaming.episodes import stream_pollution_episodes
from hazeline.streaming.final_tables_sql import POLLUTION_EPISODES
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, make_reading, report
from tests.stops import stopped_at_record

JANUARY_READINGS = [
    make_reading("Long", "2024-01-25 10:00", pm25=100),
    make_reading("Long", "2024-01-26 00:00", pm25=20),
    make_reading("Long", "2024-01-26 23:59:59", pm25=200),
    make_reading("Long", "2024-01-27 10:00", pm25=120),
    make_reading("Broken", "2024-01-20 10:00", pm25=120),
    make_reading("Broken", "2024-01-21 10:00", pm25=90),
    make_reading("Broken", "2024-01-22 10:00", pm25=250),
    make_reading("Broken", "2024-01-23 10:00", pm25=NAN),
    make_reading("Broken", "2024-01-24 10:00", pm25=380),
    make_reading("Broken", "2024-01-26 10:00", pm25=120),
    make_reading("Broken", None, "2024-01-26", pm25=500),
    make_reading("Clean", "2024-01-30 00:00", pm25=5),
]
FEBRUARY_READINGS = [
    make_reading("Long", "2024-01-28 10:00", "2024-02-01", pm25=250),
    make_reading("Broken", "2024-01-25 10:00", "2024-02-01", pm25=900),
    make_reading("Running", "2024-02-02 10:00", pm25=300),
    make_reading("Clean", "2024-02-05 10:00", pm25=5),
]
EPISODES_ENDED_IN_JANUARY = [
    ("Broken", date(2024, 1, 20), date(2024, 1, 20), 1, 120.0, 120.0, 300.0, "Poor"),
    (
        "Broken",
        date(2024, 1, 22),
        date(2024, 1, 22),
        1,
        250.0,
        250.0,
        400.0,
        "Very Poor",
    ),
    ("Broken", date(2024, 1, 24), date(2024, 1, 24), 1, 380.0, 380.0, 500.0, "Severe"),
    ("Broken", date(2024, 1, 26), date(2024, 1, 26), 1, 120.0, 120.0, 300.0, "Poor"),
]
EPISODE_SPANNING_LOADS = (
    "Long",
    date(2024, 1, 25),
    date(2024, 1, 28),
    4,
    145.0,
    250.0,
    400.0,
    "Very Poor",
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


def test_episode_is_emitted_and_evicted_from_state_after_it_ends(
    spark, data, out_dir, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    first_run_df = stream_pollution_episodes(
        spark, data.add("station_readings", JANUARY_READINGS).path, out_dir
    )
    assert_same_rows(first_run_df, EPISODES_ENDED_IN_JANUARY)
    second_run_df = stream_pollution_episodes(
        spark, data.add("station_readings", FEBRUARY_READINGS).path, out_dir
    )
    assert_same_rows(
        second_run_df, [*EPISODES_ENDED_IN_JANUARY, EPISODE_SPANNING_LOADS]
    )

    expected_report = {
        "loads": 2,
        "readings": 16,
        "undated": 1,
        "late": 1,
        "first_open_day": "2024-02-03",
    }
    assert report(out_dir, "pollution_episodes") == expected_report
    state_df = spark.read.load(
        f"{out_dir}/_streams/pollution_episodes", format="statestore", operatorId=0
    )
    assert_same_rows(state_df.select("key.city"), [("Running",)])
    with pytest.raises(FileExistsError, match="another limit"):
        stream_pollution_episodes(spark, data.path, out_dir, limit=60.0)


def test_recovers_from_failure_mid_episode(spark, data, out_dir):
    data.add("station_readings", FEBRUARY_READINGS + JANUARY_READINGS)
    with stopped_at_record(watermarked, 2, completed=True):
        stream_pollution_episodes(spark, data.path, out_dir)
    assert_same_rows(
        stream_pollution_episodes(spark, data.path, out_dir),
        [*EPISODES_ENDED_IN_JANUARY, EPISODE_SPANNING_LOADS],
    )


def test_empty_input_returns_no_episodes(spark, data):
    data.add("station_readings", [])
    assert_matches_sql(
        stream_pollution_episodes(spark, data.path), POLLUTION_EPISODES, data.path
    )


def test_matches_reference_sql_on_one_year_of_readings(spark, sample_dir):
    episodes_df = stream_pollution_episodes(spark, sample_dir)
    assert episodes_df.filter("days > 1").count() > 0
    assert_matches_sql(episodes_df, POLLUTION_EPISODES, sample_dir)
