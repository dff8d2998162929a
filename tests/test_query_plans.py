"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from hazeline.plans import (
    daily,
    fire_hcho,
    fires,
    hotspots,
    quality,
    satellite,
    stations,
    weather,
)
from hazeline.sources.landing import parse_fire_files, parse_station_files, read_landing
from hazeline.sources.tables import Tables

BLOOM_FILTER = "[_word, _bits]"


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_daily_aqi_prunes_columns_and_partially_aggregates_before_single_shuffle(
    plan_of,
):
    plan = plan_of(stations.daily_city_aqi)
    assert "ReadSchema: struct<city:string,ts:timestamp_ntz,pm25:double>" in plan
    assert "partial_avg" in plan and count_shuffles(plan) == 1


def test_medians_and_lag_share_one_shuffle_by_city(plan_of):
    assert count_shuffles(plan_of(stations.pm25_lag)) == 2


def test_pollutant_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(pollutant,HCHO)" in plan_of(hotspots.hcho_zscores)
    assert "EqualTo(pollutant,HCHO)" in plan_of(hotspots.top_hcho_cities)


@pytest.mark.parametrize(
    "job",
    [
        satellite.pollutant_composites,
        hotspots.hotspot_frequency,
        fires.fire_source_regions,
    ],
)
def test_full_grid_jobs_shuffle_once(plan_of, job):
    assert count_shuffles(plan_of(job)) == 1


@pytest.mark.parametrize(
    "job", [fire_hcho.pixel_fire_hcho_correlation, fire_hcho.hotspot_fire_overlap]
)
def test_pixels_are_shuffled_once_when_joined_with_fires(plan_of, no_broadcasts, job):
    assert len(re.findall(r"\) Exchange\nInput.*density", plan_of(job))) == 1


@pytest.mark.parametrize(
    "job",
    [
        weather.nearest_weather_cell,
        fires.regional_fire_counts,
        daily.daily_training_rows,
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(plan_of, no_broadcasts, job):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python", plan_of(job)
    )


@pytest.mark.parametrize(
    "job", [weather.city_daily_weather, hotspots.city_hotspot_exposure]
)
def test_cities_are_not_broadcast_unconditionally(plan_of, no_broadcasts, job):
    broadcast_columns = re.findall(r"\) BroadcastExchange\nInput.*: (.*)", plan_of(job))
    assert {re.sub(r"#\d+L?", "", columns) for columns in broadcast_columns} <= {
        BLOOM_FILTER
    }


def test_pixels_are_filtered_before_shuffle_when_cities_are_not_broadcast(
    plan_of, no_broadcasts
):
    plan_tree = plan_of(
        lambda spark, data_dir: satellite.sample_satellite_at_cities(
            Tables(spark, data_dir)
        )
    ).split("\n\n")[0]
    above_semi_join, below_semi_join = plan_tree.split("BroadcastHashJoin LeftSemi")
    assert "SortMergeJoin" in above_semi_join
    assert "Exchange" not in below_semi_join.split("Scan parquet")[0]


def test_sketches_are_merged_without_coalesce_or_single_partition(plan_of):
    assert not re.search(
        "SinglePartition|Coalesce", plan_of(quality.approx_reading_quartiles)
    )


@pytest.mark.parametrize("parse", [parse_station_files, parse_fire_files])
def test_accepted_and_rejected_outputs_do_not_rescan_landing_files(
    plan_of, spark, sample_dir, parse
):
    parsed = parse(read_landing(Tables(spark, sample_dir)))
    plans = plan_of(lambda *_: parsed.accepted) + plan_of(lambda *_: parsed.rejected)
    assert not re.search("landing_files|split", plans)
