"""Tests that the bucketed pixel store returns the same rows as the unbucketed table, without a shuffle."""

from pathlib import Path

import pandas as pd
import pytest

from hazeline import buckets
from hazeline.plans import hotspots, hotspots_sql, satellite, satellite_sql
from hazeline.plans.pixel_store import (
    analyse_pixel_store,
    pixel_store_job,
    write_pixel_store,
)
from hazeline.plans.pixel_store_sql import PIXEL_STATISTICS
from hazeline.schema import SATELLITE_COLUMNS
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, unit_grid
from tests.stops import get_file_mtimes, stopped_at_record


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory) -> str:
    return write_pixel_store(
        Tables(spark, sample_dir).pixels,
        Outputs(spark, tmp_path_factory.mktemp("store") / "it's é"),
    )


def assert_no_shuffle(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_bucket_files_are_sorted_and_each_pixel_is_in_one_file(store):
    bucket_pdfs = [
        pd.read_parquet(path)
        for path in Path(store, "raster_pixels.parquet").glob("part-*")
    ]
    pixel_key = ["pollutant", "pixel_row", "pixel_col"]
    assert all(
        pdf.set_index([*pixel_key, "month_no"]).index.is_monotonic_increasing
        for pdf in bucket_pdfs
    )
    assert (
        not pd.concat(pdf[pixel_key].drop_duplicates() for pdf in bucket_pdfs)
        .duplicated()
        .any()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (satellite.pollutant_composites, satellite_sql.POLLUTANT_COMPOSITES),
        (hotspots.hcho_zscores, hotspots_sql.HCHO_ZSCORES),
        (hotspots.hotspot_frequency, hotspots_sql.HOTSPOT_FREQUENCY),
    ],
    ids=["composites", "z-scores", "frequency"],
)
def test_pixel_jobs_on_store_match_sql_without_shuffle(
    spark, store, sample_dir, capsys, job, sql
):
    assert_no_shuffle(job(spark, store), capsys)
    assert_matches_sql(job(spark, store), sql, sample_dir)


def test_analysis_runs_without_catalog_or_source_pixel_table(
    spark, store, sample_dir, tmp_path, out_dir, capsys
):
    for name in ("cities.parquet", "raster_grids.parquet"):
        (tmp_path / name).symlink_to(Path(sample_dir, name))
    mtimes_before = get_file_mtimes(store)
    statistics_df = pixel_store_job(spark, str(tmp_path), out_dir, store)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("hazeline")
    ]
    assert_no_shuffle(statistics_df, capsys)
    assert_matches_sql(statistics_df, PIXEL_STATISTICS, sample_dir)
    samples_df = spark.read.parquet(f"{out_dir}/satellite_database.parquet")
    assert_matches_sql(samples_df, satellite_sql.SATELLITE_DATABASE, sample_dir)
    assert get_file_mtimes(store) == mtimes_before


def test_store_is_fully_overwritten_and_incomplete_store_is_rejected(
    spark, data, out_dir
):
    data.add("cities", []).add(
        "raster_grids", [unit_grid(pollutant) for pollutant in SATELLITE_COLUMNS]
    )
    assert (
        pixel_store_job(spark, data.add("raster_pixels", []).path, out_dir).collect()
        == []
    )
    data.add(
        "raster_pixels",
        [
            ("CO", month, 0, 0, value)
            for month, value in ((1, 0), (2, -1), (3, 4), (4, NAN))
        ],
    )
    with stopped_at_record(buckets, 1):
        pixel_store_job(spark, data.path, out_dir)
    with pytest.raises(FileNotFoundError, match="no complete pixel store"):
        analyse_pixel_store(spark, f"{out_dir}/pixel_store", data.path)

    monthly_values = [(1, 0.0, -1.0), (2, -1.0, None), (3, 4.0, 1.0), (4, None, None)]
    expected = [
        ("CO", 0, 0, month, value, 2, 2.0, 0.0, 4.0, zscore, False, 0)
        for month, value, zscore in monthly_values
    ]
    assert_same_rows(pixel_store_job(spark, data.path, out_dir), expected)
