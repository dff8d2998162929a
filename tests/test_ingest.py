from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeline.plans import ingest, ingest_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import NAN, DataFolder, report, station_file_path, unit_grid

# Synthetic landing files, intentionally malformed.
FILES = {
    station_file_path("St. Öl+Port, 50% [East]"): (
        '\N{BYTE ORDER MARK}"NO2 (µg/m³)", Timestamp ,Remark,PM2.5 (µg/m³)\r\n'
        '" 7.5 ","2024-01-01 00:00:00","inlet, cleaned",NA\r\n'
        "\r\n"
        "8,2024-01-01 00:15:00\r\n"
        "8,2024-01-01 00:15:00\r\n"
        "NO2 (µg/m³),Timestamp,Remark,PM2.5 (µg/m³)\r\n"
        "9,2024-02-30 00:00:00,,1\r\n"
        "9,2024-01-01 00:30:00,,1,extra"
    ),
    station_file_path(
        "B", "stations/deep/er"
    ): "Timestamp,PM2.5 (µg/m³),NO2 (µg/m³)\n  \n2024-01-02 10:00:00,-1,2\n",
    station_file_path(
        "B"
    ): "From Date,PM2.5 (µg/m³)\n2024-01-02 10:00:00,3\nFrom Date,PM2.5 (µg/m³)\n",
    station_file_path("Header"): "Timestamp",
    station_file_path("Empty"): "",
    station_file_path("Backup") + ".bak": "Timestamp\n2024-01-02 10:00:00\n",
    station_file_path("Lower").lower(): "Timestamp\n2024-01-02 10:00:00\n",
    "fires/viirs-jpss1_2024_North.csv": (
        "frp,acq_date,confidence,latitude\n1.5,2024-03-01,n,30\nx,2024-10-02\n2,03/01/24\n"
    ),
}


def add_landing_files(
    data: DataFolder, layout: str, files: dict[str, str]
) -> DataFolder:
    if layout == "packed":
        return data.add("landing_files", files.items())
    for path, body in files.items():
        data.add_file(path, body)
    return data


@pytest.fixture(params=["loose", "packed"])
def landing(request, data):
    return add_landing_files(data, request.param, FILES)


def test_station_ingest_maps_fields_by_header_and_quarantines_invalid_lines(
    spark, landing, out_dir
):
    readings_df = ingest.station_csv_ingest(spark, landing.path, out_dir).select(
        "city", "ts", "pm25", "no2", "co"
    )
    city = "St. Öl+Port, 50% [East]"
    expected = [
        (city, datetime(2024, 1, 1), None, 7.5, None),
        *[(city, datetime(2024, 1, 1, 0, 15), None, 8.0, None)] * 2,
        ("B", datetime(2024, 1, 2, 10), -1.0, 2.0, None),
    ]
    assert_same_rows(readings_df, expected)
    expected_rejections = {
        "NO2 (µg/m³),Timestamp,Remark,PM2.5 (µg/m³)": "no valid Timestamp",
        "9,2024-02-30 00:00:00,,1": "no valid Timestamp",
        "9,2024-01-01 00:30:00,,1,extra": "more fields than the header",
        "2024-01-02 10:00:00,3": "the file has no Timestamp column",
        "From Date,PM2.5 (µg/m³)": "the file has no Timestamp column",
    }
    rejected_df = spark.read.parquet(f"{out_dir}/station_lines_rejected.parquet")
    assert_same_rows(
        rejected_df.drop("file_path"),
        [(*rejection, 1) for rejection in expected_rejections.items()],
    )


def test_fire_ingest_parses_typed_columns(spark, landing):
    fires_df = ingest.fire_csv_ingest(spark, landing.path).drop("file_path")
    assert_same_rows(
        fires_df,
        [
            (date(2024, 3, 1), 3, 30.0, None, 1.5),
            (date(2024, 10, 2), 10, None, None, None),
        ],
    )


def test_audit_and_discovery_cover_all_files_including_empty_ones(spark, landing):
    audit_df = ingest.station_header_audit(spark, landing.path)
    expected = [
        ("St. Öl+Port, 50% [East]", True, 20, ["Remark"], 6),
        ("B", True, 20, [], 1),
        ("B", False, 21, ["From Date"], 2),
        ("Header", True, 22, [], 0),
        ("Empty", False, 22, [], 0),
    ]
    assert_same_rows(
        audit_df.withColumn("absent_measures", F.size("absent_measures")).drop(
            "file_path"
        ),
        expected,
    )
    kind_counts_df = (
        ingest.raw_file_discovery(spark, landing.path).groupBy("kind").count()
    )
    assert_same_rows(kind_counts_df, [("station", 5), ("fire", 1), ("other", 2)])


def test_malformed_file_ingest_matches_sql(spark, data):
    data.add("landing_files", FILES.items())
    assert_matches_sql(
        ingest.station_csv_ingest(spark, data.path),
        ingest_sql.STATION_CSV_INGEST,
        data.path,
    )
    assert_matches_sql(
        ingest.station_header_audit(spark, data.path),
        ingest_sql.STATION_HEADER_AUDIT,
        data.path,
    )


def test_directory_tree_and_landing_table_give_same_results(spark, data, sample_dir):
    for file in pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist():
        data.add_file(file["file_path"], file["body"])
    for job in (
        ingest.station_csv_ingest,
        ingest.fire_csv_ingest,
        ingest.station_header_audit,
    ):
        assert_same_rows(
            job(spark, data.path).drop("file_path"),
            job(spark, sample_dir).drop("file_path"),
        )


@pytest.mark.parametrize("form", ["loose", "packed"])
def test_large_file_is_split_across_tasks(spark, data, configure, no_broadcasts, form):
    configure("spark.sql.files.maxPartitionBytes", "32768")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f"{i},2024-01-01 00:00:00" for i in range(12_000)]
    add_landing_files(
        data,
        form,
        {station_file_path("Big"): "\r\n".join(["PM2.5 (µg/m³),Timestamp", *lines])},
    )
    readings_df = ingest.station_csv_ingest(spark, data.path)
    assert_same_rows(readings_df.select("pm25"), [(float(i),) for i in range(12_000)])
    assert len(readings_df.select(F.input_file_name()).distinct().collect()) > 1


def test_raster_ingest_clips_strips_to_grid_and_reports_dropped_data(
    spark, data, out_dir
):
    delivered_at = datetime(2025, 1, 1)
    unmatched_paths = [
        "CO_2024_Month_03.tif",
        "CO_2024_Month_13.tif",
        "O3_2024_Month_3.tif",
        "CO_2024_Month_3.tif/x.tif",
    ]
    data.add("raster_grids", [unit_grid("CO", size=3)]).add(
        "raster_strips", [(path, 0, 0, [1], delivered_at) for path in unmatched_paths]
    )
    strips = [
        (0, -1, [9, -1, NAN, None, 9]),
        (1, 0, None),
        (2, 0, []),
        (3, 0, [9, 9]),
        (-1, 2**63 - 1, [9, 9]),
    ]
    data.add(
        "raster_strips",
        [("a/CO_2024_Month_3.tif", *strip, delivered_at) for strip in strips],
    )
    pixels_df = ingest.raster_ingest(spark, data.path, out_dir).select(
        "month_no", "pixel_row", "pixel_col", "density"
    )
    assert_same_rows(pixels_df, [(3, 0, 0, -1.0), (3, 0, 1, None), (3, 0, 2, None)])
    assert report(out_dir, "raster_losses") == [
        {"skipped_files": 4, "samples_outside": 6}
    ]
    assert Path(
        out_dir, "delivered_pixels.parquet", "pollutant=CO", "month_no=3"
    ).is_dir()


def test_point_ingest_quarantines_invalid_points(spark, data, out_dir):
    data.add(
        "point_exports",
        [("0", NAN, '{"coordinates":[77.2,28.6]}'), ("1", 2, '{"coordinates":[')],
    )
    assert_same_rows(
        ingest.point_export_ingest(spark, data.path, out_dir), [(28.6, 77.2, None)]
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/no2_points_rejected.parquet").select(
            "system_index"
        ),
        [("1",)],
    )


def test_point_ingest_reads_csv_export(spark, tmp_path):
    csv_file = tmp_path / "points.csv"
    csv_file.write_text(
        'system:index,NO2_density,.geo\n0,1e-5,"{""type"":""Point"",""coordinates"":[77.2,28.6]}"\n'
    )
    assert_same_rows(
        ingest.point_export_ingest(spark, str(tmp_path), csv_path=str(csv_file)),
        [(28.6, 77.2, 1e-5)],
    )
