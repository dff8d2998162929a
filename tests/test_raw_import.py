import os
import re
import tracemalloc
import zlib
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.plans import daily, hotspots, raw_import
from hazeline.sources import geotiff
from hazeline.sources.binary import load_delivered_files
from hazeline.sources.file_names import WEATHER_FILE_NAME
from hazeline.sources.tables import Tables
from tests import encoders
from tests.compare import assert_same_rows
from tests.folders import DataFolder, report, station_file_path

TIFF_VARIANTS = [
    {},
    {"dtype": ">f4", "compression": 8},
    {"dtype": "<f4", "compression": 5, "tile": 16, "matrix": True},
    {"dtype": "<f8", "compression": 5, "bands": 2},
    {"dtype": "<f4", "compression": 8, "predictor": 3, "tile": 32, "big": True},
    {"dtype": ">f8", "compression": 8, "predictor": 3, "bands": 3, "big": True},
    {"dtype": ">i2", "compression": 5, "predictor": 2, "bands": 2},
    {"dtype": "<i4", "predictor": 2, "tile": 16},
]


def unpack_lzw(data: bytes) -> bytes:
    return b"".join(geotiff.unpack_lzw(pa.BufferReader(data)))


def test_lzw_decodes_tiff_spec_example():
    codes = [256, 7, 258, 8, 8, 258, 6, 6, 257]
    encoded = np.packbits(
        [int(bit) for code in codes for bit in f"{code:09b}"]
    ).tobytes()
    assert list(unpack_lzw(encoded)) == [7, 7, 7, 8, 8, 7, 7, 6, 6]


def test_lzw_round_trips_with_wider_codes_and_full_code_table():
    data = np.random.default_rng(8).integers(0, 20, 40_000, dtype="u1").tobytes()
    for content in (data, bytes(90_000), b"ab" * 9_000 + data):
        assert unpack_lzw(encoders.lzw(content)) == content


def test_sparse_tiles_yield_null_pixels_and_large_blocks_are_split(
    spark, data, monkeypatch
):
    monkeypatch.setattr(geotiff, "MAX_BLOCK_BYTES", 3 * 16 * 8)
    band = np.arange(16.0 * 20).reshape(16, 20)
    byte_counts = np.array([2048, 2048], "<u4").tobytes()
    content = encoders.encode_geotiff(band, tile=16)
    assert content.count(byte_counts) == 1
    data.add_file(
        "CO_2024_Month_1.tif",
        content.replace(byte_counts, np.array([2048, 0], "<u4").tobytes()),
    )
    expected = [
        (row, col, value if col < 16 else None)
        for (row, col), value in np.ndenumerate(band)
    ]
    assert_same_rows(
        raw_import.geotiff_ingest(spark, data.path).drop("pollutant", "month_no"),
        expected,
    )


def test_large_compressed_strip_is_distributed_across_partitions(
    spark, data, monkeypatch
):
    monkeypatch.setattr(geotiff, "MAX_BLOCK_BYTES", 2 * 30 * 8)
    monkeypatch.setattr(geotiff, "SAMPLES_PER_TASK", 150)
    band = np.arange(40.0 * 30).reshape(40, 30)
    data.add(
        "geotiff_files",
        [("CO_2024_Month_1.tif", encoders.encode_geotiff(band, compression=8))],
    )
    headers_df = geotiff.read_headers(
        load_delivered_files(Tables(spark, data.path), "geotiff_files")
    )
    strips_df = geotiff.read_strips(
        geotiff.align_to_common_grids(headers_df.withColumn("pollutant", F.lit("CO")))
    )
    rows = sorted(
        strips_df.select(
            "pixel_row", "samples", F.spark_partition_id().alias("task")
        ).collect()
    )
    assert [row.samples for row in rows] == band.tolist()
    assert np.bincount([row.task for row in rows]).max() <= len(band) / 2


def test_strip_decompression_bounds_memory_and_rejects_truncated_data(monkeypatch):
    monkeypatch.setattr(geotiff, "MAX_BLOCK_BYTES", 1 << 20)
    compressed = zlib.compress(bytes(200 << 20), 1)
    strip = {
        "file_path": "a.tif",
        "row": 0,
        "n_rows": 800,
        "row_bytes": 1 << 18,
        "compression": 8,
        "data": compressed,
    }
    tracemalloc.start()
    try:
        sizes = [
            len(chunk["data"])
            for chunk in geotiff._split_compressed_block(
                strip | {"length": len(compressed)}
            )
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [1 << 20] * 200 and peak_bytes < 40 << 20
    with pytest.raises(ValueError, match="ends before its last row"):
        list(geotiff._split_compressed_block(strip | {"length": 1_000}))


@pytest.mark.parametrize("max_block_bytes", [600, geotiff.MAX_BLOCK_BYTES])
def test_reads_first_band_of_every_tiff_variant(
    spark, data, out_dir, monkeypatch, max_block_bytes
):
    monkeypatch.setattr(geotiff, "MAX_BLOCK_BYTES", max_block_bytes)
    band = np.random.default_rng(9).integers(-3_000, 3_000, (45, 21))
    band[3, 4] = -9_999
    for month, variant in enumerate(TIFF_VARIANTS, start=1):
        content = encoders.encode_geotiff(
            band, (68, 36), (0.08, 0.05), nodata=-9_999, **variant
        )
        data.add_file(f"order {month} é/CO_2024_Month_{month}.tif", content)
    data.add_file("CO_2024_Annual.tif", "a stray file that is never opened")

    pixels_df = raw_import.geotiff_ingest(spark, data.path, out_dir)
    expected = [
        ("CO", month, row, col, None if value == -9_999 else float(value))
        for month in range(1, len(TIFF_VARIANTS) + 1)
        for (row, col), value in np.ndenumerate(band)
    ]
    assert_same_rows(pixels_df, expected)
    assert_same_rows(
        Tables(spark, out_dir).read("raster_grids"),
        [("CO", 68.0, 0.08, 36.0, 0.05, 45, 21, "EPSG:4326")],
    )


def test_overlapping_rasters_merge_on_common_grid_using_latest_file(spark, data):
    data.add_file(
        "new/CO_2024_Month_1.tif",
        encoders.encode_geotiff(np.array([[np.nan, 4]]), corner=(71, 29)),
    )
    data.add_file(
        "old/CO_2024_Month_1.tif", encoders.encode_geotiff(np.array([[1, 1], [2, 2]]))
    )
    os.utime(data.folder / "raw/old/CO_2024_Month_1.tif", (0, 0))
    pixels_df = raw_import.geotiff_ingest(spark, data.path).drop(
        "pollutant", "month_no"
    )
    assert_same_rows(
        pixels_df, [(0, 0, 1.0), (0, 1, 1.0), (1, 0, 2.0), (1, 1, None), (1, 2, 4.0)]
    )


def test_raster_ingest_tolerates_rounded_origins_and_rejects_invalid_files(
    spark, data, out_dir
):
    def make_tiff(
        value: float, col: float, row: int = 0, pixel_width: float = 1 / 30
    ) -> bytes:
        origin = round(70 + col / 30, 6), round(30 - row / 30, 6)
        return encoders.encode_geotiff(
            np.array([[value]]), origin, (pixel_width, 1 / 30)
        )

    valid = {
        "b": make_tiff(1.0, 0),
        "c": make_tiff(2.0, 1),
        "d": make_tiff(3.0, 5, row=2),
        "e": make_tiff(np.nan, 1),
    }
    invalid = {
        "a": make_tiff(9.0, -2.5),
        "coarse": make_tiff(9.0, -3, pixel_width=0.1),
        "cut": make_tiff(9.0, 2)[:40],
    }
    files = [
        (f"{folder}/CO_2024_Month_1.tif", content)
        for folder, content in (valid | invalid).items()
    ]
    data.add("geotiff_files", [*files, ("CO_2024_Month_13.tif", valid["b"])])

    grid = (70.0, 1 / 30, 30.0, 1 / 30, 3, 6, "EPSG:4326")
    pixels = {"b": (0, 0, 1.0), "c": (0, 1, 2.0), "d": (2, 5, 3.0), "e": (0, 1, None)}
    expected = [
        (f"{folder}/CO_2024_Month_1.tif", "CO", 1, *pixel, *grid)
        for folder, pixel in pixels.items()
    ]
    assert_same_rows(
        raw_import.binary_raster_ingest(spark, data.path, out_dir), expected
    )
    assert_same_rows(
        Tables(spark, out_dir).pixels, [("CO", 1, *pixels[folder]) for folder in "bde"]
    )
    rejected_rows = spark.read.parquet(
        f"{out_dir}/raster_files_rejected.parquet"
    ).collect()
    misaligned_by_folder = {
        path.partition("/")[0]: "not on the grid" in reason
        for path, reason in rejected_rows
    }
    assert misaligned_by_folder == {"a": True, "coarse": True, "cut": False}
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/raster_files_skipped.parquet"),
        [("CO_2024_Month_13.tif",)],
    )


def make_weather_file(start_date: str, **format_options) -> bytes:
    """Build a NetCDF file with two time steps and three grid cells. Temperature is packed and has one missing value."""
    packed_t2m = np.array([0, 2, -32_767, 4, 6, 8], "i2").reshape(2, 3, 1)
    variables = {
        "time": (
            np.array([0, 6], "i4"),
            {"units": f"hours since {start_date} 00:00:00.0"},
        ),
        "latitude": (np.array([28.75, 28.5, 28.25], "f4"), {}),
        "longitude": (np.array([77.25]), {}),
        "t2m": (
            packed_t2m,
            {"scale_factor": 0.5, "add_offset": 280.0, "_FillValue": np.int16(-32_767)},
        ),
        "blh": (
            np.array([np.nan, 1, 2, 3, 4, 5], "f4").reshape(2, 3, 1),
            {"units": "m"},
        ),
    }
    return encoders.encode_netcdf(variables, **format_options)


def test_reads_every_netcdf_variant_into_long_format(spark, data):
    expected = []
    for day, (version, unlimited) in enumerate(
        [(1, False), (1, True), (2, True), (5, False), (5, True)], start=1
    ):
        content = make_weather_file(
            f"2024-01-0{day}", version=version, unlimited=unlimited
        )
        data.add_file(f"request {day}/{WEATHER_FILE_NAME}", content)
        cells = [
            (datetime(2024, 1, day) + timedelta(hours=h), lat)
            for h in (0, 6)
            for lat in (28.75, 28.5, 28.25)
        ]
        values = zip(
            [280.0, 281.0, None, 282.0, 283.0, 284.0],
            [None, 1.0, 2.0, 3.0, 4.0, 5.0],
            strict=True,
        )
        expected += [
            (*cell, 77.25, *value, None)
            for cell, value in zip(cells, values, strict=True)
        ]
    grid_df = raw_import.netcdf_ingest(spark, data.path)
    assert_same_rows(
        grid_df.select("valid_time", "lat", "lon", "t2m", "blh", "u10"), expected
    )


def test_weather_ingest_keeps_rows_without_weather_variables_and_rejects_truncated_files(
    spark, data, out_dir
):
    axes = {
        "valid_time": (np.array([86_400], "i4"), {"units": "seconds since 1970-01-01"}),
        "latitude": (np.array([28.5, 28.25]), {}),
        "longitude": (np.array([77.0]), {}),
    }
    contents = {
        "bare": encoders.encode_netcdf(axes),
        "rain": encoders.encode_netcdf(axes | {"tp": (np.ones((1, 2, 1), "f4"), {})}),
        "cut": make_weather_file("2024-01-01")[:-8],
    }
    data.add(
        "netcdf_files",
        [
            (f"{folder}/{WEATHER_FILE_NAME}", content)
            for folder, content in contents.items()
        ],
    )
    expected = [
        (f"{folder}/{WEATHER_FILE_NAME}", datetime(1970, 1, 2), lat, 77.0, *[None] * 6)
        for folder in ("bare", "rain")
        for lat in (28.5, 28.25)
    ]
    assert_same_rows(
        raw_import.binary_weather_ingest(spark, data.path, out_dir), expected
    )
    assert (
        "cut off"
        in spark.read.parquet(f"{out_dir}/weather_files_rejected.parquet")
        .first()
        .problem
    )


@pytest.mark.parametrize(
    ("job", "table", "name", "signatures"),
    [
        (
            raw_import.binary_raster_ingest,
            "geotiff_files",
            r"(HCHO|NO2|SO2|CO)_2024_Month_([1-9]|1[0-2])\.tif",
            (b"II*\0", b"MM\0*"),
        ),
        (
            raw_import.binary_weather_ingest,
            "netcdf_files",
            WEATHER_FILE_NAME,
            (b"CDF\1", b"CDF\2"),
        ),
    ],
    ids=["rasters", "weather"],
)
def test_ingests_all_sample_files_with_valid_name_and_signature(
    spark, sample_dir, job, table, name, signatures
):
    files = Tables(spark, sample_dir).read(table).collect()
    expected = [
        (path,)
        for path, content in files
        if re.fullmatch(f"(.*/)?{name}", path) and content[:4] in signatures
    ]
    assert_same_rows(job(spark, sample_dir).select("file_path").distinct(), expected)


def test_netcdf4_is_rejected_with_conversion_hint(spark, data, out_dir):
    # Stub file containing only the HDF5 signature.
    data.add_file(WEATHER_FILE_NAME, b"\x89HDF\r\n\x1a\n")
    assert raw_import.netcdf_ingest(spark, data.path, out_dir).count() == 0
    assert (
        "nccopy"
        in spark.read.parquet(f"{out_dir}/weather_files_rejected.parquet")
        .first()
        .problem
    )


def test_downstream_jobs_run_on_imported_raw_folder(spark, data, out_dir):
    data.add_file(
        station_file_path("Delhi"),
        "Timestamp,PM2.5 (µg/m³)\n2024-01-01 00:00:00,80\n2024-01-01 00:15:00,100\n",
    )
    data.add_file(
        "fires/viirs-jpss1_2024_India.csv",
        "latitude,longitude,acq_date,frp\n30,75,2024-01-01,3\n",
    )
    data.add_file(f"weather/{WEATHER_FILE_NAME}", make_weather_file("2024-01-01"))
    data.add_file(
        "HCHO/HCHO_2024_Month_1.tif",
        encoders.encode_geotiff(np.array([[0.25]]), (77.2, 28.7), (0.1, 0.1)),
    )
    data.add_file("HCHO/HCHO_2024_Month_2.tif", "").add_file("100% done/notes.txt", "")

    imported_df = raw_import.import_raw_folder(spark, data.path, out_dir)
    row_counts = dict(imported_df.groupBy("source_table").count().collect())
    assert row_counts == {
        "readings": 2,
        "fires": 1,
        "weather": 6,
        "pixels": 1,
        "grids": 1,
    }
    assert Tables(spark, out_dir).readings.first().delivered_on == date(2024, 1, 1)
    assert len(report(out_dir, "absent_rasters")) == 47
    assert (
        "not a TIFF"
        in spark.read.parquet(f"{out_dir}/raster_files_rejected.parquet")
        .first()
        .problem
    )
    skipped_df = spark.read.parquet(f"{out_dir}/skipped_files.parquet")
    assert_same_rows(skipped_df, [(f"file:{data.path}/raw/100% done/notes.txt",)])

    file_tables = DataFolder(data.folder / "packed")
    for table, extension in (
        ("landing_files", "csv"),
        ("geotiff_files", "tif"),
        ("netcdf_files", "nc"),
    ):
        file_tables.add(
            table,
            [
                (str(file), file.read_bytes())
                for file in data.folder.rglob(f"*.{extension}")
            ],
        )
    expected = imported_df.collect()
    assert_same_rows(
        raw_import.import_raw_folder(spark, file_tables.path, out_dir, "2025-01-05"),
        expected,
    )
    assert Tables(spark, out_dir).readings.first().delivered_on == date(2025, 1, 5)
    merged_df = daily.daily_merged_table(spark, out_dir).select(
        "city", "obs_date", "pm25", "t2m", "fire_count"
    )
    assert_same_rows(merged_df, [("Delhi", date(2024, 1, 1), 90.0, 282.0, 1)])
    assert_same_rows(hotspots.top_hcho_cities(spark, out_dir), [(1, "Delhi", 0.25)])
