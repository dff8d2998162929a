"""End-to-end test of the raw folder job, from synthetic input files to all outputs."""

from pathlib import Path

import numpy as np

from hazeline.models.net_training import NetConfig
from hazeline.plans.raw_job import raw_folder_job
from hazeline.plans.scoring import AQI_COLUMNS
from hazeline.schema import CITY_MONTH_KEYS, MONTHLY_MEASURES
from tests import encoders
from tests.compare import assert_same_rows
from tests.folders import DataFolder, read_map_features, report, station_file_path


def test_samples_each_raster_using_its_own_origin_and_writes_all_outputs(
    spark, data, out_dir, tmp_path
):
    longitudes = {
        "West": 70.5,
        "Overlap": 71.5,
        "Rounded": 72.01,
        "East": 72.5,
        "Beyond": 73.01,
        "Outside": 73.5,
    }
    city_data = DataFolder(tmp_path / "places").add(
        "cities", [(city, 29.5, lon) for city, lon in longitudes.items()]
    )
    for index, city in enumerate([*longitudes, "Unlisted"]):
        lines = [f"2024-0{month}-01 00:00:00,{10 * index},{index}" for month in (1, 2)]
        data.add_file(
            station_file_path(city),
            "\n".join(["Timestamp,PM2.5 (µg/m³),CO (mg/m³)", *lines, "never,1,1"]),
        )
    for pollutant in ("NO2", "SO2", "CO"):
        for month in (1, 2):
            data.add_file(
                f"{pollutant}_2024_Month_{month}.tif",
                encoders.encode_geotiff(np.array([[-1.0]]), pixel=(9, 9)),
            )
    data.add_file(
        "b/HCHO_2024_Month_1.tif",
        encoders.encode_geotiff(np.array([[3.0, 4.0]]), corner=(71.02, 30)),
    )
    data.add_file(
        "a/HCHO_2024_Month_1.tif", encoders.encode_geotiff(np.array([[1.0, 2.0]]))
    )
    data.add_file("a/HCHO_2024_Month_2.tif", "<html>Not found</html>")
    data.add_file(
        "viirs-jpss1_2024_India.csv",
        "latitude,longitude,acq_date,frp\n30,75,2024-01-01,3\n",
    )

    scored_df = raw_folder_job(
        spark, data.path, out_dir, city_data.path, NetConfig((4,), passes=2)
    )
    assert scored_df.columns == [
        *CITY_MONTH_KEYS,
        *MONTHLY_MEASURES,
        "is_train",
        *AQI_COLUMNS,
    ]
    hcho_by_city = {
        "West": 1.0,
        "Overlap": 3.0,
        "Rounded": 3.0,
        "East": 4.0,
        "Beyond": 4.0,
    }
    expected = [
        (city, 1, 10.0 * index, hcho, -1.0)
        for index, (city, hcho) in enumerate(hcho_by_city.items())
    ]
    assert_same_rows(
        scored_df.filter("aqi IS NOT NULL").select(
            *CITY_MONTH_KEYS, "pm25", "sat_hcho", "sat_co"
        ),
        expected,
    )

    output_tables = {path.stem for path in Path(out_dir).glob("*.parquet")}
    assert output_tables >= {
        "daily_merged",
        "city_codes",
        "satellite_database",
        "hcho_pixel_maps",
        "fire_source_regions",
    }
    assert (
        len(read_map_features(out_dir, "aqi_markers")) == 5
        and Path(out_dir, "models/pm25_net").is_dir()
    )
    assert len(report(f"{out_dir}/tables", "absent_rasters")) == 48 - 7
    assert (
        spark.read.parquet(
            f"{out_dir}/tables/station_readings_rejected.parquet"
        ).count()
        == 7
    )
