"""Source tables, each stored as a Parquet file or folder named ``<name>.parquet`` in a common data folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from hazeline.buckets import read_parquet
from hazeline.operators.rasters import RasterGrid
from hazeline.schema import ALL_MEASURES, WEATHER_VARIABLES
from hazeline.storage import exists, is_file, join_path


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL string that declares each column as double."""
    return ", ".join(f"{column} double" for column in columns)


SCHEMAS = {
    "station_readings": (
        f"city string, station_id long, ts timestamp_ntz, delivered_on date, {double_columns_ddl(ALL_MEASURES)}"
    ),
    "cities": "city string, latitude double, longitude double",
    "weather_grid": f"valid_time timestamp_ntz, lat double, lon double, {double_columns_ddl(WEATHER_VARIABLES)}",
    "raster_grids": (
        "pollutant string, x0 double, dx double, y0 double, dy double, n_rows long, n_cols long, crs string"
    ),
    "raster_pixels": "pollutant string, month_no int, pixel_row long, pixel_col long, density double",
    "raster_strips": (
        "file_path string, pixel_row long, first_col long, samples array<double>, delivered_at timestamp_ntz"
    ),
    "fire_detections": "acq_date date, latitude double, longitude double, frp double",
    "landing_files": "file_path string, body string",
    "geotiff_files": "file_path string, content binary",
    "netcdf_files": "file_path string, content binary",
    "point_exports": "system_index string, no2_density double, geo string",
    "scenarios": "scenario_id long, settings array<struct<feature: string, amount: double>>",
    "net_inputs": "feature string, input_no long, center double, spread double",
    "net_units": "layer_no long, unit_no long, bias double, weights array<double>",
    "city_codes": "city string, city_id int",
    "training_days": "city string, obs_date date",
}

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark treats NaN as a number greater than any other."""
    return df.selectExpr(
        *[
            (
                f"nanvl(`{f.name}`, null) AS `{f.name}`"
                if isinstance(f.dataType, DoubleType)
                else f"`{f.name}`"
            )
            for f in df.schema
        ]
    )


@dataclass(frozen=True)
class Tables:
    """Reads tables from a data folder, applying their declared schemas and replacing NaN with null."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        df = read_parquet(self.spark, self.path(name), SCHEMAS[name])
        return nan_to_null(df.selectExpr(*StructType.fromDDL(SCHEMAS[name]).names))

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only metadata."""
        files = self.spark.read.load(
            self.path(name), format="binaryFile", recursiveFileLookup=True
        )
        return f"{self.path(name)}@{files.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        path = self.path(name)
        if is_file(self.spark, path):
            # A streaming file source requires a folder or a glob, so use a glob for a single-file table.
            path = join_path(self.folder, f"{{{name}.parquet}}")
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        return nan_to_null(reader.parquet(path))

    @property
    def readings(self) -> DataFrame:
        return self.read("station_readings")

    @property
    def cities(self) -> DataFrame:
        return self.read("cities")

    @property
    def weather(self) -> DataFrame:
        return self.read("weather_grid")

    @property
    def fires(self) -> DataFrame:
        return self.read("fire_detections")

    @property
    def pixels(self) -> DataFrame:
        return self.read("raster_pixels")

    def pixels_of(self, pollutant: str) -> DataFrame:
        return self.pixels.filter(F.col("pollutant") == pollutant).drop("pollutant")

    def grids(self, pollutants: Iterable[str]) -> list[RasterGrid]:
        """Return the raster grid definitions, collecting one row per pollutant."""
        requested = list(pollutants)
        grids_df = self.read("raster_grids").filter(F.col("pollutant").isin(requested))
        found = {
            row.pollutant: RasterGrid(*row)
            for row in grids_df.select(*[f.name for f in fields(RasterGrid)]).collect()
        }
        if missing := [pollutant for pollutant in requested if pollutant not in found]:
            raise ValueError(f"raster_grids has no row for {', '.join(missing)}")
        return [found[pollutant] for pollutant in requested]

    def grid(self, pollutant: str) -> RasterGrid:
        return self.grids([pollutant])[0]
