"""Read and write CSV exports that use the monitoring network's display headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hazeline.schema import MEASURE_HEADERS, SATELLITE_COLUMNS, TIMESTAMP_HEADER
from hazeline.sinks.outputs import Outputs, overwrite_writer

# Column names as they appear in exported files.
DISPLAY_HEADERS = {
    "city": "City",
    "ts": TIMESTAMP_HEADER,
    "obs_date": "Date",
    "month_no": "Month",
    **MEASURE_HEADERS,
    **{column: pollutant for pollutant, column in SATELLITE_COLUMNS.items()},
    "hcho": "HCHO",
    "pred_pm25": "Pred_PM25",
    "pred_error": "Error",
    "aqi": "AQI",
    "aqi_category": "AQI_Category",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Use standard quoting and no whitespace trimming so that names round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _get_display_header(column: str) -> str:
    return DISPLAY_HEADERS.get(column, column)


def write_csv(outputs: Outputs, name: str, df: DataFrame) -> str:
    """Write ``df`` to the directory ``<name>.csv``, overwriting any previous export, and return its path.

    Nulls become empty fields, numbers keep full precision, and arrays are serialized as JSON.
    """
    path = outputs.claim(f"{name}.csv")
    serialized = df.withColumns(
        {
            column: F.to_json(column)
            for column, dtype in df.dtypes
            if dtype.startswith("array")
        }
    )
    overwrite_writer(serialized.toDF(*map(_get_display_header, df.columns))).options(
        **_CSV_OPTIONS
    ).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export using the column names in ``schema``, failing on mismatched headers or malformed rows."""
    display_schema = StructType(
        [
            StructField(_get_display_header(field.name), field.dataType)
            for field in schema
        ]
    )
    reader = spark.read.schema(display_schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST").toDF(
        *schema.names
    )
