"""Helpers for building small test data folders and reading job outputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.sources.tables import SCHEMAS

NAN = float("nan")


class DataFolder:
    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, table: str, rows: Iterable[Mapping | Sequence]) -> DataFolder:
        """Append a Parquet part file to a table. Each row is a tuple, or a dict whose missing columns are null."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(schema.names, row, strict=True))
            )
            for row in rows
        ]
        path = self.folder / f"{table}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
        return self

    def add_file(self, path: str, content: str | bytes) -> DataFolder:
        """Write a raw file to the landing area."""
        file = self.folder / "raw" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode() if isinstance(content, str) else content)
        return self


def make_reading(
    city: str,
    ts: str | None,
    delivered_on: str | None = None,
    station_id: int = 1,
    **measures,
) -> dict:
    """Build a station reading. ``delivered_on`` defaults to the date of ``ts``."""
    return {
        "city": city,
        "station_id": station_id,
        "ts": ts and datetime.fromisoformat(ts),
        "delivered_on": date.fromisoformat(delivered_on or (ts or "2024-01-01")[:10]),
        **measures,
    }


def unit_grid(pollutant: str, size: int = 10) -> tuple:
    """Build a ``raster_grids`` row of one-degree pixels whose north-west corner is at 30°N 70°E."""
    return pollutant, 70.0, 1.0, 30.0, 1.0, size, size, "EPSG:4326"


def station_file_path(city: str, folder: str = "stations") -> str:
    return f"{folder}/City_wise_raw_data_15Min_2024_{city}_15Min.csv"


def report(out_dir: str, name: str):
    return json.loads(Path(out_dir, "reports", f"{name}.json").read_text())


def read_map_features(out_dir: str, name: str) -> list[dict]:
    files = Path(out_dir, "maps", name).rglob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
