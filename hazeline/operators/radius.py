"""Find events within a radius of each place using an equi-join on grid cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import EARTH_RADIUS_KM, distance_km
from hazeline.operators.joins import lookup_join
from hazeline.storage import materialize

# A cell width of one third of the radius gives about two distance checks per match.
_CELLS_PER_RADIUS = 3
_CELL_KEYS = ["cell_y", "cell_x"]


def join_within_radius(
    events: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per event-place pair at most ``radius_km`` apart, with columns from both sides.

    Both inputs have ``latitude`` and ``longitude``; the result keeps the event's. Each event is assigned to one
    cell, and each place is replicated to every cell its radius may overlap, including across the antimeridian
    and the poles. Skewed cells are split across tasks.
    """
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9)
    num_lon_cells = math.ceil(360 * _CELLS_PER_RADIUS / radius_deg)
    cell_deg = 360 / num_lon_cells

    lat, lon = F.col("place_lat"), F.col("place_lon")
    lon_delta = F.degrees(
        F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(lat)))
    )
    lon_delta = F.when(F.abs(lat) + radius_deg < 90, lon_delta).otherwise(180.0)
    west_cell = F.floor((lon - lon_delta) / cell_deg)
    east_cell = F.least(
        F.floor((lon + lon_delta) / cell_deg), west_cell + num_lon_cells - 1
    )
    place_cells = (
        places.withColumnsRenamed({"latitude": "place_lat", "longitude": "place_lon"})
        .withColumn(
            "cell_y",
            F.explode(
                F.sequence(
                    F.floor((lat - radius_deg) / cell_deg),
                    F.floor((lat + radius_deg) / cell_deg),
                )
            ),
        )
        .withColumn("cell_x", F.explode(F.sequence(west_cell, east_cell)))
        .withColumn("cell_x", F.pmod("cell_x", F.lit(num_lon_cells)))
    )
    event_cells = events.dropna(subset=["latitude", "longitude"]).withColumns(
        {
            "cell_y": F.floor(F.col("latitude") / cell_deg),
            "cell_x": F.pmod(
                F.floor(F.col("longitude") / cell_deg), F.lit(num_lon_cells)
            ),
        }
    )
    in_radius = (
        distance_km(lat, lon, F.col("latitude"), F.col("longitude")) <= radius_km
    )
    return (
        lookup_join(event_cells, materialize(place_cells), _CELL_KEYS)
        .filter(in_radius)
        .drop(*_CELL_KEYS, "place_lat", "place_lon")
    )
