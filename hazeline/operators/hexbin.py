"""Bin points into hexagonal map cells."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.frames import create_local_df

HEX_CELL_KEYS = ["lattice", "hex_i", "hex_j"]

# Pad the extent by this fraction so the westernmost and easternmost points do not fall on a cell boundary.
_EDGE_PADDING = 1e-9


def hexbin(
    points_df: DataFrame,
    grid_size: int,
    *aggregates: Column,
    layers: Mapping[str, Column] | None = None,
    extent: Sequence[float] | None = None,
) -> DataFrame:
    """Return one row per ``layer`` and non-empty hexagon, with its centre in degrees and the given aggregates.

    ``layers`` maps layer names to filter conditions; each layer gets a grid ``grid_size`` hexagons wide over
    its own extent. Hexagon centres form two rectangular lattices, the second offset by half a step, and each
    point is assigned to the nearest centre. One scan computes the extents and a second bins all layers; the number
    of cells is fixed, so very little data is shuffled.

    Pass ``extent`` as (west, east, south, north) to use the same grid for all layers and runs. This drops
    points outside the extent and skips the first scan.
    """
    layers = layers or {"all": F.lit(True)}
    valid_df = points_df.dropna(subset=["latitude", "longitude"])
    if extent:
        valid_df = valid_df.filter(
            F.col("longitude").between(*extent[:2])
            & F.col("latitude").between(*extent[2:])
        )
        extents = dict.fromkeys(layers, extent)
    else:
        extents = (
            valid_df.agg(
                *[
                    _extent_agg(condition).alias(name)
                    for name, condition in layers.items()
                ]
            )
            .first()
            .asDict()
        )
    grids_df = create_local_df(
        points_df.sparkSession,
        [
            (name, *_compute_grid_geometry(bbox, grid_size))
            for name, bbox in extents.items()
            if bbox[0] is not None
        ],
        "layer string, west double, south double, step_x double, step_y double",
    )
    matched_layers = F.array(
        *[F.when(condition, name) for name, condition in layers.items()]
    )
    joined_df = valid_df.withColumn("layer", F.explode(matched_layers)).join(
        F.broadcast(grids_df), "layer"
    )

    x = F.coalesce(
        F.try_divide(F.col("longitude") - F.col("west"), F.col("step_x")), F.lit(0.0)
    )
    y = F.coalesce(
        F.try_divide(F.col("latitude") - F.col("south"), F.col("step_y")), F.lit(0.0)
    )
    scaled_df = joined_df.withColumns({"_x": x, "_y": y})
    cells_df = (
        _with_hex_cell(scaled_df, F.col("_x"), F.col("_y"))
        .groupBy("layer", *HEX_CELL_KEYS)
        .agg(*aggregates)
    )

    offset = (F.col("lattice") - 1) / 2
    return cells_df.join(F.broadcast(grids_df), "layer").select(
        "layer",
        *HEX_CELL_KEYS,
        (F.col("west") + (F.col("hex_i") + offset) * F.col("step_x")).alias(
            "center_lon"
        ),
        (F.col("south") + (F.col("hex_j") + offset) * F.col("step_y")).alias(
            "center_lat"
        ),
        *cells_df.columns[-len(aggregates) :],
    )


def _extent_agg(condition: Column) -> Column:
    lon = F.when(condition, F.col("longitude"))
    lat = F.when(condition, F.col("latitude"))
    return F.struct(F.min(lon), F.max(lon), F.min(lat), F.max(lat))


def _compute_grid_geometry(
    bbox: Sequence[float], grid_size: int
) -> tuple[float, float, float, float]:
    """Return the south-west corner and lattice step sizes. The row count is chosen to keep hexagons nearly regular."""
    west, east, south, north = bbox
    padding = _EDGE_PADDING * (east - west)
    west, east = west - padding, east + padding
    return (
        west,
        south,
        (east - west) / grid_size,
        (north - south) / max(1, int(grid_size / math.sqrt(3))),
    )


def _with_hex_cell(df: DataFrame, x: Column, y: Column) -> DataFrame:
    def squared_distance(dx: Column, dy: Column) -> Column:
        return dx * dx + 3.0 * (dy * dy)

    first_dist_sq = squared_distance(x - F.rint(x), y - F.rint(y))
    second_dist_sq = squared_distance(x - F.floor(x) - 0.5, y - F.floor(y) - 0.5)
    is_first_lattice = F.col("lattice") == 1
    return df.withColumn(
        "lattice", F.when(first_dist_sq < second_dist_sq, 1).otherwise(2)
    ).withColumns(
        {
            "hex_i": F.when(is_first_lattice, F.rint(x))
            .otherwise(F.floor(x))
            .cast("int"),
            "hex_j": F.when(is_first_lattice, F.rint(y))
            .otherwise(F.floor(y))
            .cast("int"),
        }
    )
