"""Group adjacent pixels into regions using distributed connected-component labelling.

Pixels are first labelled within square tiles, which bounds the group size. Components that are adjacent across
tile borders form a much smaller graph and are merged using joins. No single task has to hold an entire region,
even one that covers a continent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.operators.components import find_component_roots, find_local_roots
from hazeline.schema import PIXEL_KEYS
from hazeline.storage import materialize
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

TILE_SIZE = 256
# Row and column offsets for four of the eight neighbours; adjacency is symmetric, which covers the rest.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_regions(
    pixels: DataFrame, by: Sequence[str] = (), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Label each pixel with ``top_row`` and ``top_col``, the first pixel of its region in row-major order.

    Regions use 8-connectivity and never span ``by`` groups. ``pixels`` must have one row per group and pixel.
    """
    schema = StructType([*pixels.schema]).add("top_row", "long").add("top_col", "long")
    tiled = pixels.withColumn(
        "_tile", _tile(F.col("pixel_row"), F.col("pixel_col"), tile_size)
    )
    local_labels = materialize(
        tiled.groupBy(*by, "_tile").applyInArrow(lambda tile: _label_tile(tile), schema)
    )
    local_labels = local_labels.withColumn("node", F.struct(*by, "top_row", "top_col"))

    roots = find_component_roots(_find_border_edges(local_labels, by, tile_size))
    region = F.coalesce("parent", "node")
    return local_labels.join(roots, "node", "left").select(
        *pixels.columns,
        region["top_row"].alias("top_row"),
        region["top_col"].alias("top_col"),
    )


def _tile(row: Column, col: Column, tile_size: int) -> Column:
    return F.struct(
        F.floor(row / tile_size).alias("row"), F.floor(col / tile_size).alias("col")
    )


def _label_tile(tile: pa.Table) -> pa.Table:
    """Label each pixel with the first pixel of its connected component within the tile."""
    tile = tile.drop_columns("_tile").sort_by(
        [(name, "ascending") for name in PIXEL_KEYS]
    )
    rows, cols = (tile[name].to_numpy() for name in PIXEL_KEYS)
    y, x = rows - rows.min(), cols - cols.min() + 1
    pixel_ids = np.arange(len(tile))
    id_grid = np.full((y.max() + 2, x.max() + 2), -1)
    id_grid[y, x] = pixel_ids
    neighbours = np.concatenate(
        [id_grid[y + dy, x + dx] for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS]
    )
    roots = find_local_roots(
        len(tile),
        np.tile(pixel_ids, len(_FORWARD_NEIGHBOUR_OFFSETS))[neighbours >= 0],
        neighbours[neighbours >= 0],
    )
    return tile.append_column("top_row", [rows[roots]]).append_column(
        "top_col", [cols[roots]]
    )


def _find_border_edges(
    local_labels: DataFrame, by: Sequence[str], tile_size: int
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` for components adjacent across a tile border."""
    row, col = F.col("pixel_row"), F.col("pixel_col")
    on_border = F.pmod(row, tile_size).isin(0, tile_size - 1) | F.pmod(
        col, tile_size
    ).isin(0, tile_size - 1)
    border_pixels = local_labels.filter(on_border)
    neighbour_coords = [
        F.struct((row + dy).alias("pixel_row"), (col + dx).alias("pixel_col"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    neighbours = border_pixels.select(
        *by, F.col("node").alias("other"), F.inline(F.array(*neighbour_coords))
    )
    edges = neighbours.join(
        border_pixels.select(*by, *PIXEL_KEYS, "node"), [*by, *PIXEL_KEYS]
    ).filter("node != other")
    return edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
