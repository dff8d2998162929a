"""Match points to the nearest cell of a latitude and longitude grid, one axis at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numbers import clamp
from hazeline.operators.frames import unpivot_numeric
from hazeline.operators.joins import broadcast_if_small
from hazeline.storage import materialize

_AXES = {"lat": "latitude", "lon": "longitude"}
_MAX_DEGREES = 360.0


def with_nearest_cell(points: DataFrame, grid: DataFrame) -> DataFrame:
    """Add each point's nearest grid ``lat`` and ``lon`` as ``cell_lat`` and ``cell_lon``.

    Ties resolve to the larger value, and points outside the grid snap to the edge cell. An empty grid returns
    no rows. Cost scales with the axis lengths (1,440 and 721 for a global quarter-degree grid) rather than
    the cross product of points and cells.
    """
    intervals = broadcast_if_small(
        materialize(_build_axis_intervals(unpivot_numeric(grid, list(_AXES))))
    )
    for axis_index, (axis, coordinate_col) in enumerate(_AXES.items()):
        points = _snap_to_axis(
            points,
            coordinate_col,
            intervals.filter(F.col("column_no") == axis_index),
            f"cell_{axis}",
        )
    return points


def _degree_bucket(value: Column) -> Column:
    return F.floor(clamp(value, -_MAX_DEGREES, _MAX_DEGREES))


def _build_axis_intervals(axes: DataFrame) -> DataFrame:
    """Pair each axis ``tick`` with its neighbours and explode to one row per ``degree`` bucket they span."""
    axis_window = Window.partitionBy("column_no").orderBy("tick")
    ticks = axes.withColumnRenamed("value", "tick").distinct()
    neighbours = ticks.withColumns(
        {
            "tick_before": F.lag("tick", default=float("-inf")).over(axis_window),
            "tick_after": F.lead("tick", default=float("inf")).over(axis_window),
        }
    )
    degrees = F.sequence(
        _degree_bucket(F.col("tick_before")), _degree_bucket(F.col("tick_after"))
    )
    return neighbours.withColumn("degree", F.explode(degrees))


def _snap_to_axis(
    points: DataFrame, coordinate_col: str, intervals: DataFrame, output_col: str
) -> DataFrame:
    value, tick, prev_tick, next_tick = (
        F.col(c) for c in (coordinate_col, "tick", "tick_before", "tick_after")
    )
    snaps_up = (
        (prev_tick <= value) & (value < tick) & (tick - value <= value - prev_tick)
    )
    snaps_down = (
        (tick <= value) & (value < next_tick) & (value - tick < next_tick - value)
    )
    matched = points.join(
        intervals, (_degree_bucket(value) == F.col("degree")) & (snaps_up | snaps_down)
    )
    return matched.select(*points.columns, tick.alias(output_col))
