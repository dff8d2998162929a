"""India's national air quality index (AQI) for PM2.5, with its categories and map colours.

A null concentration yields a null index, category and colour; it is never classified as Severe.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# (PM2.5 in micrograms per cubic metre, AQI) at the boundaries of the six bands.
BREAKPOINTS = (
    (0, 0),
    (30, 50),
    (60, 100),
    (90, 200),
    (120, 300),
    (250, 400),
    (380, 500),
)
# Names and colours of the six bands, from least to most polluted.
CATEGORIES = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")
AQI_COLORS = ("green", "yellow", "orange", "red", "purple", "darkred")
PM25_COLORS = ("green", "lightgreen", "orange", "red", "purple", "darkred")

PM25_LIMITS = tuple(pm25 for pm25, _ in BREAKPOINTS[1:-1])
AQI_LIMITS = tuple(index for _, index in BREAKPOINTS[1:-1])


def map_to_band(
    value: Column, upper_bounds: Sequence[float], band_values: Sequence[Column | str]
) -> Column:
    """Return the ``band_values`` entry for the band containing ``value``. Upper bounds are inclusive."""
    result = F.when(value > upper_bounds[-1], band_values[-1])
    for upper_bound, band_value in zip(upper_bounds, band_values[:-1], strict=True):
        result = result.when(value <= upper_bound, band_value)
    return result


def aqi_from_pm25(pm25: Column, cap: float | None = None) -> Column:
    """Interpolate the AQI linearly within each band. Outer bands are extrapolated, up to ``cap`` if given."""
    segments = [
        low_index + (pm25 - low) * ((high_index - low_index) / (high - low))
        for (low, low_index), (high, high_index) in pairwise(BREAKPOINTS)
    ]
    index = map_to_band(pm25, PM25_LIMITS, segments)
    return index if cap is None else F.when(index > cap, float(cap)).otherwise(index)


def aqi_category(aqi: Column) -> Column:
    return map_to_band(aqi, AQI_LIMITS, CATEGORIES)


def aqi_color(aqi: Column) -> Column:
    return map_to_band(aqi, AQI_LIMITS, AQI_COLORS)


def pm25_category(pm25: Column) -> Column:
    return map_to_band(pm25, PM25_LIMITS, CATEGORIES)


def pm25_color(pm25: Column, palette: Sequence[str] = PM25_COLORS) -> Column:
    return map_to_band(pm25, PM25_LIMITS, palette)
