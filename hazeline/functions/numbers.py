"""Numeric helpers that are safe under ANSI mode and robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_negative(value: Column) -> Column:
    """Replace negative values, which indicate a failed retrieval, with null. Zero is kept."""
    return F.when(value >= 0, value)


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimal places so that summation order cannot affect a threshold comparison."""
    return F.round(value, 9)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_variation(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max, because a variance merged from partial aggregates may not be exactly 0 for constant input.
    """
    return F.min(value) < F.max(value)


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows in a group where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over a group's non-null pairs, or null if either column is constant across those pairs.

    The built-in ``corr`` raises a division error on a constant column.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), clamp(r, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
