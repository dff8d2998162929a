"""Assign seasons by calendar month, never by position in a file listing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_season(day: Column, months: Sequence[int]) -> Column:
    """Return whether the date falls in one of ``months``, or null if the date is null."""
    return F.month(day).isin(*months)


def season_name(day: Column, seasons: Mapping[str, Sequence[int]]) -> Column:
    """Return the name of the first season containing the date, or ``other`` if none matches."""
    season_matches = [
        F.when(in_season(day, months), name) for name, months in seasons.items()
    ]
    return F.coalesce(*season_matches, F.lit("other"))
