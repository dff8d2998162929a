"""Compute exact column quantiles without a global sort or single-task aggregation.

Spark's exact ``percentile`` holds every distinct value of a column in one task's memory. This module instead
builds a histogram to locate the bin containing each target rank. Each later scan subdivides only those bins,
until every rank is resolved. Only a bounded number of bin counts is shuffled or collected. Low-precision
sensor data takes two scans; trillions of distinct values take four.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import clamp
from hazeline.operators.frames import unpivot_numeric

FINE_BINS = 16_384


class _Bracket(NamedTuple):
    """A range from ``low`` to ``high`` containing ``size`` column values, preceded by ``below`` smaller values."""

    column: str
    low: float
    high: float
    size: int
    below: int
    ranks: list[int]

    def known_value(self, rank: int) -> float | None:
        if self.low == self.high or rank == self.below:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


class Distributions:
    """Per-column histograms. ``df`` is scanned more than once, so it should be stored or checkpointed.

    ``bins`` maps each non-empty column to its coarse bins in ascending order. Each bin has ``least``,
    ``greatest``, ``n`` and any ``extra_aggs``, which aggregate the ``value`` column.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], *extra_aggs: Column):
        self._df = df
        histograms = _count_bins(
            unpivot_numeric(df, columns),
            _round_to_leading_bits(F.col("value")),
            *extra_aggs,
        )
        self.bins = {columns[index]: bins for index, bins in histograms.items()}

    def quantiles(
        self, probabilities: Sequence[float], fine_bins: int = FINE_BINS
    ) -> dict[str, list[float]]:
        """Return quantiles for each non-empty column, linearly interpolated at rank ``probability * (n - 1)``."""
        positions = {
            c: [p * (int(bins.n.sum()) - 1) for p in probabilities]
            for c, bins in self.bins.items()
        }
        brackets = [
            bracket
            for column, bins in self.bins.items()
            for bracket in _find_brackets(
                column, bins, 0, _get_bounding_ranks(positions[column])
            )
        ]
        values = self._settle(brackets, fine_bins)

        def interpolate(column: str, position: float) -> float:
            lower = values[column, math.floor(position)]
            upper = values[column, math.ceil(position)]
            return (
                lower
                if lower == upper
                else lower * (1 - position % 1) + upper * (position % 1)
            )

        return {
            column: [interpolate(column, position) for position in positions[column]]
            for column in positions
        }

    def _settle(
        self, brackets: list[_Bracket], fine_bins: int
    ) -> dict[tuple[str, int], float]:
        values = {}
        while brackets:
            unresolved = []
            for bracket in brackets:
                values |= {
                    (bracket.column, rank): bracket.known_value(rank)
                    for rank in bracket.ranks
                }
                if ranks := [
                    rank
                    for rank in bracket.ranks
                    if values[bracket.column, rank] is None
                ]:
                    unresolved.append(bracket._replace(ranks=ranks))
            brackets = list(self._narrow(unresolved, fine_bins)) if unresolved else []
        return values

    def _narrow(self, brackets: list[_Bracket], fine_bins: int) -> Iterator[_Bracket]:
        """Subdivide all brackets in one scan and yield the bins that contain a target rank."""
        columns, *bracket_stats = zip(
            *[(b.column, b.low, b.high, b.size) for b in brackets], strict=True
        )
        low, high, size = (
            F.lit(np.array(stat))[F.col("column_no")] for stat in bracket_stats
        )
        value = F.col("value")
        # With no more values than bins, each distinct value gets its own bin, which resolves the bracket.
        bin_expr = F.when(size <= fine_bins, value).otherwise(
            F.width_bucket(value, low, high, fine_bins)
        )
        for index, bins in _count_bins(
            unpivot_numeric(self._df, columns).where(value.between(low, high)), bin_expr
        ).items():
            yield from _find_brackets(
                columns[index], bins, brackets[index].below, brackets[index].ranks
            )


def _round_to_leading_bits(value: Column) -> Column:
    """Round to nine significant bits (Veltkamp splitting) to get ordered bins without knowing the value range."""
    value = clamp(value, -1e290, 1e290)
    scaled = value * float(2**44 + 1)
    return scaled - (scaled - value)


def _count_bins(
    values: DataFrame, bin_expr: Column, *extra_aggs: Column
) -> dict[int, pd.DataFrame]:
    bin_stats = values.groupBy("column_no", bin_expr.alias("bin")).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.count("*").alias("n"),
        *extra_aggs,
    )
    return dict(
        iter(
            bin_stats.drop("bin")
            .toArrow()
            .to_pandas()
            .sort_values("least")
            .groupby("column_no")
        )
    )


def _get_bounding_ranks(positions: Sequence[float]) -> list[int]:
    return sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )


def _find_brackets(
    column: str, bins: pd.DataFrame, rank_offset: int, ranks: list[int]
) -> Iterator[_Bracket]:
    """Yield a bracket for each bin containing a target rank. ``rank_offset`` values precede the first bin."""
    end_ranks = rank_offset + bins.n.to_numpy().cumsum()
    for bin_index in np.unique(np.searchsorted(end_ranks, ranks, side="right")):
        low, high, size = (
            bins[name].iloc[bin_index].item() for name in ("least", "greatest", "n")
        )
        start = int(end_ranks[bin_index]) - size
        yield _Bracket(
            column,
            low,
            high,
            size,
            start,
            [rank for rank in ranks if start <= rank < start + size],
        )
