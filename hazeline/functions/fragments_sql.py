"""DuckDB SQL fragments shared by the reference queries that the jobs are tested against."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``{c}`` with the column name, and join the results."""
    return separator.join(template.replace("{c}", column) for column in columns)


def present(value: str) -> str:
    """Build an expression that converts NaN to null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def aqi(pm25: str) -> str:
    return f"""CASE
        WHEN {pm25} <= 60 THEN {pm25} * 100 / 60
        WHEN {pm25} <= 120 THEN 100 + ({pm25} - 60) * 200 / 60
        ELSE 300 + ({pm25} - 120) * 200 / 260 END"""


def band_label_sql(value: str, limits: Sequence[float], labels: Sequence[str]) -> str:
    """Build an expression that indexes ``labels`` by the number of limits that ``value`` exceeds."""
    return f"{list(labels)}[1 + {' + '.join(f'({value} > {limit})::INT' for limit in limits)}]"


def correlation_sql(x: str, y: str) -> str:
    """Build the ``pairs`` count and Pearson ``r`` aggregates over rows where both values are non-null."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""count(*) {pair_filter} AS pairs,
        CASE WHEN count(DISTINCT {x}) {pair_filter} > 1 AND count(DISTINCT {y}) {pair_filter} > 1 THEN corr({x}, {y}) END AS r"""


def summary_stats_sql(value: str) -> str:
    """Build aggregates for the summary statistics of ``value``, including exact quartiles."""
    return f"""count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min_value,
        quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS q50,
        quantile_cont({value}, 0.75) AS q75, max({value}) AS max_value"""


def pixel_coordinates_sql(points: str, pollutant: str) -> str:
    """Build a query that maps points to a pollutant's grid, adding ``pixel_row``, ``pixel_col`` and ``on_grid``."""
    return f"""
        SELECT p.*, floor((y0 - latitude) / dy)::BIGINT AS pixel_row, floor((longitude - x0) / dx)::BIGINT AS pixel_col,
            pixel_row >= 0 AND pixel_row < n_rows AND pixel_col >= 0 AND pixel_col < n_cols AS on_grid
        FROM {points} p JOIN raster_grids g ON g.pollutant = '{pollutant}'"""
