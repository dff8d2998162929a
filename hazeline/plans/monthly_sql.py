"""DuckDB SQL equivalents of the monthly table jobs."""

from hazeline.functions.fragments_sql import render_per_column, correlation_sql
from hazeline.plans.satellite_sql import SATELLITE_DATABASE
from hazeline.plans.stations_sql import MONTHLY_MEANS_DIRECT, MONTHLY_SURFACE_MEANS
from hazeline.schema import MONTHLY_MEASURES, SATELLITE_MEASURES


def _join_and_impute_sql(ground_sql: str) -> str:
    return f"""
    SELECT city, month_no, {render_per_column("coalesce({c}, median({c}) OVER ()) AS {c}", MONTHLY_MEASURES)}
    FROM ({ground_sql}) JOIN ({SATELLITE_DATABASE}) USING (city, month_no)"""


MONTHLY_DATABASE = _join_and_impute_sql(MONTHLY_SURFACE_MEANS)

DIRECT_MONTHLY_DATABASE = _join_and_impute_sql(MONTHLY_MEANS_DIRECT)

_AGREEMENT_QUERIES = [
    f"SELECT '{ground}' AS ground_measure, '{satellite}' AS satellite_measure, {correlation_sql(ground, satellite)} FROM joined"
    for ground in ("pm25", "no2", "so2", "co")
    for satellite in SATELLITE_MEASURES
]

GROUND_SATELLITE_AGREEMENT = f"""
WITH joined AS (SELECT * FROM ({MONTHLY_MEANS_DIRECT}) JOIN ({SATELLITE_DATABASE}) USING (city, month_no))
{" UNION ALL ".join(_AGREEMENT_QUERIES)}"""
