"""DuckDB SQL equivalents of the merged daily table and its derived datasets."""

from hazeline.functions.fragments_sql import render_per_column, correlation_sql
from hazeline.plans.fires_sql import DAILY_FIRE_COUNTS
from hazeline.plans.stations_sql import PM25_LAG, STATION_DAILY_CLEAN
from hazeline.plans.weather_sql import CITY_DAILY_WEATHER
from hazeline.schema import DAILY_FEATURES, FEATURE_SETS, WEATHER_VARIABLES


def _merged_days_sql(lag_col: str) -> str:
    return f"""
    SELECT days.*, {render_per_column("{c}", WEATHER_VARIABLES)}, coalesce(fire_count, 0) AS fire_count, lags.{lag_col} AS pm25_lag1
    FROM ({STATION_DAILY_CLEAN}) days JOIN ({PM25_LAG}) lags USING (city, obs_date)
    LEFT JOIN ({CITY_DAILY_WEATHER}) USING (city, obs_date)
    LEFT JOIN ({DAILY_FIRE_COUNTS}) ON acq_date = obs_date"""


def _not_null_predicate(features: tuple[str, ...]) -> str:
    return render_per_column("{c} IS NOT NULL", ["pm25", *features], " AND ")


def _coverage_sql(name: str, features: tuple[str, ...]) -> str:
    return f"""
    SELECT '{name}' AS feature_set, {len(features)} AS feature_count,
        count(*) FILTER ({_not_null_predicate(features)}) AS complete_rows, count(*) - complete_rows AS dropped_rows,
        count(DISTINCT city) FILTER ({_not_null_predicate(features)}) AS complete_cities
    FROM merged"""


DAILY_MERGED_TABLE = _merged_days_sql("pm25_lag1_filled")

DAILY_TRAINING_ROWS = f"""
SELECT city, obs_date, pm25, {render_per_column("{c}", DAILY_FEATURES)}
FROM ({_merged_days_sql("pm25_lag1")}) WHERE {_not_null_predicate(DAILY_FEATURES)}"""

FEATURE_SET_COVERAGE = f"""
WITH merged AS ({_merged_days_sql("pm25_lag1")})
{" UNION ALL ".join(_coverage_sql(name, features) for name, features in FEATURE_SETS.items())}"""

_FEATURE_NULL_COUNT_TEMPLATE = (
    "SELECT '{c}' AS feature, count(*) - count({c}) AS null_days FROM merged"
)

FEATURE_NULL_PROFILE = f"""
WITH merged AS ({_merged_days_sql("pm25_lag1")})
SELECT *, (row_number() OVER (ORDER BY null_days DESC, feature))::INT AS rank_no
FROM ({render_per_column(_FEATURE_NULL_COUNT_TEMPLATE, DAILY_FEATURES, " UNION ALL ")})"""

_PM25_CORRELATION_TEMPLATE = (
    "SELECT '{c}' AS driver, " + correlation_sql("pm25", "{c}") + " FROM merged"
)

PM25_DRIVER_CORRELATIONS = f"""
WITH merged AS ({DAILY_MERGED_TABLE})
{render_per_column(_PM25_CORRELATION_TEMPLATE, [*WEATHER_VARIABLES, "fire_count", "pm25_lag1"], " UNION ALL ")}"""
