"""Daily aggregates of gridded weather model data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.joins import broadcast_if_small
from hazeline.operators.nearest import with_nearest_cell
from hazeline.operators.rollups import daily_means, convert_timezone
from hazeline.schema import CITY_DAY_KEYS, WEATHER_VARIABLES
from hazeline.sinks.outputs import Outputs
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

_CELL_KEYS = ["lat", "lon"]


def _daily_means_by_cell(grid: DataFrame) -> DataFrame:
    return daily_means(
        grid,
        WEATHER_VARIABLES,
        keys=_CELL_KEYS,
        time="valid_time",
        count_as="time_steps",
    )


def monthly_means_by_cell(grid: DataFrame) -> DataFrame:
    """Average each variable's daily means by grid cell and month of the year."""
    by_month = _daily_means_by_cell(grid).groupBy(
        *_CELL_KEYS, F.month("obs_date").alias("month_no")
    )
    return by_month.agg(
        *[F.avg(variable).alias(variable) for variable in WEATHER_VARIABLES]
    )


@dataclass(frozen=True)
class CityWeather:
    """Each city's nearest grid cell and the daily means of those cells. Shared cells are aggregated only once."""

    cells: DataFrame
    by_cell: DataFrame

    @classmethod
    def of(cls, cities: DataFrame, grid: DataFrame) -> CityWeather:
        nearest_cells = with_nearest_cell(cities, grid).select(
            "city", *[F.col(f"cell_{axis}").alias(axis) for axis in _CELL_KEYS]
        )
        cells = broadcast_if_small(materialize(nearest_cells))
        return cls(
            cells, _daily_means_by_cell(grid.join(cells, _CELL_KEYS, "left_semi"))
        )

    def materialized(self) -> CityWeather:
        return CityWeather(self.cells, materialize(self.by_cell))

    def all_days(self) -> DataFrame:
        """Return one row for each city and day with weather data in the city's grid cell."""
        return self.by_cell.join(self.cells, _CELL_KEYS).select(
            *CITY_DAY_KEYS, *WEATHER_VARIABLES
        )

    def attach_to(self, daily_df: DataFrame) -> DataFrame:
        """Left-join the weather variables onto city-days; they are null for unknown cities and days without data."""
        # Salt the join key of unknown cities with a hashed, out-of-range latitude to avoid skew on the null key.
        salted_lat = 1_000.0 + F.pmod(F.hash("city"), F.lit(1_000_000))
        with_cells = daily_df.join(self.cells, "city", "left").withColumn(
            "lat", F.coalesce("lat", salted_lat)
        )
        joined = with_cells.join(self.by_cell, [*_CELL_KEYS, "obs_date"], "left")
        return joined.select(*daily_df.columns, *WEATHER_VARIABLES)


def nearest_weather_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every city to the nearest latitude and the nearest longitude of the weather grid."""
    tables = Tables(spark, data_dir)
    return with_nearest_cell(tables.cities, tables.weather)


def city_daily_weather(
    spark: SparkSession, data_dir: str, time_zone: str | None = None
) -> DataFrame:
    """Compute daily mean weather for each city from its nearest grid cell.

    Day boundaries default to UTC, the grid's time zone. Set ``time_zone`` to align them with the station data.
    """
    tables = Tables(spark, data_dir)
    grid = (
        convert_timezone(tables.weather, "valid_time", "UTC", time_zone)
        if time_zone
        else tables.weather
    )
    return CityWeather.of(tables.cities, grid).all_days()


def weather_grid_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily means for the full weather grid, for later lookups at any location."""
    return Outputs(spark, out_dir).table(
        "weather_grid_daily", _daily_means_by_cell(Tables(spark, data_dir).weather)
    )
