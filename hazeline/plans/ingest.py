"""Ingest raw files into typed tables and quarantine records that cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.concurrency import run_concurrently
from hazeline.functions.numbers import sum_or_zero
from hazeline.operators.rollups import with_obs_date
from hazeline.schema import (
    CITY_DAY_KEYS,
    MEASURE_HEADERS,
    SATELLITE_COLUMNS,
    TIMESTAMP_HEADER,
)
from hazeline.sinks.outputs import Outputs
from hazeline.sources.file_names import (
    fire_area,
    raster_month,
    raster_pollutant,
    station_city,
)
from hazeline.sources.landing import (
    extract_csv_lines,
    list_landing_paths,
    count_lines_after_header,
    parse_fire_files,
    parse_station_files,
    read_landing,
    parse_station_fields,
)
from hazeline.sources.points import read_point_csv, with_position
from hazeline.sources.strips import (
    summarize_dropped_by_file,
    join_strips_to_grids,
    explode_strips,
)
from hazeline.sources.tables import Tables
from hazeline.storage import materialize

RASTER_PARTITIONS = ["pollutant", "month_no"]
# Caps the output size, since every city-day gets a row per measure. More headers than this suggests corrupt files.
MAX_DISCOVERED_MEASURES = 10_000


def write_with_rejects(
    out: Outputs, name: str, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Write accepted rows to ``name`` and rejected rows to ``<name>_rejected``, and return the accepted table."""
    written_df, _ = run_concurrently(
        out.spark,
        lambda: out.table(name, accepted),
        lambda: out.table(f"{name}_rejected", rejected),
    )
    return written_df


def station_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all station CSV files regardless of column order, extracting the city from each file name."""
    parsed = parse_station_files(read_landing(Tables(spark, data_dir)))
    return write_with_rejects(
        Outputs(spark, out_dir), "station_lines", parsed.accepted, parsed.rejected
    )


def fire_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all fire CSV files into a table of date, coordinates and radiative power."""
    parsed = parse_fire_files(read_landing(Tables(spark, data_dir)))
    fires = parsed.accepted.select(
        "file_path",
        "acq_date",
        F.month("acq_date").alias("month_no"),
        "latitude",
        "longitude",
        "frp",
    )
    return write_with_rejects(
        Outputs(spark, out_dir), "fire_lines", fires, parsed.rejected
    )


def discovered_measures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every numeric column in the station files by city and day, including columns outside the known schema.

    Each city-day has one row per ``measure`` found in any file, with the total count (``readings``), the non-null
    count (``present``) and the mean (``mean_value``).
    """
    fields = with_obs_date(parse_station_fields(read_landing(Tables(spark, data_dir))))
    daily_stats = materialize(
        fields.groupBy(*CITY_DAY_KEYS, F.col("header").alias("measure")).agg(
            F.count("*").alias("readings"),
            F.count("number").alias("present"),
            F.avg("number").alias("mean_value"),
        )
    )
    numeric = daily_stats.filter(
        (F.col("present") > 0) & ~F.col("measure").isin("", TIMESTAMP_HEADER)
    ).drop("readings")
    measures = [
        measure
        for (measure,) in numeric.select("measure")
        .distinct()
        .take(MAX_DISCOVERED_MEASURES + 1)
    ]
    if len(measures) > MAX_DISCOVERED_MEASURES:
        raise ValueError(
            f"the station files have more than {MAX_DISCOVERED_MEASURES} numeric headers"
        )
    # Every accepted line has a timestamp, so that header's rows give the total reading count per city-day.
    days = daily_stats.filter(F.col("measure") == TIMESTAMP_HEADER)
    spine = days.select(
        *CITY_DAY_KEYS,
        F.explode(F.lit(measures).cast("array<string>")).alias("measure"),
        "readings",
    )
    return spine.join(numeric, [*CITY_DAY_KEYS, "measure"], "left").fillna(
        {"present": 0}
    )


def point_export_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Parse exported NO2 points with GeoJSON geometry into latitude, longitude and density columns.

    Reads the raw CSV export at ``csv_path`` if given, otherwise the ``point_exports`` table.
    """
    raw_df = (
        read_point_csv(spark, csv_path)
        if csv_path
        else Tables(spark, data_dir).read("point_exports")
    )
    parsed = with_position(raw_df)
    points = parsed.filter("latitude IS NOT NULL").select(
        "latitude", "longitude", "no2_density"
    )
    rejected = parsed.filter("latitude IS NULL").select(
        "system_index", "no2_density", "geo"
    )
    return write_with_rejects(Outputs(spark, out_dir), "no2_points", points, rejected)


def raster_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raster strips as pixel rows partitioned by pollutant and month, and report dropped files and samples."""
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    strips = join_strips_to_grids(
        tables.read("raster_strips"), tables.read("raster_grids")
    )

    def report_dropped() -> None:
        dropped = out.table("raster_losses", summarize_dropped_by_file(strips))
        totals = F.count_if("skipped").alias("skipped_files"), sum_or_zero(
            "samples_outside"
        ).alias("samples_outside")
        out.report("raster_losses", dropped.agg(*totals))

    # Rebalance to avoid small files. Do it before exploding, as strips are much cheaper to shuffle than pixel rows.
    pixels = explode_strips(strips.hint("rebalance", *RASTER_PARTITIONS))
    written_df, _ = run_concurrently(
        spark,
        lambda: out.table("delivered_pixels", pixels, RASTER_PARTITIONS),
        report_dropped,
    )
    return written_df


def raw_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw file with the type and metadata inferred from its name."""
    tables = Tables(spark, data_dir)
    paths = list_landing_paths(tables)
    if tables.has("raster_strips"):
        paths = paths.union(tables.read("raster_strips").select("file_path")).distinct()
    is_raster = raster_pollutant().isin(*SATELLITE_COLUMNS)
    kind = (
        F.when(station_city().isNotNull(), "station")
        .when(fire_area().isNotNull(), "fire")
        .when(is_raster, "raster")
    )
    return paths.select(
        "file_path",
        kind.otherwise("other").alias("kind"),
        station_city().alias("city"),
        F.when(is_raster, raster_pollutant()).alias("pollutant"),
        F.when(is_raster, raster_month()).alias("month_no"),
    )


def station_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unknown columns in each station file's header so that schema drift is visible."""
    tables = Tables(spark, data_dir)
    is_station_file = station_city().isNotNull()
    lines = extract_csv_lines(read_landing(tables).filter(is_station_file))
    line_counts = lines.groupBy("file_path", "headers").agg(
        count_lines_after_header().alias("data_lines")
    )
    files = (
        list_landing_paths(tables)
        .filter(is_station_file)
        .join(line_counts, "file_path", "left")
    )

    headers = F.coalesce("headers", F.array())
    missing = [
        F.when(~F.array_contains(headers, header), name)
        for name, header in sorted(MEASURE_HEADERS.items())
    ]
    unknown = F.array_except(
        headers, F.lit([TIMESTAMP_HEADER, *MEASURE_HEADERS.values()])
    )
    return files.select(
        "file_path",
        station_city().alias("city"),
        F.array_contains(headers, TIMESTAMP_HEADER).alias("has_timestamp"),
        F.array_compact(F.array(*missing)).alias("absent_measures"),
        F.sort_array(unknown).alias("unknown_headers"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
    )
