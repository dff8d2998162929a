"""Parse raw station and fire CSV files, whose columns and column order vary from file to file.

Spark's CSV reader applies one column order to all files, so these are read as text and each line is parsed against
its own file's header. A data folder's landing area is either the ``raw`` directory tree or, for archives of many
small files, the ``landing_files`` table with one row per file. Both produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.text import (
    parse_date,
    parse_number,
    parse_timestamp,
    split_fields,
)
from hazeline.operators.frames import evaluate_once
from hazeline.operators.joins import lookup_join
from hazeline.schema import MEASURE_HEADERS, TIMESTAMP_HEADER
from hazeline.sources.binary import RAW_FOLDER, list_files_recursive
from hazeline.sources.file_names import fire_area, station_city
from hazeline.sources.tables import BYTES_PER_BATCH, Tables
from hazeline.storage import join_path, materialize

FIRE_HEADERS = {"latitude": "latitude", "longitude": "longitude", "frp": "frp"}

# Matches up to 65,536 characters plus the rest of the current line.
_CHUNK_PATTERN = r"(?s).{1,65536}+[^\n]*+"


@dataclass(frozen=True)
class ParsedLines:
    """Typed rows, plus rejected lines with their ``file_path``, ``line``, ``reason`` and count (``times``)."""

    accepted: DataFrame
    rejected: DataFrame


def read_landing(tables: Tables, streaming: bool = False) -> DataFrame:
    """Read the landing area as text. Loose files are read by line, so very large ones can be split across tasks."""
    if tables.has("landing_files"):
        return (
            tables.stream("landing_files")
            if streaming
            else tables.read("landing_files")
        )
    spark = tables.spark
    reader = (
        spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        if streaming
        else spark.read
    )
    lines_df = reader.text(
        join_path(tables.folder, RAW_FOLDER),
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    return lines_df.select(
        _normalize_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def list_landing_paths(tables: Tables) -> DataFrame:
    """List the ``file_path`` of every file in the landing area, including empty files."""
    if tables.has("landing_files"):
        return tables.read("landing_files").select("file_path")
    return list_files_recursive(
        tables.spark, join_path(tables.folder, RAW_FOLDER)
    ).select("file_path")


def _normalize_uri(uri: Column) -> Column:
    """Percent-decode a file URI and normalize ``scheme:///`` (empty host) to ``scheme:/``."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"^(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


def extract_csv_lines(landing: DataFrame, **file_cols: Column) -> DataFrame:
    """Return each non-blank ``line``, including the header, with its ``file_path``, ``headers`` and ``is_header``.

    ``is_header`` flags the first line and any exact duplicate of it. ``file_cols`` adds columns that depend only
    on ``file_path`` and ``headers`` and are not recomputed for every line.
    """
    lines_df = (
        _extract_packed_lines(landing, file_cols)
        if "body" in landing.columns
        else _extract_loose_lines(landing, file_cols)
    )
    line = F.rtrim("line", F.lit("\r"))
    is_header = F.col("line") == F.col("first_line")
    return lines_df.filter(F.ltrim(line) != "").select(
        "file_path",
        "headers",
        *file_cols,
        line.alias("line"),
        is_header.alias("is_header"),
    )


def count_lines_after_header() -> Column:
    """Return an aggregate that counts one file's :func:`extract_csv_lines` rows, excluding its first line."""
    return F.count("*") - F.bool_or("is_header").cast("int")


def _extract_packed_lines(files: DataFrame, file_cols: dict[str, Column]) -> DataFrame:
    """Split file bodies into lines, repartitioning in chunks first since parsing costs far more than the shuffle."""
    chunks_df = (
        files.withColumn("body", F.ltrim("body", F.lit("\N{BYTE ORDER MARK}")))
        .withColumn("first_line", F.substring_index("body", "\n", 1))
        .select(
            "file_path",
            "first_line",
            F.posexplode(F.regexp_extract_all("body", F.lit(_CHUNK_PATTERN), 0)),
        )
        .repartition("file_path", "pos")
    )
    return _with_headers(chunks_df, file_cols).withColumn(
        "line", F.explode(F.split("col", "\n"))
    )


def _extract_loose_lines(
    lines_df: DataFrame, file_cols: dict[str, Column]
) -> DataFrame:
    """Join each line with its file's header line. The text reader has already stripped byte order marks."""
    first_blocks_df = lines_df.filter("block_start = 0").withColumn(
        "at", F.monotonically_increasing_id()
    )
    files = first_blocks_df.groupBy("file_path").agg(
        F.min_by("line", "at").alias("first_line")
    )
    return lookup_join(
        lines_df.drop("block_start"),
        materialize(_with_headers(files, file_cols)),
        ["file_path"],
    )


def _with_headers(files: DataFrame, file_cols: dict[str, Column]) -> DataFrame:
    header_line = F.rtrim("first_line", F.lit("\r"))
    headers = F.when(F.trim(header_line) != "", split_fields(header_line)).otherwise(
        F.array()
    )
    return files.withColumn("headers", evaluate_once(headers)).withColumns(file_cols)


def parse_station_files(landing: DataFrame) -> ParsedLines:
    """Parse a landing area's station files into ``file_path``, ``city``, ``ts`` and all measures."""
    lines_df = _parse_station_lines(
        landing, number_places=_header_indices(MEASURE_HEADERS)
    )
    return _checkpoint_and_split(lines_df, ["city", "ts"], MEASURE_HEADERS)


def parse_fire_files(landing: DataFrame) -> ParsedLines:
    """Parse a landing area's fire files into ``file_path``, ``acq_date``, ``latitude``, ``longitude`` and ``frp``."""
    files = landing.filter(fire_area().isNotNull())
    lines_df = _parse_timestamped_lines(
        files,
        "acq_date",
        "acq_date",
        parse_date,
        number_places=_header_indices(FIRE_HEADERS),
    )
    return _checkpoint_and_split(lines_df, ["acq_date"], FIRE_HEADERS)


def parse_station_fields(landing: DataFrame) -> DataFrame:
    """Unpivot accepted station lines to one row per line and header: ``city``, ``ts``, ``header`` and ``number``."""
    headers = F.array_distinct("headers")
    lines_df = _parse_station_lines(
        landing,
        distinct_headers=headers,
        number_places=F.transform(headers, _header_index),
    )
    fields = F.inline(
        F.arrays_zip(
            F.col("distinct_headers").alias("header"),
            _parse_numeric_fields().alias("number"),
        )
    )
    return lines_df.filter("reason IS NULL").select("city", "ts", fields)


def _parse_station_lines(landing: DataFrame, **file_cols: Column) -> DataFrame:
    files = landing.filter(station_city().isNotNull())
    return _parse_timestamped_lines(
        files, "ts", TIMESTAMP_HEADER, parse_timestamp, city=station_city(), **file_cols
    )


def _parse_timestamped_lines(
    files: DataFrame,
    time: str,
    time_header: str,
    parse_time: Callable[[Column], Column],
    **file_cols: Column,
) -> DataFrame:
    """Parse each line's ``fields`` and time. Set ``reason`` if it has no valid time or more fields than its header."""
    lines_df = (
        extract_csv_lines(
            files,
            width=F.size("headers"),
            time_place=_header_index(F.lit(time_header)),
            **file_cols,
        )
        .withColumn("fields", evaluate_once(split_fields(F.col("line"))))
        .withColumn(
            time, evaluate_once(parse_time(F.get("fields", F.col("time_place"))))
        )
    )
    reason = (
        F.when(F.col("time_place") < 0, f"the file has no {time_header} column")
        .when(F.size("fields") > F.col("width"), "more fields than the header")
        .when(F.col(time).isNull(), f"no valid {time_header}")
    )
    return lines_df.withColumn("reason", reason)


def _checkpoint_and_split(
    lines_df: DataFrame, keys: Sequence[str], numeric_headers: Mapping[str, str]
) -> ParsedLines:
    """Checkpoint parsed lines and split them into accepted and rejected rows. Only rejected rows keep the raw text."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    parsed_df = materialize(
        lines_df.select(
            "file_path",
            *keys,
            _parse_numeric_fields().alias("numbers"),
            "reason",
            rejected_line,
            "is_header",
        )
    )
    numeric_exprs = [
        f"numbers[{index}] AS {name}" for index, name in enumerate(numeric_headers)
    ]
    rejected_groups = parsed_df.filter("reason IS NOT NULL").groupBy(
        "file_path", "line", "reason"
    )
    return ParsedLines(
        accepted=parsed_df.filter("reason IS NULL").selectExpr(
            "file_path", *keys, *numeric_exprs
        ),
        rejected=rejected_groups.agg(count_lines_after_header().alias("times")).filter(
            "times > 0"
        ),
    )


def _header_index(header: Column) -> Column:
    return (F.array_position("headers", header) - 1).cast("int")


def _header_indices(headers: Mapping[str, str]) -> Column:
    return F.transform(F.lit(list(headers.values())), _header_index)


def _parse_numeric_fields() -> Column:
    return F.transform(
        F.transform("number_places", lambda index: F.get("fields", index)), parse_number
    )
