"""DuckDB SQL equivalents of the ingest jobs."""

from hazeline.functions.fragments_sql import present
from hazeline.schema import MEASURE_HEADERS
from hazeline.sources.file_names import (
    FIRE_FILE_PATTERN,
    RASTER_FILE_PATTERN,
    STATION_FILE_PATTERN,
)


def _extract_from_file_name(pattern: str, group: int) -> str:
    return f"nullif(regexp_extract(split_part(file_path, '/', -1), '^{pattern}$', {group}), '')"


def _split_csv_line(line: str) -> str:
    raw_fields = (
        f"""regexp_extract_all({line} || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)"""
    )
    return rf"""list_transform({raw_fields}, lambda f: trim(regexp_replace(trim(f, ' '), '^"(.*)"$', '\1'), ' '))"""


def _csv_files_sql(pattern: str) -> str:
    """Build a query for the ``headers`` and non-blank data ``lines`` of each file matching ``pattern``."""
    return f"""
    SELECT file_path, label, if(trim(text[1]) = '', [], {_split_csv_line("text[1]")}) AS headers,
        list_filter(text[2:], lambda line: trim(line, ' ') <> '') AS lines
    FROM (
        SELECT file_path, {_extract_from_file_name(pattern, 1)} AS label,
            list_transform(string_split(ltrim(body, chr(65279)), chr(10)), lambda line: rtrim(line, chr(13))) AS text
        FROM landing_files)
    WHERE label IS NOT NULL"""


def _get_field(header: str) -> str:
    return f"fields[list_position(headers, '{header}')]"


def _parse_number(text: str) -> str:
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{decimal_pattern}') AND isfinite(try_cast({text} AS DOUBLE))
        THEN try_cast({text} AS DOUBLE) END"""


def _parse_numeric_fields(headers: dict[str, str]) -> str:
    return ", ".join(
        f"{_parse_number(_get_field(header))} AS {name}"
        for name, header in headers.items()
    )


def _timestamped_lines_sql(pattern: str, header: str, ts_format: str) -> str:
    """Build a query for the lines whose timestamp exactly matches ``ts_format``, parsing it as ``instant``."""
    return f"""
    SELECT *, try_strptime({_get_field(header)}, '{ts_format}') AS instant
    FROM (
        SELECT *, {_split_csv_line("line")} AS fields
        FROM (SELECT file_path, label, headers, unnest(lines) AS line FROM ({_csv_files_sql(pattern)})))
    WHERE len(fields) <= len(headers) AND strftime(instant, '{ts_format}') = {_get_field(header)} AND year(instant) > 0"""


STATION_CSV_INGEST = f"""
SELECT file_path, label AS city, instant AS ts, {_parse_numeric_fields(MEASURE_HEADERS)}
FROM ({_timestamped_lines_sql(STATION_FILE_PATTERN, "Timestamp", "%Y-%m-%d %H:%M:%S")})"""

FIRE_CSV_INGEST = f"""
SELECT file_path, instant::DATE AS acq_date, month(instant)::INT AS month_no,
    {_parse_numeric_fields({"latitude": "latitude", "longitude": "longitude", "frp": "frp"})}
FROM ({_timestamped_lines_sql(FIRE_FILE_PATTERN, "acq_date", "%Y-%m-%d")})"""

_MEASURES = [[name, header] for name, header in MEASURE_HEADERS.items()]

STATION_HEADER_AUDIT = f"""
SELECT file_path, label AS city, list_contains(headers, 'Timestamp') AS has_timestamp,
    list_sort([m[1] FOR m IN {_MEASURES} IF NOT list_contains(headers, m[2])]) AS absent_measures,
    list_sort(list_distinct([h FOR h IN headers IF h NOT IN {("Timestamp", *MEASURE_HEADERS.values())}]))
        AS unknown_headers,
    len(lines) AS data_lines
FROM ({_csv_files_sql(STATION_FILE_PATTERN)})"""

RAW_FILE_DISCOVERY = f"""
SELECT file_path,
    CASE WHEN city IS NOT NULL THEN 'station' WHEN area IS NOT NULL THEN 'fire'
        WHEN gas IN ('HCHO', 'NO2', 'SO2', 'CO') THEN 'raster' ELSE 'other' END AS kind,
    city, if(kind = 'raster', gas, NULL) AS pollutant, if(kind = 'raster', month_text::INT, NULL) AS month_no
FROM (
    SELECT file_path, {_extract_from_file_name(STATION_FILE_PATTERN, 1)} AS city, {_extract_from_file_name(FIRE_FILE_PATTERN, 1)} AS area,
        {_extract_from_file_name(RASTER_FILE_PATTERN, 1)} AS gas, {_extract_from_file_name(RASTER_FILE_PATTERN, 2)} AS month_text
    FROM (SELECT file_path FROM landing_files UNION SELECT file_path FROM raster_strips))"""

RASTER_INGEST = f"""
SELECT file_path, pollutant, month_no, pixel_row, pixel_col, {present("density")} AS density, delivered_at
FROM (
    SELECT *, {_extract_from_file_name(RASTER_FILE_PATTERN, 1)} AS pollutant, {_extract_from_file_name(RASTER_FILE_PATTERN, 2)}::INT AS month_no,
        unnest(samples) AS density, first_col + generate_subscripts(samples, 1) - 1 AS pixel_col
    FROM raster_strips)
JOIN raster_grids USING (pollutant)
WHERE pixel_row BETWEEN 0 AND n_rows - 1 AND pixel_col BETWEEN 0 AND n_cols - 1"""

USABLE_POINTS = f"""
SELECT system_index, (place ->> 1)::DOUBLE AS latitude, (place ->> 0)::DOUBLE AS longitude,
    {present("no2_density")} AS no2_density
FROM (SELECT *, CASE WHEN json_valid(geo) THEN geo -> '$.coordinates' END AS place FROM point_exports)
WHERE json_array_length(place) = 2 AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(place, '$[*]'))"""

POINT_EXPORT_INGEST = f"SELECT latitude, longitude, no2_density FROM ({USABLE_POINTS})"

DISCOVERED_MEASURES_DAILY = f"""
    WITH lines AS MATERIALIZED ({_timestamped_lines_sql(STATION_FILE_PATTERN, "Timestamp", "%Y-%m-%d %H:%M:%S")}),
    numbers AS MATERIALIZED (
        SELECT label AS city, instant::DATE AS obs_date, measure,
            {_parse_number("fields[list_position(headers, measure)]")} AS number
        FROM lines, (SELECT DISTINCT unnest(headers) AS measure FROM lines)
        WHERE measure NOT IN ('', 'Timestamp'))
    SELECT city, obs_date, measure, count(*) AS readings, count(number) AS present, avg(number) AS mean_value
    FROM numbers
    WHERE measure IN (SELECT measure FROM numbers WHERE number IS NOT NULL)
    GROUP BY ALL"""
