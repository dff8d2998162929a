"""Geospatial helpers: GeoJSON point parsing and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_ENVELOPE_SCHEMA = "items array<struct<coordinates: array<double>>>, complete boolean, _corrupt_record string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def geojson_position(geo: Column) -> Column:
    """Parse ``[longitude, latitude]`` from a well-formed GeoJSON object with exactly two coordinates, else null.

    Spark's JSON parser stops after the first value and returns partial results on error. To detect malformed input,
    the text is wrapped in an envelope whose trailing sentinel field is only reached if everything before it is valid.
    """
    wrapped = F.concat(F.lit('{"items":['), geo, F.lit('],"complete":true}'))

    def extract_position(envelope: Column) -> Column:
        coordinates = F.get(envelope["items"], 0)["coordinates"]
        is_valid = (
            envelope["complete"]
            & envelope["_corrupt_record"].isNull()
            & (F.size(envelope["items"]) == 1)
        )
        is_finite = F.forall(coordinates, lambda degrees: F.abs(degrees) < float("inf"))
        return F.when(is_valid & (F.size(coordinates) == 2) & is_finite, coordinates)

    # Bind the envelope to a lambda variable so the JSON is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_position,
    )[0]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))
