"""Parsing and validation of the configured location lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exists, lit, posexplode, when

from gaugebook.functions.geo import MAX_LATITUDE, MAX_LONGITUDE
from gaugebook.functions.text import parse_degrees, parse_json

# Coordinates are read as strings, because the lists contain both JSON numbers and quoted numbers.
_LOCATION_LIST_SCHEMA = "array<struct<name: string, lat: string, lon: string>>"


def parse_location_lists(location_lists: DataFrame) -> DataFrame:
    """Parse the lists into one typed row per entry, with any validation error in ``problem``.

    Input that is not a JSON array of objects produces a single ``bad_list`` row with ``entry_no`` 0.
    """
    parsed = location_lists.select(
        "list_id",
        parse_json(col("locations_json"), _LOCATION_LIST_SCHEMA).alias("entries"),
    )
    is_malformed = col("entries").isNull() | exists(
        "entries", lambda entry: entry.isNull()
    )
    entries = parsed.select(
        "list_id",
        is_malformed.alias("is_bad"),
        posexplode(
            when(is_malformed, array(lit(None))).otherwise(col("entries"))
        ).alias("place", "entry"),
    ).withColumns(_parse_coordinates(col("entry.lat"), col("entry.lon")))
    validation_error = (
        when(col("is_bad"), "bad_list")
        .when(col("entry.name").isNull(), "no_name")
        .when(~_has_coordinates(), "bad_coordinate")
    )
    return entries.select(
        "list_id",
        when(col("is_bad"), 0).otherwise(col("place") + 1).alias("entry_no"),
        col("entry.name").alias("location_name"),
        "latitude",
        "longitude",
        validation_error.alias("problem"),
    )


def get_valid_entries(locations: DataFrame) -> DataFrame:
    """Return entries whose ``lat`` and ``lon`` are valid degrees, parsed into ``latitude`` and ``longitude``."""
    return locations.withColumns(_parse_coordinates(col("lat"), col("lon"))).filter(
        _has_coordinates()
    )


def get_invalid_entries(locations: DataFrame) -> DataFrame:
    """Return entries with missing or invalid coordinates, for which no request can be built."""
    return locations.withColumns(_parse_coordinates(col("lat"), col("lon"))).filter(
        ~_has_coordinates()
    )


def get_configured_names(locations: DataFrame) -> DataFrame:
    """Return the distinct non-null location names."""
    return locations.select("location_name").dropna().distinct()


def _parse_coordinates(lat: Column, lon: Column) -> dict[str, Column]:
    return {
        "latitude": parse_degrees(lat, MAX_LATITUDE),
        "longitude": parse_degrees(lon, MAX_LONGITUDE),
    }


def _has_coordinates() -> Column:
    return col("latitude").isNotNull() & col("longitude").isNotNull()
