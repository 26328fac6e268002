"""Decoding of weather service responses into daily rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    floor,
    get,
    get_json_object,
    least,
    lit,
    octet_length,
    posexplode,
    schema_of_variant,
    transform,
    try_parse_json,
    when,
)

from gaugebook.functions.dates import parse_day
from gaugebook.functions.text import parse_json
from gaugebook.operators.skew import deduplicate_wide_rows
from gaugebook.schemas import METRICS, SERVICE_FIELDS

MIN_HTTP_ERROR_STATUS = 400

# Approximate sort memory per daily row. Tasks are sized in rows, so this converts payload bytes to a row weight.
ROW_BYTES = 100

_METRIC_ARRAYS = ", ".join(
    f"{field}: array<double>" for field in SERVICE_FIELDS.values()
)
PAYLOAD_SCHEMA = f"struct<daily: struct<time: array<string>, {_METRIC_ARRAYS}>>"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse each into a ``days`` array and one parallel array per metric.

    ``reason`` holds the rejection reason and is null for valid responses. Only rejected responses
    keep their ``payload``, which makes the result cheap to cache.
    """
    row_weight = 1 + floor(coalesce(octet_length("payload"), lit(0)) / ROW_BYTES)
    deduplicated = deduplicate_wide_rows(responses, "response_id", row_weight)
    parsed = deduplicated.withColumn("body", parse_json(col("payload"), PAYLOAD_SCHEMA))
    daily = col("body.daily")
    return (
        parsed.withColumns(
            {metric: daily[field] for metric, field in SERVICE_FIELDS.items()}
        )
        .withColumn("days", transform(daily["time"], parse_day))
        .withColumn("reason", _reject_reason())
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .drop("body")
    )


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their payload and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).drop("days", *METRICS)


def explode_daily_rows(decoded: DataFrame) -> DataFrame:
    """Explode valid responses into one row per day. Name and coordinates come from the request, not the payload."""
    exploded = decoded.filter(col("reason").isNull()).select(
        "*", posexplode("days").alias("place", "weather_date")
    )
    return exploded.select(
        "response_id",
        (col("place") + 1).alias("day_no"),
        "run_ts",
        "location_name",
        "latitude",
        "longitude",
        "weather_date",
        *[get(metric, "place").alias(metric) for metric in METRICS],
    )


def http_failure_reason() -> Column:
    """Return ``timeout`` or ``http_error`` if ``http_status`` indicates a failed request, otherwise null."""
    status = col("http_status")
    return when(status.isNull(), "timeout").when(
        status >= MIN_HTTP_ERROR_STATUS, "http_error"
    )


def _reject_reason() -> Column:
    min_array_size = least(*[array_size(metric) for metric in METRICS])
    has_invalid_date = exists("days", lambda day: day.isNull())
    # Spark coerces any JSON value to a string. Only JSON strings can parse as dates, so only failures are type-checked.
    time_type = schema_of_variant(
        try_parse_json(get_json_object("payload", "$.daily.time"))
    )
    has_non_string = ~time_type.isin("ARRAY<STRING>", "ARRAY<VOID>").eqNullSafe(True)
    return (
        http_failure_reason()
        .when(col("location_name").isNull(), "no_name")
        .when(col("body").isNull() | (has_invalid_date & has_non_string), "bad_json")
        .when(min_array_size < array_size("days"), "short_array")
        .when(has_invalid_date, "bad_date")
    )
