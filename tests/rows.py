"""Helpers for building test data. All names, readings and payloads are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugebook import schemas


def day(day_number):
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=day_number)


def timestamp_at(day_number, hour=0):
    return datetime(2025, 12, 31, hour) + timedelta(days=day_number)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def locations(spark, *names):
    return make_df(
        spark,
        schemas.LOCATIONS,
        [(location_id, name, "1", "2") for location_id, name in enumerate(names)],
    )


def make_observation(name, day_number, high, **overrides):
    return {
        "location_name": name,
        "weather_date": day(day_number),
        "temp_max": high,
        "ingested_at": timestamp_at(0),
        **overrides,
    }


def make_series(name, first_day, highs):
    return [
        make_observation(name, day_number, high)
        for day_number, high in enumerate(highs, start=first_day)
    ]


def make_staged_row(run_day, name, day_number, high):
    return {
        "run_ts": timestamp_at(run_day),
        "location_name": name,
        "date_text": day(day_number).isoformat(),
        "temp_max": high,
    }


def make_forecast(name, day_number, prediction, run_day):
    """Build a row compatible with both the stored and staged forecast schemas."""
    key = {"location_name": name, "forecast_date": day(day_number)}
    return {
        **key,
        "predicted_temp_max": prediction,
        "created_at": timestamp_at(run_day),
        "run_ts": timestamp_at(run_day),
    }


def make_payload(first_day, highs):
    dates = [
        day(day_number).isoformat()
        for day_number in range(first_day, first_day + len(highs))
    ]
    return json.dumps({"daily": {"time": dates, "temperature_2m_max": highs}})


def make_response(response_id, run_day, name, body, **overrides):
    return {
        "response_id": response_id,
        "location_id": 0,
        "location_name": name,
        "latitude": 1.0,
        "longitude": 2.0,
        "run_ts": timestamp_at(run_day),
        "fetched_at": timestamp_at(run_day, hour=1),
        "http_status": 200,
        "payload": body,
        **overrides,
    }
