"""Tests for parsing payloads, location lists and staged rows. The malformed inputs are synthetic."""

import json
import math
from datetime import date

import pytest
from pyspark.errors import PySparkException

from gaugebook import schemas
from gaugebook.operators.cleaning import repair_values
from gaugebook.operators.locations import parse_location_lists, get_valid_entries
from gaugebook.operators.payloads import explode_daily_rows, decode_responses
from gaugebook.operators.requests import build_daily_requests
from gaugebook.operators.staging import normalize_rows
from gaugebook.sources.inputs import read_locations
from tests.compare import assert_rows
from tests.rows import day, make_df, make_observation, make_payload, make_response

TWO_DAYS = ["2026-01-01", "2026-01-02"]


def make_daily_payload(**arrays):
    return json.dumps({"daily": arrays})


REASON_BY_PAYLOAD = {
    "{}": None,
    ' {"daily": null}\n': None,
    '{"corrupt": "x", "complete": false}': None,
    make_daily_payload(): None,
    make_daily_payload(time=None, precipitation_sum=[1]): None,
    make_daily_payload(time=[]): None,
    make_daily_payload(time=TWO_DAYS, temperature_2m_max=None): None,
    make_daily_payload(time=TWO_DAYS[:1] * 2, temperature_2m_max=[1, None, 3]): None,
    None: "bad_json",
    "": "bad_json",
    "  ": "bad_json",
    "null": "bad_json",
    "[{}]": "bad_json",
    "{} trailing": "bad_json",
    "{}}": "bad_json",
    "{}]": "bad_json",
    make_daily_payload(time=TWO_DAYS) + ',"x":1': "bad_json",
    make_daily_payload(time=TWO_DAYS) + ',"complete":true} <html>': "bad_json",
    make_daily_payload(time=[20260301]): "bad_json",
    make_daily_payload(time=[TWO_DAYS[:1]]): "bad_json",
    make_daily_payload(time=[None, True], temperature_2m_max=[]): "bad_json",
    "{'daily': {}}": "bad_json",
    "<html>busy</html>": "bad_json",
    '{"daily": []}': "bad_json",
    make_daily_payload(time=TWO_DAYS)[:-1]: "bad_json",
    make_daily_payload(time="2026-01-01"): "bad_json",
    make_daily_payload(time=TWO_DAYS, temperature_2m_min=["1.5"]): "bad_json",
    make_daily_payload(time=TWO_DAYS, temperature_2m_min=[1, "NaN"]): "bad_json",
    make_daily_payload(time=TWO_DAYS, temperature_2m_min=[1, math.nan]): "bad_json",
    make_daily_payload(time=TWO_DAYS, precipitation_sum=[]): "short_array",
    make_daily_payload(time=["soon", "later"], temperature_2m_mean=[1]): "short_array",
    make_daily_payload(time=[None]): "bad_date",
    make_daily_payload(time=["2026-02-30"]): "bad_date",
    make_daily_payload(time=["2026-1-1"]): "bad_date",
    make_daily_payload(time=["2026-01-01T00:00"]): "bad_date",
    make_daily_payload(time=["2026-01-01\n"]): "bad_date",
}


def test_decoding_assigns_expected_rejection_reasons(spark):
    responses = [
        make_response(response_id, 1, "A", body)
        for response_id, body in enumerate(REASON_BY_PAYLOAD)
    ]
    decoded = decode_responses(make_df(spark, schemas.RESPONSES, responses))
    assert_rows(
        decoded.select("response_id", "reason"), enumerate(REASON_BY_PAYLOAD.values())
    )


def test_http_status_and_name_are_validated_before_payload(spark):
    responses = [
        make_response(response_id, 1, None, "", http_status=status)
        for response_id, status in enumerate([None, 400, 399])
    ]
    decoded = decode_responses(make_df(spark, schemas.RESPONSES, responses))
    assert_rows(
        decoded.select("response_id", "reason"),
        [(0, "timeout"), (1, "http_error"), (2, "no_name")],
    )


def test_metrics_are_matched_to_days_by_position(spark):
    body = json.dumps(
        {
            "latitude": 50,
            "daily": {"temperature_2m_max": [1.5, None, 9], "time": TWO_DAYS},
        }
    )
    responses = [
        make_response(1, 1, "A", body),
        make_response(1, 1, "A", body),
        make_response(2, 1, "B", make_payload(1, [])),
    ]
    daily_rows = explode_daily_rows(
        decode_responses(make_df(spark, schemas.RESPONSES, responses))
    )
    assert_rows(
        daily_rows.select(
            "day_no", "latitude", "weather_date", "temp_max", "precip_mm"
        ),
        [(1, 1.0, day(1), 1.5, None), (2, 1.0, day(2), None, None)],
    )


def test_location_lists_are_parsed_and_invalid_entries_flagged(spark):
    entries = [
        {"name": "Süd", "lat": " +1e1 ", "lon": -180},
        {"lat": 1, "lon": 2},
        {"name": "", "lat": 90.1, "lon": True},
    ]
    invalid_lists = [
        None,
        "",
        "null",
        '{"name": "A"}',
        "[1]",
        "[null]",
        '[{"name": "A"}',
        "[] []",
        '[{}],"x":1',
    ]
    location_lists = make_df(
        spark,
        schemas.LOCATION_LISTS,
        enumerate([json.dumps(entries), "[]", *invalid_lists]),
    )
    expected = [
        (0, 1, "Süd", 10.0, -180.0, None),
        (0, 2, None, 1.0, 2.0, "no_name"),
        (0, 3, "", None, None, "bad_coordinate"),
    ]
    expected += [
        (list_id, 0, None, None, None, "bad_list")
        for list_id in range(2, 2 + len(invalid_lists))
    ]
    assert_rows(parse_location_lists(location_lists), expected)


def test_only_decimal_degree_coordinates_are_valid(spark):
    valid_latitudes = {"90": 90.0, " -.5": -0.5, "5.": 5.0, "+1.5E-1 ": 0.15}
    invalid_latitudes = [
        None,
        "",
        "NaN",
        "Infinity",
        "1d",
        "0x1p1",
        "1,5",
        "\t1",
        "90.0001",
        "1e999",
    ]
    entries = make_df(
        spark,
        schemas.LOCATIONS,
        [(0, "A", text, "0") for text in [*valid_latitudes, *invalid_latitudes]],
    )
    assert_rows(
        get_valid_entries(entries).select("lat", "latitude"), valid_latitudes.items()
    )


def test_request_url_preserves_coordinate_notation(spark):
    entries = make_df(spark, schemas.LOCATIONS, [(1, "A", " +1.50", "2e+1")])
    request = build_daily_requests(
        entries, "https://weather.example//", date(2026, 3, 1), lookback_days=2
    ).first()
    assert request.url == (
        "https://weather.example/v1/forecast?latitude=%2B1.50&longitude=2e%2B1&start_date=2026-02-27"
        "&end_date=2026-03-01&daily=temperature_2m_max&daily=temperature_2m_min&daily=temperature_2m_mean"
        "&daily=precipitation_sum&timezone=UTC"
    )


def test_reads_locations_from_json_file(spark, tmp_path):
    valid_path = tmp_path / "good.json"
    invalid_path = tmp_path / "bad.json"
    valid_path.write_text(
        '[{"name": "A", "lat": 37.25, "lon": "-121.5"},\n {"name": "B"}]'
    )
    invalid_path.write_text('{"name": "A"}')
    assert_rows(
        read_locations(spark, str(valid_path)),
        [(1, "A", "37.25", "-121.5"), (2, "B", None, None)],
    )
    with pytest.raises(PySparkException, match="no JSON list"):
        get_valid_entries(read_locations(spark, str(invalid_path))).collect()


def test_normalize_rows_parses_dates_and_converts_nan_to_null(spark):
    raw_keys = [
        ("A", "2026-01-01T09:00"),
        ("A", " 2026-01-01"),
        ("A", "2026-13-01"),
        ("A", "2026-01"),
        (None, None),
    ]
    rows = [
        {"location_name": name, "date_text": date_text, "temp_max": math.nan}
        for name, date_text in raw_keys
    ]
    assert_rows(
        normalize_rows(make_df(spark, schemas.ROW_BATCHES, rows)).select(
            "weather_date", "temp_max", "problem"
        ),
        [
            (day(1), None, None),
            *[(None, None, "bad_date")] * 3,
            (None, None, "no_name"),
        ],
    )


def test_repairs_only_known_error_patterns(spark):
    cases = [
        ((20.0, 10.0, 15.4), (20.0, 10.0, [])),
        ((0.1, -8.0, -3.6), (0.1, -8.0, [])),
        ((10.0, 20.0, 15.0), (20.0, 10.0, ["swapped_extremes"])),
        ((68.2, 10.0, 15.0), (20.1, 10.0, ["fahrenheit_high"])),
        ((2.1, 10.0, 15.0), (21.0, 10.0, ["slipped_decimal"])),
        ((204.0, 10.0, 15.0), (20.4, 10.0, ["slipped_decimal"])),
        ((-99.9, 10.0, 15.0), (None, 10.0, ["missing_mark"])),
        ((68.2, 10.0, None), (68.2, 10.0, [])),
        ((45.0, 10.0, 15.0), (45.0, 10.0, [])),
        ((math.nan, None, None), (None, None, [])),
    ]
    rows = [
        make_observation("A", n, high, temp_min=low, temp_mean=mean)
        for n, ((high, low, mean), _) in enumerate(cases)
    ]
    repaired = repair_values(make_df(spark, schemas.OBSERVATIONS, rows))
    assert_rows(
        repaired.select("weather_date", "temp_max", "temp_min", "repairs"),
        [(day(n), *expected) for n, (_, expected) in enumerate(cases)],
    )
