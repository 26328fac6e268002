"""Tests for fetching, loading and repairing observations."""

import io
import json
import random
import urllib.error
import urllib.response
from datetime import timedelta

import pytest

from gaugebook import RunClock, schemas
from gaugebook.jobs.fetch import fetch_payloads, read_landed_responses
from gaugebook.jobs.ingest import load_responses, load_row_batches
from gaugebook.jobs.maintenance import repair_keys
from gaugebook.sources import tables
from gaugebook.sources.service import (
    ApiResponse,
    RequestPolicy,
    WeatherService,
    http_service,
)
from tests.compare import assert_rows
from tests.rows import (
    timestamp_at,
    day,
    make_df,
    locations,
    make_observation,
    make_payload,
    make_response,
    make_series,
    make_staged_row,
)


@pytest.fixture
def loaded(spark, store):
    store[tables.OBSERVATIONS].replace(
        make_df(spark, schemas.OBSERVATIONS, make_series("A", 1, [1.0, 2.0, 3.0]))
    )
    return store


def select_highs_with_ingested_at(observations_df):
    return observations_df.select("weather_date", "temp_max", "ingested_at")


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, loaded):
    rows = [
        make_staged_row(5, "A", 2, None),
        make_staged_row(5, "A", 3, 3.0),
        *[make_staged_row(5, "A", 4, 4.0)] * 2,
    ]
    batches_df = make_df(
        spark, schemas.ROW_BATCHES, [*rows, make_staged_row(4, "A", 4, 9.0)]
    )
    expected = [
        (day(1), 1.0, timestamp_at(0)),
        (day(2), None, timestamp_at(5)),
        (day(3), 3.0, timestamp_at(5)),
        *[(day(4), 4.0, timestamp_at(5))] * 2,
    ]
    for _ in range(2):
        assert_rows(
            select_highs_with_ingested_at(load_row_batches(loaded, batches_df)),
            expected,
        )


def test_batched_load_matches_sequential_upserts(spark, store):
    rng = random.Random(4)
    runs = {
        run: [
            (rng.choice("ABab"), rng.randrange(80, 100), rng.choice([None, 1.0, 2.0]))
            for _ in range(30)
        ]
        for run in range(12)
    }
    expected = []
    for run, rows in runs.items():
        keys = {(name, day(offset)) for name, offset, _ in rows}
        expected = [row for row in expected if row[:2] not in keys]
        expected += [
            (name, day(offset), high, timestamp_at(run)) for name, offset, high in rows
        ]

    for batch_runs in (range(5), range(5, 12)):
        rows = [make_staged_row(run, *row) for run in batch_runs for row in runs[run]]
        observations_df = load_row_batches(
            store, make_df(spark, schemas.ROW_BATCHES, rng.sample(rows, len(rows)))
        )
    assert_rows(
        observations_df.select(
            "location_name", "weather_date", "temp_max", "ingested_at"
        ),
        expected,
    )


def test_null_key_rejects_entire_run(spark, loaded):
    rows = [make_staged_row(5, "A", 1, 9.0), make_staged_row(5, None, 1, 9.0)]
    load_row_batches(loaded, make_df(spark, schemas.ROW_BATCHES, rows))
    assert loaded[tables.OBSERVATIONS].version() == 1
    assert_rows(
        loaded[tables.VOIDED_ROW_RUNS].read(), [(timestamp_at(5), "no_name", 1)]
    )


def test_invalid_response_rejects_run_unless_partial_loads_are_allowed(spark, loaded):
    responses = [
        make_response(1, 5, "A", make_payload(1, [10.0])),
        make_response(2, 6, "A", make_payload(2, [20.0])),
        make_response(3, 6, "B", "busy", http_status=503),
    ]
    landed_df = make_df(spark, schemas.RESPONSES, responses)
    assert_rows(
        load_responses(loaded, landed_df).select("temp_max"), [(10.0,), (2.0,), (3.0,)]
    )
    assert_rows(
        loaded[tables.VOIDED_FETCH_RUNS].read(), [(timestamp_at(6), "http_error", 1)]
    )
    assert_rows(
        load_responses(loaded, landed_df, whole_runs=False).select("temp_max"),
        [(10.0,), (20.0,), (3.0,)],
    )
    rejected_df = loaded[tables.REJECTED_RESPONSES].read()
    assert_rows(
        rejected_df.select("response_id", "payload", "reason"),
        [(3, "busy", "http_error")],
    )


def test_repair_keys_deduplicates_and_archives_removed_rows(spark, store):
    latest_row = make_observation("A", 1, None, ingested_at=timestamp_at(2))
    rows = [
        latest_row,
        latest_row,
        latest_row,
        make_observation("A", 1, 5.0),
        make_observation("a", 1, 7.0),
    ]
    store[tables.OBSERVATIONS].replace(make_df(spark, schemas.OBSERVATIONS, rows))
    assert_rows(
        repair_keys(store).select("temp_max", "rows_removed"), [(None, 3), (7.0, 0)]
    )
    assert_rows(
        repair_keys(store).select("temp_max", "rows_removed"), [(None, 0), (7.0, 0)]
    )
    assert_rows(
        store[tables.REMOVED_OBSERVATIONS].read().select("temp_max", "copies"),
        [(None, 2), (5.0, 1)],
    )
    assert "rows_removed" not in store[tables.OBSERVATIONS].read().columns


def test_fetch_retries_lands_responses_and_records_failures(spark, store):
    body = make_payload(1, [4.0])
    requested_urls = set()

    # Fake API: latitude 1 succeeds immediately, 2 succeeds on retry, 3 always returns 503, 4 always times out.
    def fake_urlopen(url, timeout):
        assert timeout == 30
        is_retry = url in requested_urls
        requested_urls.add(url)
        if "latitude=4" in url:
            raise TimeoutError
        if "latitude=3" in url or ("latitude=2" in url and not is_retry):
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"busy"))
        return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, 200)

    locations_df = make_df(
        spark,
        schemas.LOCATIONS,
        [(n, f"site {n}", str(n), "0") for n in (1, 2, 3, 4, 95)],
    )
    service = http_service(fake_urlopen)
    clock = RunClock.for_day(day(1))
    policy = RequestPolicy(pause_seconds=0, tasks=2)
    for _ in range(2):
        landed_df = fetch_payloads(
            store,
            locations_df,
            service,
            "https://weather.example",
            clock,
            policy=policy,
        )
        assert_rows(
            landed_df.select(
                "location_id", "attempts", "succeeded", "http_status", "payload"
            ),
            [
                (1, 1, True, 200, body),
                (2, 2, True, 200, body),
                (3, 3, False, 503, "busy"),
                (4, 3, False, None, None),
            ],
        )
    failures_df = store[tables.FETCH_FAILURES].read().select("location_id", "reason")
    assert_rows(
        failures_df, [(3, "http_error"), (4, "timeout"), (95, "bad_coordinate")]
    )
    observations_df = load_responses(
        store, read_landed_responses(store, day(1), day(1)), whole_runs=False
    )
    assert_rows(
        observations_df.select("location_name", "temp_max"),
        [("site 1", 4.0), ("site 2", 4.0)],
    )


def test_backfill_fills_historical_gaps(spark, store):
    def fake_fetch(request, _attempt, _timeout_seconds):
        start_date = request["start_date"]
        end_date = request["end_date"]
        dates = [
            (start_date + timedelta(days=offset)).isoformat()
            for offset in range((end_date - start_date).days + 1)
        ]
        return ApiResponse(200, json.dumps({"daily": {"time": dates}}))

    store[tables.OBSERVATIONS].replace(
        make_df(spark, schemas.OBSERVATIONS, [make_observation("A", -5, 1.0)])
    )
    clock = RunClock.for_day(day(70))
    url = "https://weather.example"
    landed_df = fetch_payloads(
        store,
        locations(spark, "A"),
        WeatherService(fake_fetch),
        url,
        clock,
        backfill=True,
    )
    assert_rows(landed_df.select("start_date"), [(day(-4),), (day(1),), (day(10),)])
    observations_df = load_responses(
        store, read_landed_responses(store, day(70), day(70))
    )
    assert_rows(
        observations_df.select("weather_date"),
        [(day(offset),) for offset in range(-5, 71)],
    )
