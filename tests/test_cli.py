"""Tests that each CLI command runs its job with the given options."""

import pyarrow.parquet as pq
import pytest

from gaugebook import cli, schemas
from gaugebook.sources import tables
from gaugebook.sources.service import ApiResponse, WeatherService
from gaugebook.streaming import forecasts, observations
from tests.compare import assert_rows
from tests.rows import (
    make_arrow_table,
    timestamp_at,
    day,
    make_forecast,
    make_payload,
    make_response,
    make_staged_row,
)


@pytest.fixture
def run(store):
    return lambda *args: cli.main([*args, "--store", store.root])


@pytest.fixture
def parquet(spark, tmp_path):
    def write_parquet(name, schema, rows):
        (tmp_path / name).mkdir()
        pq.write_table(make_arrow_table(schema, rows), tmp_path / name / "rows.parquet")
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def locations(tmp_path):
    (tmp_path / "locations.json").write_text('[{"name": "A", "lat": 1, "lon": 2}]')
    return ["--locations", str(tmp_path / "locations.json")]


def test_daily_exit_code_reports_quality_gate_failure(store, run, parquet, locations):
    responses_path = parquet(
        "responses",
        schemas.RESPONSES,
        [make_response(1, 2, "A", make_payload(1, [1.0, 3.0]))],
    )
    options = [
        "--responses",
        responses_path,
        "--as-of",
        "2026-01-02",
        "--horizon-days",
        "1",
        "--target",
        "TEMP_MAX",
    ]
    assert run("daily", *locations, *options) == cli.QUALITY_GATE_EXIT_CODE
    assert store[tables.SNAPSHOT].version() == 0

    assert (
        run("transform", "--gate", "report-only")
        == run("repair-snapshot")
        == run("compact-snapshot")
        == 0
    )
    history = store[tables.COMPACT_SNAPSHOT].read()
    assert_rows(
        history.select("forecast_date", "predicted_temp_max", "valid_from"),
        [(day(3), 2.0, timestamp_at(2, hour=12))],
    )

    run(
        "refresh-mart",
        "--batches",
        parquet("rows", schemas.ROW_BATCHES, [make_staged_row(3, "A", 2, 1.5)]),
    )
    assert_rows(store[tables.MART].read().select("temp_max"), [(1.0,), (1.5,), (2.0,)])


def test_load_commands_use_fetched_responses(store, run, locations, monkeypatch):
    body = make_payload(1, [4.0, 6.0])
    monkeypatch.setattr(
        cli, "http_service", lambda: WeatherService(lambda *_: ApiResponse(200, body))
    )
    run(
        "fetch",
        *locations,
        "--as-of",
        "2026-01-02",
        "--base-url",
        "https://weather.example",
        "--tasks",
        "1"
    )
    run("ingest", "--as-of", "2026-01-01")
    assert store[tables.OBSERVATIONS].read().isEmpty()

    run("setup", *locations, "--as-of", "2026-01-02", "--horizon-days", "1")
    assert_rows(store[tables.FINAL].read().select("temp_max"), [(4.0,), (6.0,), (5.0,)])
    run(
        "catch-up",
        *locations,
        "--since",
        "2026-01-02",
        "--horizon-days",
        "1",
        "--window",
        "1"
    )
    assert_rows(
        store[tables.ISSUED_FORECASTS].read().select("as_of", "predicted_temp_max"),
        [(day(2), 6.0)],
    )
    run("recover", *locations, "--since", "2026-01-02")
    assert_rows(store[tables.SNAPSHOT].read().select("predicted_temp_max"), [(6.0,)])
    run(
        "backfill",
        *locations,
        "--as-of",
        "2026-01-03",
        "--base-url",
        "https://weather.example",
        "--tasks",
        "1"
    )
    assert_rows(
        store[tables.REMAINING_GAPS].read(), [("A", day(3), day(3), 1, "in_lookback")]
    )


def test_batch_and_streaming_commands_process_staged_input(
    store, run, parquet, locations
):
    rows_path = parquet(
        "rows",
        schemas.ROW_BATCHES,
        [make_staged_row(3, "A", 1, 1.0), *[make_staged_row(3, "A", 2, 3.0)] * 2],
    )
    forecasts_path = parquet(
        "issues", schemas.FORECAST_BATCHES, [make_forecast("A", 2, 9.0, 1)]
    )
    run("load-rows", "--batches", rows_path)
    assert (
        run("repair-keys")
        == run("load-pending")
        == run("merge-spellings", *locations)
        == 0
    )
    run("merge-forecasts", "--batches", forecasts_path)
    run("forecast", *locations, "--as-of", "2026-01-02", "--horizon-days", "1")
    assert_rows(
        store[tables.FINAL].read().select("temp_max"), [(1.0,), (3.0,), (9.0,), (2.0,)]
    )

    run("stream", "swing-alerts", "--landing", rows_path)
    assert_rows(observations.swing_alerts(store).select("pct_change"), [(200.0,)])
    run("stream-scores", "--landing", rows_path, "--forecast-landing", forecasts_path)
    assert_rows(
        forecasts.read_forecast_scores(store).select("forecast_error"), [(6.0,)]
    )


def test_query_uses_as_of_date_and_writes_to_output_dir(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "requests")
    assert (
        cli.main(
            [
                "query",
                "request_table",
                "--data",
                sample_dir,
                "--as-of",
                "2026-01-09",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).first().end_date == day(9)
