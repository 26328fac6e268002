"""Test how the streaming jobs handle late-arriving data, revisions, late duplicates and crash recovery."""

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugebook import ForecastSettings, schemas
from gaugebook.sources import tables
from gaugebook.sources.store import Table
from gaugebook.streaming import changes, forecasts, observations, responses
from gaugebook.streaming.landing import TriggerSettings
from tests.compare import assert_rows
from tests.rows import (
    make_arrow_table,
    timestamp_at,
    day,
    make_forecast,
    make_df,
    make_observation,
    make_payload,
    make_response,
    make_staged_row,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes rows to a new file in a landing directory and returns the directory path."""

    def write_landing_file(schema, rows, subdir="landing"):
        (tmp_path / subdir).mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(schema, rows), tmp_path / "unfinished")
        (tmp_path / "unfinished").rename(
            tmp_path / subdir / f"{uuid.uuid4().hex}.parquet"
        )
        return str(tmp_path / subdir)

    return write_landing_file


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a helper that crashes a job right after it commits to the given table, then restarts it."""

    def inject_crash(write, spec):
        def write_and_crash(table, df):
            result = write(table, df)
            if table.path.endswith(f"/{spec.name}"):
                raise InterruptedError("crash made up for the test")
            return result

        return write_and_crash

    def crash_and_restart(start_query, spec):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "replace", inject_crash(Table.replace, spec))
            patch.setattr(Table, "append", inject_crash(Table.append, spec))
            with pytest.raises(StreamingQueryException, match="crash made up"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_ingest_keeps_all_rows_from_latest_run_per_key(
    spark, store, land, run_with_crash
):
    existing_rows = [
        make_observation("A", 1, 0.0, ingested_at=timestamp_at(99)),
        make_observation("A", 3, 3.0),
    ]
    store[tables.OBSERVATIONS].replace(
        make_df(spark, schemas.OBSERVATIONS, existing_rows)
    )
    latest = make_response(1, 6, "A", make_payload(1, [60.0]))
    malformed = make_response(2, 6, "A", "{")
    landing_dir = land(schemas.RESPONSES, [latest, malformed])
    run_with_crash(
        lambda: responses.start_ingest(store, landing_dir), tables.OBSERVATIONS
    )

    same_run = make_response(3, 6, "A", make_payload(1, [60.0]))
    older_run = make_response(4, 5, "A", make_payload(1, [50.0, 51.0]))
    land(schemas.RESPONSES, [latest, malformed, same_run, older_run])
    responses.start_ingest(store, landing_dir).awaitTermination()
    assert_rows(
        store[tables.OBSERVATIONS].read().select("weather_date", "temp_max"),
        [(day(1), 60.0), (day(1), 60.0), (day(2), 51.0), (day(3), 3.0)],
    )
    assert_rows(
        store[tables.REJECTED_RESPONSES].read().select("response_id", "reason"),
        [(2, "bad_json")],
    )


def test_small_batch_is_visible_immediately_and_merged_with_next_batch(
    spark, store, land
):
    store[tables.OBSERVATIONS].replace(
        make_df(
            spark,
            schemas.OBSERVATIONS,
            [make_observation("A", n, 0.0) for n in range(4)],
        )
    )
    landing_dir = land(
        schemas.RESPONSES, [make_response(1, 5, "A", make_payload(1, [1.0]))]
    )
    responses.start_ingest(store, landing_dir, max_copies=2).awaitTermination()
    assert store[tables.OBSERVATIONS].version() == 1
    assert_rows(
        responses.read_live_observations(store).select("temp_max"),
        [(0.0,)] * 3 + [(1.0,)],
    )

    land(schemas.RESPONSES, [make_response(2, 5, "A", make_payload(2, [2.0]))])
    responses.start_ingest(store, landing_dir, max_copies=2).awaitTermination()
    assert_rows(
        store[tables.OBSERVATIONS].read().select("temp_max"),
        [(0.0,), (0.0,), (1.0,), (2.0,)],
    )
    assert store[responses.PENDING_DAYS].read().isEmpty()


def test_fetch_health_deduplicates_redelivered_responses(store, land, run_with_crash):
    first_response = make_response(1, 1, "A", "é")
    landing_dir = land(
        schemas.RESPONSES,
        [first_response, make_response(2, 1, "A", None, http_status=None)],
    )
    slow_response = make_response(
        3,
        1,
        "A",
        "x",
        http_status=429,
        fetched_at=timestamp_at(1, hour=1) + timedelta(seconds=59.5),
    )
    land(
        schemas.RESPONSES,
        [first_response, slow_response, make_response(4, 2, "A", "", http_status=500)],
    )
    run_with_crash(
        lambda: responses.start_fetch_health(
            store, landing_dir, TriggerSettings(max_files=1)
        ),
        responses.FETCH_HEALTH.spec,
    )
    assert_rows(
        responses.read_fetch_health(store),
        [
            (timestamp_at(1, hour=1), 3, 1, 1, 0, 3, 3659.5),
            (timestamp_at(2, hour=1), 1, 0, 0, 1, 0, 3600.0),
        ],
    )


def test_live_forecasts_apply_revisions_and_expire_old_days(
    store, land, run_with_crash, monkeypatch
):
    def start_query():
        return observations.start_live_forecasts(
            store, landing_dir, settings=ForecastSettings(horizon_days=1)
        )

    monkeypatch.setattr(changes, "FIRST_COMPACTION", 2)
    initial_rows = [
        make_staged_row(5, "A", offset, high)
        for offset, high in enumerate([1.0, 90.0, 2.0, 7.0])
    ]
    landing_dir = land(
        schemas.ROW_BATCHES, [*initial_rows, make_staged_row(5, "B", 1, None)]
    )
    start_query().awaitTermination()
    unchanged_forecast = ("B", day(2), 0.0, 0, day(1))
    assert_rows(
        observations.read_live_forecasts(store),
        [("A", day(4), 25.0, 4, day(3)), unchanged_forecast],
    )

    land(
        schemas.ROW_BATCHES,
        [
            make_staged_row(6, "A", 3, None),
            make_staged_row(4, "A", 2, 99.0),
            make_staged_row(6, "A", 62, 4.0),
        ],
    )
    run_with_crash(start_query, observations.LIVE_FORECASTS.spec)
    expected = [("A", day(63), 3.0, 2, day(62)), unchanged_forecast]
    assert_rows(observations.read_live_forecasts(store), expected)

    land(schemas.ROW_BATCHES, [make_staged_row(7, "A", 1, 50.0)])
    start_query().awaitTermination()
    assert_rows(
        store[observations.LIVE_FORECASTS.spec].read().drop("step_no", "batch_id"),
        expected,
    )


def test_swing_alert_is_retracted_when_late_data_invalidates_it(
    store, land, run_with_crash
):
    initial_rows = [
        make_staged_row(1, name, offset, high)
        for name in "AB"
        for offset, high in [(1, 1), (200, 3)]
    ]
    landing_dir = land(schemas.ROW_BATCHES, initial_rows)
    observations.start_swing_alerts(store, landing_dir).awaitTermination()
    assert_rows(
        observations.swing_alerts(store),
        [(name, day(200), 3.0, 1.0, 200.0) for name in "AB"],
    )

    land(schemas.ROW_BATCHES, [make_staged_row(2, "A", 100, 4.0)])
    run_with_crash(
        lambda: observations.start_swing_alerts(store, landing_dir),
        observations.SWING_ALERT_DAYS.spec,
    )
    expected = [("A", day(100), 4.0, 1.0, 300.0), ("B", day(200), 3.0, 1.0, 200.0)]
    assert_rows(observations.swing_alerts(store), expected)


def test_late_run_is_inserted_into_history_in_order(store, land, run_with_crash):
    null_key_row = make_forecast(None, 9, 0.0, 1)
    landing_dir = land(
        schemas.FORECAST_BATCHES,
        [make_forecast("A", 9, 1.0, 1), make_forecast("A", 9, 3.0, 3), null_key_row],
    )
    run_with_crash(
        lambda: forecasts.start_live_history(store, landing_dir),
        forecasts.LIVE_HISTORY.spec,
    )
    land(
        schemas.FORECAST_BATCHES,
        [make_forecast("A", 9, 1.0, 2), make_forecast("A", 9, 4.0, 3), null_key_row],
    )
    forecasts.start_live_history(store, landing_dir).awaitTermination()
    assert_rows(
        forecasts.read_live_history(store).select(
            "predicted_temp_max", "valid_from", "valid_to"
        ),
        [
            (1.0, timestamp_at(1), timestamp_at(2)),
            (1.0, timestamp_at(2), timestamp_at(3)),
            (4.0, timestamp_at(3), None),
        ],
    )
    assert store[forecasts.REJECTED_FORECASTS].read().count() == 2


def test_running_query_updates_scores_when_either_input_changes(store, land):
    def process_and_read_errors():
        query.processAllAvailable()
        return forecasts.read_forecast_scores(store).select(
            "forecast_date", "forecast_error"
        )

    forecasts_dir = land(
        schemas.FORECAST_BATCHES,
        [make_forecast("A", 1, 10.0, 0), make_forecast("A", 3, 10.0, 0)],
        "forecasts",
    )
    observations_dir = land(
        schemas.ROW_BATCHES,
        [make_staged_row(5, "A", 2, 8.0), make_staged_row(5, "A", 3, 7.0)],
    )
    query = forecasts.start_scoring(
        store, forecasts_dir, observations_dir, TriggerSettings(interval="1 second")
    )
    try:
        assert_rows(process_and_read_errors(), [(day(3), 3.0)])
        land(schemas.FORECAST_BATCHES, [make_forecast("A", 2, 10.0, 0)], "forecasts")
        land(
            schemas.ROW_BATCHES,
            [make_staged_row(6, "A", 1, 9.0), make_staged_row(6, "A", 3, None)],
        )
        assert_rows(process_and_read_errors(), [(day(1), 1.0), (day(2), 2.0)])
    finally:
        query.stop()
