"""Tests for the daily pipeline: restarts, recovery, setup and catch-up."""

import pytest

from gaugebook import ForecastSettings, RunClock, Store, schemas
from gaugebook.jobs.daily import (
    RunJournal,
    Stage,
    run_catch_up,
    recover,
    run_day,
    set_up,
)
from gaugebook.jobs.forecast import issue_forecasts, merge_forecast_batches
from gaugebook.jobs.ingest import load_responses
from gaugebook.jobs.transform import QualityGateError, take_snapshot
from gaugebook.sources import tables
from tests.compare import assert_rows, collect_rows
from tests.rows import (
    timestamp_at,
    day,
    make_forecast,
    make_df,
    locations,
    make_payload,
    make_response,
)

ONE_DAY_FORECAST = ForecastSettings(horizon_days=1)


@pytest.fixture
def responses(spark):
    return make_df(
        spark,
        schemas.RESPONSES,
        [make_response(1, 2, "A", make_payload(1, [10.0, 12.0]))],
    )


def read_snapshot_versions(store):
    return (
        store[tables.SNAPSHOT]
        .read()
        .select("forecast_date", "predicted_temp_max", "valid_from", "valid_to")
    )


def test_restart_skips_completed_stages_and_reuses_original_clock(
    spark, store, responses
):
    locations_df = locations(spark, "A")
    run_day(
        store,
        locations_df,
        responses,
        RunClock(day(2), timestamp_at(2, hour=6)),
        ONE_DAY_FORECAST,
        stop_after=Stage.INGEST,
    )
    assert store[tables.FORECASTS].version() == 0
    run_day(
        store,
        locations_df,
        responses,
        RunClock(day(2), timestamp_at(2, hour=9)),
        ONE_DAY_FORECAST,
    )
    assert store[tables.OBSERVATIONS].version() == 1
    assert_rows(
        read_snapshot_versions(store), [(day(3), 11.0, timestamp_at(2, hour=6), None)]
    )


def test_stages_are_idempotent_after_crash_before_journal_write(
    spark, store, responses, monkeypatch
):
    crashed_stages = set()
    original_finish = RunJournal.finish

    def crash_once(journal, stage):
        if stage not in crashed_stages:
            crashed_stages.add(stage)
            raise InterruptedError
        original_finish(journal, stage)

    monkeypatch.setattr(RunJournal, "finish", crash_once)
    for hour, _ in enumerate(Stage):
        with pytest.raises(InterruptedError):
            run_day(
                store,
                locations(spark, "A"),
                responses,
                RunClock(day(2), timestamp_at(2, hour)),
                ONE_DAY_FORECAST,
            )
    run_day(
        store,
        locations(spark, "A"),
        responses,
        RunClock.for_day(day(2)),
        ONE_DAY_FORECAST,
    )
    assert_rows(
        store[tables.MART].read().select("temp_max"), [(10.0,), (12.0,), (11.0,)]
    )
    assert_rows(read_snapshot_versions(store), [(day(3), 11.0, timestamp_at(2), None)])


def test_quality_gate_checks_forecasts_merged_before_resume(spark, store, responses):
    clock = RunClock.for_day(day(2))
    run_day(
        store,
        locations(spark, "A"),
        responses,
        clock,
        ONE_DAY_FORECAST,
        stop_after=Stage.TESTS,
    )
    merge_forecast_batches(
        store,
        make_df(spark, schemas.FORECAST_BATCHES, [make_forecast("A", 9, None, 3)]),
    )
    with pytest.raises(QualityGateError):
        run_day(store, locations(spark, "A"), responses, clock, ONE_DAY_FORECAST)
    assert store[tables.SNAPSHOT].version() == 0


def test_recovery_matches_daily_runs_and_is_idempotent(
    spark, store, responses, tmp_path
):
    later_responses = make_df(
        spark,
        schemas.RESPONSES,
        [
            make_response(2, 4, "A", make_payload(2, [20.0, 30.0])),
            make_response(3, 4, "A", "{"),
        ],
    )
    locations_df = locations(spark, "A", "new")
    settings = ForecastSettings(horizon_days=3)
    # Timestamps fall before, between and after the missed days, both on keys those runs forecast and on other keys.
    snapshot_rows = [
        make_forecast("A", 3, 1.0, 1),
        make_forecast("A", 4, 1.0, 3),
        make_forecast("new", 4, 1.0, 9),
    ]
    forecast_rows = [
        make_forecast("A", 5, 2.0, 9),
        make_forecast("A", 6, 2.0, 1),
        make_forecast("new", 6, 2.0, 9),
        make_forecast("B", 1, 2.0, 1),
    ]
    reference_store = Store(spark, str(tmp_path / "by day"))
    for target_store in (store, reference_store):
        take_snapshot(target_store, make_df(spark, schemas.FORECASTS, snapshot_rows))
        target_store[tables.FORECASTS].replace(
            make_df(spark, schemas.FORECASTS, forecast_rows * 2)
        )
    for day_number, daily_responses in ((2, responses), (4, later_responses)):
        load_responses(reference_store, daily_responses, whole_runs=False)
        take_snapshot(
            reference_store,
            issue_forecasts(
                reference_store,
                locations_df,
                RunClock.for_day(day(day_number)),
                settings,
            ),
        )

    for _ in range(2):
        recover(store, locations_df, responses.unionByName(later_responses), settings)
        for spec in (tables.OBSERVATIONS, tables.FORECASTS, tables.SNAPSHOT):
            assert_rows(store[spec].read(), collect_rows(reference_store[spec].read()))
    assert (
        store[tables.MART].read().count() == 3 + store[tables.FORECASTS].read().count()
    )
    assert store[tables.TEST_REPORT].read().count() == 5


def test_setup_is_idempotent(spark, store, responses):
    for _ in range(2):
        final = set_up(
            store,
            locations(spark, "A", "B"),
            responses,
            RunClock.for_day(day(2)),
            ONE_DAY_FORECAST,
        )
        assert_rows(
            final.select("location_name", "weather_date", "temp_max", "is_forecast"),
            [
                ("A", day(1), 10.0, False),
                ("A", day(2), 12.0, False),
                ("A", day(3), 11.0, True),
                ("B", day(2), 0, True),
            ],
        )


def test_catch_up_does_not_leak_future_data_even_on_rerun(spark, store, responses):
    later_responses = [
        make_response(2, 4, "A", make_payload(2, [20.0, 30.0])),
        make_response(3, 4, "A", None, http_status=None),
    ]
    all_responses = responses.unionByName(
        make_df(spark, schemas.RESPONSES, later_responses)
    )
    for _ in range(2):
        forecasts = run_catch_up(
            store, locations(spark, "A"), all_responses, ONE_DAY_FORECAST
        )
        assert_rows(
            forecasts.select("as_of", "predicted_temp_max"),
            [(day(2), 11.0), (day(4), 20.0)],
        )
    assert_rows(
        store[tables.OBSERVATIONS].read().select("temp_max"),
        [(10.0,), (20.0,), (30.0,)],
    )
    assert_rows(
        store[tables.REJECTED_RESPONSES].read().select("reason"), [("timeout",)]
    )
