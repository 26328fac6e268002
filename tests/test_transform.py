"""Tests for the mart, its data tests, the quality gate and the SCD Type 2 snapshot."""

import hashlib
from datetime import datetime

import pytest

from gaugebook import schemas
from gaugebook.jobs.forecast import merge_forecast_batches
from gaugebook.jobs.ingest import load_row_batches
from gaugebook.jobs.maintenance import refresh_mart
from gaugebook.jobs.transform import (
    GatePolicy,
    QualityGateError,
    publish_mart,
    run_data_tests,
    run_transform,
    take_snapshot,
)
from gaugebook.operators.mart import (
    MOVING_AVERAGE,
    PERCENT_CHANGE,
    build_final,
    build_mart,
    build_staging,
)
from gaugebook.operators.snapshot import (
    find_invalid_histories,
    rebuild_validity_intervals,
)
from gaugebook.operators.staging import get_valid_rows
from gaugebook.operators.upsert import upsert_observations
from gaugebook.sources import tables
from gaugebook.sources.inputs import read_input
from tests.compare import assert_rows, collect_rows
from tests.rows import (
    timestamp_at,
    day,
    make_forecast,
    make_df,
    make_observation,
    make_series,
    make_staged_row,
)

# Day, whether it is a forecast, max temperature, moving average and percent change.
EXPECTED_MART_ROWS = [
    (1, False, 10.0, 10.0, None),
    (2, False, 25.0, 17.5, 150.0),
    (3, False, 0.0, 35 / 3, -100.0),
    (4, False, 5.0, 10.0, None),
    (6, False, None, 10.0, None),
    (7, False, -4.0, 7.2, None),
    (8, False, -2.0, 34 / 6, -50.0),
    (10, False, 2.0, 26 / 6, -200.0),
    (10, True, -7.0, -7.0, None),
    (11, True, -7.0, -7.0, 0.0),
]


@pytest.fixture
def mart(spark):
    rows = [
        ("A", day(day_number), temp_max, None, None, is_forecast, None)
        for day_number, is_forecast, temp_max, *_ in EXPECTED_MART_ROWS
    ]
    return build_mart(make_df(spark, schemas.STAGING, rows))


@pytest.fixture
def one_faulty_series(spark, store):
    observations = [
        *make_series("sound", 1, [10, 11]),
        *make_series("faulty", 1, [1, 3]),
    ]
    store[tables.OBSERVATIONS].replace(
        make_df(spark, schemas.OBSERVATIONS, observations)
    )
    forecasts = [make_forecast("sound", 3, 10.5, 2), make_forecast("faulty", 3, 2.0, 2)]
    store[tables.FORECASTS].replace(make_df(spark, schemas.FORECASTS, forecasts))
    return store


def test_mart_uses_row_based_windows_partitioned_by_forecast_flag(mart):
    assert_rows(
        mart.select(
            "observation_date",
            "is_forecast",
            "temp_max",
            MOVING_AVERAGE,
            PERCENT_CHANGE,
        ),
        [(day(day_number), *rest) for day_number, *rest in EXPECTED_MART_ROWS],
    )


def test_all_data_tests_run_before_quality_gate_raises(store, mart):
    with pytest.raises(QualityGateError) as exc_info:
        run_data_tests(store, mart)
    assert exc_info.value.failures == {
        "not_null_temp_max": 1,
        "pct_change_within_bounds": 1,
    }
    report_df = store[tables.TEST_REPORT].read()
    assert_rows(
        report_df.select("passed", "snapshot_allowed"),
        [(True, False)] * 3 + [(False, False)] * 2,
    )


def test_null_keys_are_published_and_fail_not_null_checks(spark, store):
    published_df = publish_mart(
        store, make_df(spark, schemas.STAGING, [{"temp_max": 1.0}])
    )
    failed_checks_df = (
        run_data_tests(store, published_df, report_only=True)
        .filter("NOT passed")
        .select("check_name")
    )
    assert_rows(
        failed_checks_df,
        [
            ("not_null_location_name",),
            ("not_null_observation_date",),
            ("not_null_is_forecast",),
        ],
    )


def test_quality_gate_failure_leaves_mart_published_and_skips_snapshot(
    spark, one_faulty_series
):
    with pytest.raises(QualityGateError):
        run_transform(one_faulty_series)
    assert (
        one_faulty_series[tables.MART].read().count()
        == spark.table("staging_daily").count()
        == 6
    )
    assert one_faulty_series[tables.SNAPSHOT].version() == 0


def test_forecast_merged_into_existing_store_is_validated_before_snapshot(spark, store):
    store[tables.FORECASTS].replace(
        make_df(spark, schemas.FORECASTS, [make_forecast("A", 3, 10.5, 2)])
    )
    run_transform(store)
    load_row_batches(
        store, make_df(spark, schemas.ROW_BATCHES, [make_staged_row(3, "A", 2, 11.0)])
    )
    merge_forecast_batches(
        store,
        make_df(spark, schemas.FORECAST_BATCHES, [make_forecast("A", 4, None, 3)]),
    )
    with pytest.raises(QualityGateError):
        run_transform(store)
    assert_rows(
        store[tables.MART].read().select("temp_max"), [(10.5,), (11.0,), (None,)]
    )
    assert_rows(store[tables.SNAPSHOT].read().select("predicted_temp_max"), [(10.5,)])


def test_per_location_policy_snapshots_valid_locations_and_report_only_snapshots_all(
    one_faulty_series,
):
    run_transform(one_faulty_series, GatePolicy.PER_LOCATION)
    assert_rows(
        one_faulty_series[tables.SNAPSHOT].read().select("location_name"), [("sound",)]
    )
    assert_rows(
        one_faulty_series[tables.BLOCKED_LOCATIONS].read(),
        [("faulty", "pct_change_within_bounds", 1)],
    )
    run_transform(one_faulty_series, GatePolicy.REPORT_ONLY)
    assert_rows(
        one_faulty_series[tables.SNAPSHOT].read().select("location_name"),
        [("sound",), ("faulty",)],
    )


def test_snapshot_creates_version_only_for_newer_timestamp(spark, store):
    def snapshot_forecasts(*rows):
        history_df = take_snapshot(store, make_df(spark, schemas.FORECASTS, rows))
        return history_df.select(
            "location_name", "predicted_temp_max", "valid_from", "valid_to"
        )

    initial_df = snapshot_forecasts(
        make_forecast("A", 9, 5.0, 1), make_forecast("B", 9, 6.0, 1)
    )
    assert_rows(
        initial_df,
        [("A", 5.0, timestamp_at(1), None), ("B", 6.0, timestamp_at(1), None)],
    )
    expected = [
        ("A", 5.0, timestamp_at(1), timestamp_at(2)),
        ("A", 5.0, timestamp_at(2), None),
        ("B", 6.0, timestamp_at(1), None),
        ("C", 7.0, timestamp_at(2), None),
    ]
    for _ in range(2):
        assert_rows(
            snapshot_forecasts(
                make_forecast("A", 9, 5.0, 2), make_forecast("C", 9, 7.0, 2)
            ),
            expected,
        )
    assert_rows(snapshot_forecasts(make_forecast("A", 9, 9.0, 1)), expected)


def test_scd_id_hashes_key_and_timestamp(spark, store):
    row = {
        **make_forecast("Süd", 11, 1.0, 0),
        "created_at": datetime(2026, 3, 8, 2, 30, 9, 70),
    }
    version = take_snapshot(store, make_df(spark, schemas.FORECASTS, [row])).first()
    assert (
        version.scd_id
        == hashlib.md5("Süd|2026-01-11|2026-03-08 02:30:09.000070".encode()).hexdigest()
    )


def test_repaired_history_passes_validity_interval_check(spark, awkward_dir):
    history_df = read_input(spark, awkward_dir, "forecast_snapshot")
    assert not find_invalid_histories(history_df).isEmpty()
    assert find_invalid_histories(rebuild_validity_intervals(history_df)).isEmpty()


def test_incremental_refresh_matches_full_rebuild(spark, store):
    def make_staging_df(observations_df):
        return build_staging(
            build_final(
                observations_df,
                make_df(spark, schemas.FORECASTS, [make_forecast("A", 1, 9.0, 0)]),
            )
        )

    rows = [
        make_observation(name, n, n % 17) for name in "AB" for n in range(-800, 800, 90)
    ]
    existing_df = make_df(spark, schemas.OBSERVATIONS, rows)
    late_rows = [
        make_staged_row(1, "A", 280, 40.0),
        make_staged_row(1, "A", 1, 3.0),
        make_staged_row(1, "C", 2000, 1.0),
    ]
    batches_df = make_df(
        spark, schemas.ROW_BATCHES, [*late_rows, make_staged_row(1, None, 1, 1.0)]
    )
    publish_mart(store, make_staging_df(existing_df))
    rebuilt_rows = collect_rows(
        build_mart(
            make_staging_df(
                upsert_observations(existing_df, get_valid_rows(batches_df))
            )
        )
    )
    for _ in range(2):
        assert_rows(refresh_mart(store, batches_df), rebuilt_rows)
    assert_rows(store[tables.REJECTED_ROWS].read().select("problem"), [("no_name",)])


def test_refresh_quarantines_rejected_rows_from_every_batch_of_a_run(spark, store):
    publish_mart(store, make_df(spark, schemas.STAGING, []))
    first_row = make_staged_row(1, None, 1, 1.0)
    second_row = make_staged_row(1, None, 1, 2.0)
    for batch in ([first_row], [second_row, second_row], [second_row, second_row]):
        refresh_mart(store, make_df(spark, schemas.ROW_BATCHES, batch))
    assert_rows(
        store[tables.REJECTED_ROWS].read().select("temp_max"), [(1.0,), (2.0,), (2.0,)]
    )


def test_refresh_requires_published_mart(spark, store):
    with pytest.raises(FileNotFoundError):
        refresh_mart(store, make_df(spark, schemas.ROW_BATCHES, []))
