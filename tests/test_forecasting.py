"""Tests for the rolling-mean forecast, its variants and forecast upserts."""

import math

import pytest

from gaugebook import ForecastSettings, schemas
from gaugebook.analytics.backtest import compute_backtest_scores
from gaugebook.jobs.forecast import merge_forecast_batches
from gaugebook.operators.forecast import (
    metric_forecasts,
    recursive_forecast,
    rolling_mean_forecast,
    smoothed_trend_forecast,
)
from gaugebook.sources import tables
from tests.compare import assert_rows
from tests.rows import (
    timestamp_at,
    day,
    make_forecast,
    make_df,
    locations,
    make_observation,
    make_series,
)


def test_rolling_mean_matches_hand_computed_values(spark):
    history = [
        *make_series("nine values", 1, range(1, 10)),
        *make_series("ends in null", 8, [10, 20, None]),
        *make_series("only null", 5, [None]),
        *make_series("stale", -51, [100, 4]),
        *make_series("missing at the end", 1, [*range(1, 8), None, math.nan]),
        *make_series("future", 12, [8]),
        *make_series("not configured", 1, [1]),
    ]
    expected = {
        "nine values": (6.0, 10, day(1), day(9)),
        "ends in null": (15.0, 11, day(8), day(10)),
        "only null": (0.0, 6, day(5), day(5)),
        "cold start": (0.0, 10, None, None),
        "stale": (4.0, -49, day(-50), day(-50)),
        "missing at the end": (4.0, 10, day(1), day(9)),
        "future": (8.0, 13, day(12), day(12)),
    }
    locations_df = locations(spark, *expected, "future", None)
    observations = make_df(spark, schemas.OBSERVATIONS, history)
    assert_rows(
        rolling_mean_forecast(
            observations, locations_df, day(10), ForecastSettings(horizon_days=2)
        ),
        [
            (
                name,
                day(first_day + step),
                prediction,
                "rolling_mean_7",
                train_start,
                train_end,
            )
            for name, (
                prediction,
                first_day,
                train_start,
                train_end,
            ) in expected.items()
            for step in range(2)
        ],
    )


def test_settings_control_metric_window_and_fallback(spark):
    observations = make_df(
        spark,
        schemas.OBSERVATIONS,
        [make_observation("A", n, 50, precip_mm=n) for n in range(1, 6)],
    )
    settings = ForecastSettings(
        horizon_days=1, window=2, target="precip_mm", fallback=-1
    )
    forecasts = rolling_mean_forecast(
        observations, locations(spark, "A", "B"), day(6), settings
    )
    assert_rows(
        forecasts.select("predicted_temp_max", "model_name"),
        [(4.5, "rolling_mean_2"), (-1.0, "rolling_mean_2")],
    )


@pytest.mark.parametrize("horizon_days", [0, -1])
def test_non_positive_horizon_returns_no_rows(spark, horizon_days):
    observations = make_df(spark, schemas.OBSERVATIONS, [])
    settings = ForecastSettings(horizon_days=horizon_days)
    assert rolling_mean_forecast(
        observations, locations(spark, "A"), day(1), settings
    ).isEmpty()


def test_rejects_unknown_metrics(spark):
    with pytest.raises(ValueError, match="unknown target metric"):
        ForecastSettings(target="wind")
    with pytest.raises(ValueError, match="metric columns"):
        metric_forecasts(
            make_df(spark, schemas.OBSERVATIONS, []),
            locations(spark, "A"),
            day(1),
            ["latitude"],
        )


def test_recursive_forecast_uses_previous_predictions_as_input(spark):
    observations = make_df(spark, schemas.OBSERVATIONS, make_series("A", 1, [0, 8]))
    forecasts = recursive_forecast(
        observations,
        locations(spark, "A"),
        day(2),
        ForecastSettings(horizon_days=3, window=2),
    )
    assert_rows(
        forecasts, [("A", 1, day(3), 4.0), ("A", 2, day(4), 6.0), ("A", 3, day(5), 5.0)]
    )


def test_smoothing_follows_level_and_damped_trend(spark):
    history = [
        *make_series("flat", 1, [3] * 9),
        *make_series("single", 9, [5]),
        *make_series("rising", 8, [0, 10]),
    ]
    forecasts = smoothed_trend_forecast(
        make_df(spark, schemas.OBSERVATIONS, history), horizon_days=1
    )
    assert_rows(
        forecasts,
        [("flat", day(10), 3.0), ("single", day(10), 5.0), ("rising", day(10), 5.4)],
    )


def test_backtest_ignores_highs_outside_lookback_window(spark):
    history = [
        make_observation("A", n, high)
        for n, high in [(-400, 9.97e36), (0, 90), (10, 2), (70, 4), (72, 7)]
    ]
    assert_rows(
        compute_backtest_scores(make_df(spark, schemas.OBSERVATIONS, history)),
        [("A", 2, 1, -4.0, 4.0, 3.0)],
    )


def test_merge_upserts_forecasts_and_rejects_runs_with_invalid_keys(spark, store):
    existing_rows = [
        make_forecast("A", 1, 1.0, 9),
        make_forecast("A", 2, 2.0, 9),
        make_forecast("A", 2, 2.5, 9),
        make_forecast("A", 3, 3.0, 9),
    ]
    store[tables.FORECASTS].replace(make_df(spark, schemas.FORECASTS, existing_rows))
    valid_run_rows = [
        make_forecast("A", 2, None, 5),
        make_forecast("A", 3, 3.0, 5),
        make_forecast("A", 4, 4.0, 5),
    ]
    invalid_run_rows = [
        *[make_forecast("A", 1, 0.0, 6)] * 2,
        make_forecast("A", 1, 0.0, 7),
        make_forecast(None, 1, 0.0, 7),
    ]
    for _ in range(2):
        merged = merge_forecast_batches(
            store,
            make_df(spark, schemas.FORECAST_BATCHES, valid_run_rows + invalid_run_rows),
        )
        assert_rows(
            merged.select("forecast_date", "predicted_temp_max", "created_at"),
            [
                (day(1), 1.0, timestamp_at(9)),
                *[(day(2), None, timestamp_at(5))] * 2,
                (day(3), 3.0, timestamp_at(5)),
                (day(4), 4.0, timestamp_at(5)),
            ],
        )
    assert_rows(
        store[tables.VOIDED_FORECAST_RUNS].read(),
        [(timestamp_at(6), "repeated_keys", 1), (timestamp_at(7), "null_key_rows", 1)],
    )
