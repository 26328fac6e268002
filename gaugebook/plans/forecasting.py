"""Queries for forecast generation and evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.analytics import accuracy, backtest
from gaugebook.jobs.daily import run_catch_up
from gaugebook.jobs.forecast import merge_forecast_batches, run_forecast
from gaugebook.operators import forecast
from gaugebook.operators.staging import get_valid_rows
from gaugebook.operators.upsert import upsert_observations
from gaugebook.plans.context import LOADED_DAY, create_scratch_store
from gaugebook.schemas import METRICS
from gaugebook.settings import DEFAULT_FORECAST, ForecastSettings, RunClock
from gaugebook.sources.inputs import read_input, read_inputs


def job_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LOADED_DAY,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Generate a forecast for each configured location and merge it into the forecast table."""
    locations = read_input(spark, data_dir, "locations")
    return run_forecast(
        create_scratch_store(spark, data_dir),
        locations,
        RunClock.for_day(as_of),
        settings,
    )


def job_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API responses for missed run dates and generate the forecast as of each date."""
    return run_catch_up(
        create_scratch_store(spark, data_dir),
        *read_inputs(spark, data_dir, "locations", "api_responses")
    )


def forecast_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged forecast batches into the forecast table, rejecting batches with invalid keys."""
    return merge_forecast_batches(
        create_scratch_store(spark, data_dir),
        read_input(spark, data_dir, "forecast_batches"),
    )


def forecast_all_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LOADED_DAY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Generate a rolling-mean forecast for each metric in ``metrics``."""
    return forecast.metric_forecasts(
        *read_inputs(spark, data_dir, "raw_daily", "locations"), as_of, metrics
    )


def forecast_readiness(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Summarize each location's training data, flagging cold starts and stale or short histories."""
    return forecast.check_forecast_readiness(
        *read_inputs(spark, data_dir, "raw_daily", "locations"), as_of
    )


def forecast_cold_start_neighbour(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Return the nearest neighbour's forecast for each location without usable history."""
    return forecast.nearest_neighbour_forecasts(
        *read_inputs(spark, data_dir, "raw_daily", "locations"), as_of
    )


def forecast_recursive(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Generate a recursive 7-day forecast, using each prediction as input to the next step."""
    return forecast.recursive_forecast(
        *read_inputs(spark, data_dir, "raw_daily", "locations"), as_of
    )


def forecast_smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 7-day forecast using exponential smoothing with a damped trend."""
    return forecast.smoothed_trend_forecast(read_input(spark, data_dir, "raw_daily"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's forecast with an 80% prediction interval based on its historical errors."""
    return backtest.compute_prediction_intervals(
        read_input(spark, data_dir, "raw_daily")
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rolling mean from every historical date against a persistence baseline."""
    return backtest.compute_backtest_scores(read_input(spark, data_dir, "raw_daily"))


def forecast_window_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rolling-mean window size with the lowest next-day error for each location."""
    return backtest.evaluate_window_sizes(read_input(spark, data_dir, "raw_daily"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored forecasts by location and model."""
    return accuracy.compute_accuracy_by_model(
        *read_inputs(spark, data_dir, "forecast_daily", "raw_daily")
    )


def forecast_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score issued and candidate models against a persistence baseline, using stored and pending observations."""
    stored, pending = read_inputs(spark, data_dir, "raw_daily", "raw_batches")
    issued, candidates = read_inputs(
        spark, data_dir, "forecast_snapshot", "forecast_batches"
    )
    all_forecasts = issued.unionByName(candidates, allowMissingColumns=True)
    return accuracy.compute_model_skill(
        all_forecasts, upsert_observations(stored, get_valid_rows(pending))
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the issued forecasts by lead time."""
    return accuracy.compute_error_by_lead(
        *read_inputs(spark, data_dir, "forecast_snapshot", "raw_daily")
    )


def forecast_known_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the forecast version that was valid two days earlier (as-of join)."""
    return accuracy.join_forecasts_as_of(
        *read_inputs(spark, data_dir, "forecast_snapshot", "raw_daily")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between the first and latest versions of each day's forecast."""
    return accuracy.compute_forecast_revisions(
        read_input(spark, data_dir, "forecast_snapshot")
    )
