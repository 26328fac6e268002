"""Queries that replay input tables through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugebook.plans.context import create_scratch_store
from gaugebook.sources.inputs import read_input
from gaugebook.sources.store import Store
from gaugebook.streaming import forecasts, observations, responses
from gaugebook.streaming.landing import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations from a stream of API responses and return the updated table."""
    return responses.upsert_pending(
        _replay_into_store(spark, data_dir, responses.start_ingest, "api_responses")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute request, error, timeout and latency metrics for the weather service."""
    return responses.read_fetch_health(
        _replay_into_store(
            spark, data_dir, responses.start_fetch_health, "api_responses"
        )
    )


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's forecast, updated from a stream of new and revised observations."""
    return observations.read_live_forecasts(
        _replay_into_store(
            spark, data_dir, observations.start_live_forecasts, "raw_batches"
        )
    )


def stream_swing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature swing alerts that remain active after all streamed revisions."""
    return observations.swing_alerts(
        _replay_into_store(
            spark, data_dir, observations.start_swing_alerts, "raw_batches"
        )
    )


def stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history from streamed forecast runs, placing late arrivals in event-time order."""
    return forecasts.read_live_history(
        _replay_into_store(
            spark, data_dir, forecasts.start_live_history, "forecast_batches"
        )
    )


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streamed forecast's error against the latest streamed observation for its date."""
    store = _replay_into_store(
        spark, data_dir, forecasts.start_scoring, "forecast_batches", "raw_batches"
    )
    return forecasts.read_forecast_scores(store)


def _replay_into_store(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *inputs: str
) -> Store:
    store = create_scratch_store(spark, data_dir)
    replay(store, job, {name: read_input(spark, data_dir, name) for name in inputs})
    return store
