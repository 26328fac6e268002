"""Streaming jobs that maintain version history and scores for landed forecast runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gaugebook import schemas
from gaugebook.functions.numbers import is_finite
from gaugebook.jobs.quarantine import append_to_quarantine
from gaugebook.operators.snapshot import rebuild_validity_intervals
from gaugebook.schemas import FORECAST_KEY
from gaugebook.sources.store import Partition, Store, TableSpec
from gaugebook.sources.tables import BY_RUN_DATE
from gaugebook.streaming.changes import ChangeLog
from gaugebook.streaming.landing import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_landing_stream,
    start,
)
from gaugebook.streaming.observations import (
    LATEST_RUN_PRECEDENCE,
    read_daily_metric_stream,
)

_BY_MONTH = Partition("forecast_month", "date", "trunc(forecast_date, 'month')")
_KEY_SCHEMA = "location_name string, forecast_date date"

LIVE_HISTORY = ChangeLog(
    TableSpec(
        "live_history",
        f"{schemas.PREDICTION}, {schemas.VALIDITY}, batch_id bigint",
        partition=_BY_MONTH,
    ),
    [*FORECAST_KEY, "valid_from"],
)
REJECTED_FORECASTS = TableSpec(
    "rejected_forecasts",
    f"{schemas.FORECAST_BATCHES}, batch_id bigint",
    partition=BY_RUN_DATE,
)

SCORED_DAYS = ChangeLog(
    TableSpec(
        "forecast_score_days",
        f"{_KEY_SCHEMA}, run_ts timestamp_ntz, value double",
        partition=_BY_MONTH,
    ),
    FORECAST_KEY,
    LATEST_RUN_PRECEDENCE,
)
FORECAST_SCORES = ChangeLog(
    TableSpec(
        "forecast_scores",
        f"{_KEY_SCHEMA}, issued_at timestamp_ntz, predicted_temp_max double, observed_temp_max double, "
        "forecast_error double, batch_id bigint",
        partition=_BY_MONTH,
    ),
    [*FORECAST_KEY, "issued_at"],
)


def start_live_history(
    store: Store, landing: str, pace: TriggerSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains one forecast version per key and run; see :func:`read_live_history`.

    Late-arriving runs are inserted into the history in timestamp order.
    """
    runs = read_landing_stream(store, landing, schemas.FORECAST_BATCHES, pace)
    return start(store, "live_history", runs, _process_history_batch, pace)


def read_live_history(store: Store) -> DataFrame:
    """Return the version history of all streamed forecasts."""
    return LIVE_HISTORY.current(store)


def start_scoring(
    store: Store,
    forecast_landing: str,
    observation_landing: str,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that scores forecasts against observations; see :func:`read_forecast_scores`.

    Forecasts and observations may arrive in any order, and either may be revised.
    """
    forecasts = (
        read_landing_stream(store, forecast_landing, schemas.FORECAST_BATCHES, pace)
        .filter(_has_key() & is_finite("predicted_temp_max"))
        .select(*FORECAST_KEY, col("run_ts").alias("issued_at"), "predicted_temp_max")
    )
    observations = read_daily_metric_stream(
        store, observation_landing, pace
    ).withColumnRenamed("weather_date", "forecast_date")
    return start(
        store,
        "forecast_scores",
        forecasts.unionByName(observations, allowMissingColumns=True),
        _process_scoring_batch,
        pace,
    )


def read_forecast_scores(store: Store) -> DataFrame:
    """Return the error of each streamed forecast that has a matching observation."""
    return FORECAST_SCORES.current(store).filter(col("observed_temp_max").isNotNull())


def _has_key() -> Column:
    return col("location_name").isNotNull() & col("forecast_date").isNotNull()


def _process_history_batch(store: Store, runs: DataFrame, batch_id: int) -> None:
    """Rebuild validity intervals for the affected keys and write changed versions. Quarantine rows with null keys."""
    null_key_rows = runs.filter(~_has_key())
    if not null_key_rows.isEmpty():
        append_to_quarantine(
            store,
            REJECTED_FORECASTS,
            null_key_rows.withColumn("batch_id", lit(batch_id)),
        )
    new_versions = runs.filter(_has_key()).withColumnRenamed("run_ts", "valid_from")
    existing_versions = LIVE_HISTORY.current_near(store, new_versions, "forecast_date")
    rebuilt_versions = rebuild_validity_intervals(
        existing_versions.unionByName(new_versions, allowMissingColumns=True)
    )
    LIVE_HISTORY.record(store, rebuilt_versions.exceptAll(existing_versions), batch_id)


def _process_scoring_batch(store: Store, reports: DataFrame, batch_id: int) -> None:
    """Recompute scores for the affected keys. A forecast's error stays null until its observation arrives."""
    is_forecast = col("predicted_temp_max").isNotNull()
    new_observations = SCORED_DAYS.latest(
        reports.filter(~is_forecast).select(*FORECAST_KEY, *LATEST_RUN_PRECEDENCE)
    )
    SCORED_DAYS.record(store, new_observations, batch_id)
    observations = SCORED_DAYS.current_near(
        store, reports, "forecast_date"
    ).withColumnRenamed("value", "observed_temp_max")
    existing_scores = FORECAST_SCORES.current_near(store, reports, "forecast_date")
    scores = (
        existing_scores.unionByName(
            reports.filter(is_forecast), allowMissingColumns=True
        )
        .groupBy(*FORECAST_SCORES.key)
        .agg(F.max("predicted_temp_max").alias("predicted_temp_max"))
        .join(observations, FORECAST_KEY, "left")
        .withColumn(
            "forecast_error", col("predicted_temp_max") - col("observed_temp_max")
        )
    )
    FORECAST_SCORES.record(
        store,
        scores.select(existing_scores.columns).exceptAll(existing_scores),
        batch_id,
    )
