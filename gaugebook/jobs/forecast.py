"""Generate forecasts, merge them into the forecast table and rebuild the final table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugebook.functions.dates import timestamp_ntz_literal
from gaugebook.operators.forecast import rolling_mean_forecast
from gaugebook.operators.mart import build_final
from gaugebook.operators.staging import find_invalid_forecast_runs
from gaugebook.operators.upsert import merge_forecasts
from gaugebook.settings import DEFAULT_FORECAST, ForecastSettings, RunClock
from gaugebook.sources import tables
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Store


def run_forecast(
    store: Store,
    locations_df: DataFrame,
    clock: RunClock,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Generate the day's forecasts, rebuild the final table and return the forecast table."""
    forecasts_df = issue_forecasts(store, locations_df, clock, settings)
    refresh_final(store)
    return forecasts_df


def issue_forecasts(
    store: Store,
    locations_df: DataFrame,
    clock: RunClock,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast every configured location name, merge the results into the forecast table and return it."""
    issued_df = rolling_mean_forecast(
        read_training_rows(store, clock.as_of, settings),
        locations_df,
        clock.as_of,
        settings,
    )
    staged_df = materialize(
        issued_df.withColumn("run_ts", timestamp_ntz_literal(clock.stamp)),
        "staged-forecasts",
    )
    return merge_runs(store, staged_df)


def read_training_rows(
    store: Store, as_of: date, settings: ForecastSettings
) -> DataFrame:
    """Read the observations dated on or after the start of the lookback window for ``as_of``."""
    start_date = settings.first_day(as_of)
    recent_years_df = store[tables.OBSERVATIONS].read(
        col(tables.BY_WEATHER_YEAR.name) >= start_date.year
    )
    return recent_years_df.filter(col("weather_date") >= start_date)


def merge_forecast_batches(store: Store, batches_df: DataFrame) -> DataFrame:
    """Merge staged forecast runs into the forecast table and return it.

    A run with a null or duplicate key is rejected entirely and reported in ``voided_forecast_runs``.
    """
    rejected_runs_df = store[tables.VOIDED_FORECAST_RUNS].replace(
        find_invalid_forecast_runs(batches_df)
    )
    return merge_runs(store, batches_df.join(rejected_runs_df, "run_ts", "left_anti"))


def merge_runs(store: Store, runs_df: DataFrame) -> DataFrame:
    """Merge forecasts with a ``run_ts`` column into the forecast table and return it."""
    table = store[tables.FORECASTS]
    return table.replace(merge_forecasts(table.read(), runs_df))


def refresh_final(store: Store, forecasts_df: DataFrame | None = None) -> DataFrame:
    """Rebuild and return the final table from all stored actuals and the given or stored forecasts."""
    forecasts_df = (
        store[tables.FORECASTS].read() if forecasts_df is None else forecasts_df
    )
    return store[tables.FINAL].replace(
        build_final(store[tables.OBSERVATIONS].read(), forecasts_df)
    )
