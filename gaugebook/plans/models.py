"""Queries that fit models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.learning import faults, homogenize, next_day, regression, zones
from gaugebook.plans.context import HOLDOUT_START, create_scratch_store
from gaugebook.sources.inputs import read_input, read_inputs


def learn_seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit annual seasonality and a warming trend to each series with sufficient history."""
    return regression.fit_seasonal_curves(read_input(spark, data_dir, "raw_daily"))


def learn_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seven-lag autoregressive model of daily highs for each location."""
    return regression.fit_autoregressions(read_input(spark, data_dir, "raw_daily"))


def learn_forecast_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forecast correction per lead time from the issued prediction and the last observed high."""
    return regression.fit_forecast_corrections(
        *read_inputs(spark, data_dir, "forecast_snapshot", "raw_daily")
    )


def learn_shared_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train one model on all locations and predict next-day highs for the holdout period."""
    return next_day.learn_next_high(
        create_scratch_store(spark),
        read_input(spark, data_dir, "raw_daily"),
        holdout_start,
    )


def learn_rain_chance(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train one model on all locations and predict rain probability for the holdout period."""
    return next_day.learn_wet_day(
        create_scratch_store(spark),
        read_input(spark, data_dir, "raw_daily"),
        holdout_start,
    )


def learn_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into climate zones by their annual profile of daily highs."""
    return zones.fit_climate_zones(
        create_scratch_store(spark), read_input(spark, data_dir, "raw_daily")
    )


def learn_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each observation by its likelihood of being a sensor fault."""
    return faults.score_readings(
        create_scratch_store(spark), read_input(spark, data_dir, "raw_daily")
    )


def series_homogenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogenize each series of daily highs by removing level shifts absent from neighbouring series."""
    return homogenize.homogenize(
        create_scratch_store(spark), read_input(spark, data_dir, "raw_daily")
    )
