"""Parse staged rows and validate their runs before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, when

from gaugebook.functions.dates import parse_day
from gaugebook.functions.numbers import nan_as_null
from gaugebook.schemas import FORECAST_KEY, METRICS, OBSERVATION_KEY


def with_key_check(batches: DataFrame) -> DataFrame:
    """Add ``weather_date`` and a ``problem`` code for rows with an invalid key, leaving other columns unchanged."""
    parsed = batches.withColumn(
        "weather_date", parse_day(substring("date_text", 1, 10))
    )
    problem = when(col("location_name").isNull(), "no_name").when(
        col("weather_date").isNull(), "bad_date"
    )
    return parsed.withColumn("problem", problem)


def normalize_rows(batches: DataFrame) -> DataFrame:
    """Parse dates, replace NaN with null, and flag invalid keys in ``problem``, keeping all rows."""
    return with_key_check(batches).select(
        "run_ts",
        "location_name",
        nan_as_null("latitude"),
        nan_as_null("longitude"),
        "weather_date",
        *[nan_as_null(metric) for metric in METRICS],
        "problem",
    )


def get_valid_rows(batches: DataFrame) -> DataFrame:
    """Return the normalized rows that have a valid key."""
    return normalize_rows(batches).filter(col("problem").isNull()).drop("problem")


def get_invalid_rows(batches: DataFrame) -> DataFrame:
    """Return the raw rows that have an invalid key, with their ``problem`` code."""
    return (
        with_key_check(batches).filter(col("problem").isNotNull()).drop("weather_date")
    )


def count_failures_per_run(invalid_df: DataFrame, reason_col: str) -> DataFrame:
    """Count invalid rows by run and ``reason_col``."""
    return invalid_df.groupBy("run_ts", col(reason_col).alias("reason")).agg(
        count("*").alias("failures")
    )


def find_invalid_forecast_runs(forecast_batches: DataFrame) -> DataFrame:
    """Find forecast runs that a merge must reject, with one row per run and failure reason."""
    return (
        key_statistics(forecast_batches, FORECAST_KEY)
        .unpivot("run_ts", ["null_key_rows", "repeated_keys"], "reason", "failures")
        .filter(col("failures") > 0)
    )


def key_statistics(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count total rows, rows with a null key column, and duplicated non-null keys per run."""
    key_name, key_date = (col(column) for column in key)
    has_complete_key = key_name.isNotNull() & key_date.isNotNull()
    row_count = col("count")
    return (
        df.groupBy("run_ts", *key)
        .count()
        .groupBy("run_ts")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(has_complete_key, 0).otherwise(row_count)).alias(
                "null_key_rows"
            ),
            count_if(has_complete_key & (row_count > 1)).alias("repeated_keys"),
        )
    )


def validate_staged_runs(
    observation_batches: DataFrame, forecast_batches: DataFrame
) -> DataFrame:
    """Report whether each staged run would be accepted. Observations may have duplicate keys; forecasts may not."""
    no_null_keys = col("null_key_rows") == 0
    observation_stats = key_statistics(
        with_key_check(observation_batches), OBSERVATION_KEY
    ).select(
        lit("raw_batches").alias("table_name"), "*", no_null_keys.alias("accepted")
    )
    forecast_stats = key_statistics(forecast_batches, FORECAST_KEY).select(
        lit("forecast_batches").alias("table_name"),
        "*",
        (no_null_keys & (col("repeated_keys") == 0)).alias("accepted"),
    )
    return observation_stats.unionByName(forecast_stats)
