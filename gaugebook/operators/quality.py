"""Data quality checks for the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    forall,
    inline,
    lag,
    lit,
    struct,
    when,
)

from gaugebook.functions.numbers import percent_change
from gaugebook.operators.mart import PERCENT_CHANGE, SERIES_KEY
from gaugebook.operators.skew import with_trailing_window_columns

MAX_PERCENT_CHANGE = 150.0

NOT_NULL_COLUMNS = ("location_name", "observation_date", "is_forecast", "temp_max")


def exceeds_change_threshold(
    pct_change: Column, bound: float = MAX_PERCENT_CHANGE
) -> Column:
    """Return true if the absolute percent change is strictly greater than ``bound``."""
    return F.abs(pct_change) > bound


def with_percent_change(staging: DataFrame) -> DataFrame:
    """Compute only the mart columns the checks need, so rows can be validated without building the mart."""
    order_columns = ["observation_date", "temp_max"]
    windowed = with_trailing_window_columns(
        staging.select(*SERIES_KEY, *order_columns),
        SERIES_KEY,
        order_columns,
        1,
        lambda window: {"previous_temp_max": lag("temp_max").over(window)},
    )
    return windowed.withColumn(
        PERCENT_CHANGE, percent_change(col("temp_max"), col("previous_temp_max"))
    )


def quality_report(mart: DataFrame, bound: float = MAX_PERCENT_CHANGE) -> DataFrame:
    """Return one row per check with its failure count and whether all checks passed, using a single scan."""
    results = mart.agg(_failure_counts(bound).alias("results"))
    all_passed = forall("results", lambda result: result["failures"] == 0)
    return results.select(
        inline("results"), all_passed.alias("snapshot_allowed")
    ).select(
        "check_name",
        "failures",
        (col("failures") == 0).alias("passed"),
        "snapshot_allowed",
    )


def failures_by_location(
    mart: DataFrame, bound: float = MAX_PERCENT_CHANGE
) -> DataFrame:
    """Return one row per location and failed check, with the number of failing rows."""
    results = mart.groupBy("location_name").agg(_failure_counts(bound).alias("results"))
    return results.select("location_name", inline("results")).filter(
        col("failures") > 0
    )


def find_excessive_changes(
    staging: DataFrame, bound: float = MAX_PERCENT_CHANGE
) -> DataFrame:
    """Return the rows that fail the percent change check, with the previous row's value."""
    changes = with_percent_change(staging).withColumnRenamed(
        PERCENT_CHANGE, "pct_change"
    )
    return changes.filter(exceeds_change_threshold(col("pct_change"), bound))


def find_missing_highs(staging: DataFrame) -> DataFrame:
    """Return the series that fail the not-null check on ``temp_max``, with the date range to refetch."""
    failure_date = when(col("temp_max").isNull(), col("observation_date"))
    return (
        staging.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(col("temp_max").isNull()).alias("failures"),
            F.min(failure_date).alias("first_failure"),
            F.max(failure_date).alias("last_failure"),
        )
        .filter(col("failures") > 0)
    )


def _failure_counts(bound: float) -> Column:
    """Build an aggregate expression that returns an array of each check's name and failure count."""
    failure_conditions = {
        f"not_null_{name}": col(name).isNull() for name in NOT_NULL_COLUMNS
    }
    failure_conditions["pct_change_within_bounds"] = exceeds_change_threshold(
        col(PERCENT_CHANGE), bound
    )
    return array(
        *[
            struct(lit(name).alias("check_name"), count_if(condition).alias("failures"))
            for name, condition in failure_conditions.items()
        ]
    )
