"""Reporting models: actuals and forecasts in a common schema, and the mart built on them."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, desc, lag, lit, when
from pyspark.sql.types import StructType

from gaugebook import schemas
from gaugebook.functions.numbers import nan_as_null, percent_change
from gaugebook.operators.reach import with_batch_date_bounds
from gaugebook.operators.skew import top_n_per_key, with_trailing_window_columns
from gaugebook.operators.upsert import replace_keys
from gaugebook.sources.scratch import materialize

MOVING_AVERAGE = "temp_max_7d_moving_avg"
PERCENT_CHANGE = "temp_max_pct_change_vs_prior_day"
MOVING_AVERAGE_ROWS = 7

SERIES_KEY = ["location_name", "is_forecast"]

# Dates can repeat, so the remaining columns act as tie-breakers to keep the mart independent of row order.
SERIES_ORDER = ["observation_date", "temp_max", "temp_min", "temp_mean", "model_name"]


def build_final(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actuals and forecasts into a common schema, replacing NaN with null. A date can have both."""
    actuals = observations.select(
        "location_name",
        "weather_date",
        nan_as_null("temp_max"),
        nan_as_null("temp_min"),
        nan_as_null("temp_mean"),
        lit(False).alias("is_forecast"),
    )
    predictions = forecasts.select(
        "location_name",
        col("forecast_date").alias("weather_date"),
        nan_as_null("predicted_temp_max").alias("temp_max"),
        lit(True).alias("is_forecast"),
        "model_name",
    )
    return actuals.unionByName(predictions, allowMissingColumns=True)


def build_staging(final: DataFrame) -> DataFrame:
    """Rename and cast the final table's columns to the staging schema that mart consumers expect."""
    renamed = final.withColumnRenamed("weather_date", "observation_date")
    return renamed.select(
        *[
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schemas.STAGING)
        ]
    )


def build_mart(staging: DataFrame) -> DataFrame:
    """Add the moving average and the percent change from the previous row.

    Both windows count rows, not days, and partition actuals separately from forecasts. Null values still count as rows.
    """

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            MOVING_AVERAGE: avg("temp_max").over(
                window.rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
            ),
            "previous": lag("temp_max").over(window),
        }

    windowed = with_trailing_window_columns(
        staging, SERIES_KEY, SERIES_ORDER, MOVING_AVERAGE_ROWS - 1, build_trend_columns
    )
    return windowed.withColumn(
        PERCENT_CHANGE, percent_change(col("temp_max"), col("previous"))
    ).drop("previous")


def refresh_mart_rows(mart: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incrementally refresh the mart, matching a full rebuild after upserting ``incoming``.

    Only affected series are recomputed, each from its first changed date onward. Their earlier rows are
    trimmed, before any shuffle, to the six lookback rows the window needs. All other rows pass through unchanged.
    """
    updates = incoming.withColumnRenamed(
        "weather_date", "observation_date"
    ).withColumns({"is_forecast": lit(False), "model_name": lit(None).cast("string")})
    with_bounds = with_batch_date_bounds(mart, updates, "observation_date")
    # Null for forecasts and for series that the batch cannot affect.
    needs_refresh = when(
        ~col("is_forecast"), col("observation_date") >= col("reach_from")
    )
    input_columns = [*SERIES_KEY, *SERIES_ORDER]

    latest_first = [desc(name) for name in SERIES_ORDER]
    lookback_rows = top_n_per_key(
        with_bounds.filter(~needs_refresh).select(input_columns),
        SERIES_KEY,
        latest_first,
        MOVING_AVERAGE_ROWS - 1,
    )
    upserted = replace_keys(
        with_bounds.filter(needs_refresh).select(input_columns),
        updates,
        ["location_name", "observation_date"],
    )
    refresh_input = upserted.withColumn("is_changed", lit(True)).unionByName(
        lookback_rows.select(*input_columns, lit(False).alias("is_changed"))
    )
    recomputed = build_mart(materialize(refresh_input, "tails")).filter("is_changed")
    return (
        with_bounds.filter(~needs_refresh.eqNullSafe(True))
        .select(mart.columns)
        .unionByName(recomputed.select(mart.columns))
    )
