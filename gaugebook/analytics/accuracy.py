"""Accuracy metrics that compare issued forecasts with observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    struct,
    try_divide,
)

from gaugebook.functions.numbers import is_finite, root_mean_square
from gaugebook.operators.series import filter_to_dates
from gaugebook.operators.skew import build_lookup_table
from gaugebook.operators.snapshot import is_valid_at
from gaugebook.schemas import FORECAST_KEY, OBSERVATION_KEY
from gaugebook.sources.scratch import materialize

UNKNOWN_MODEL = "unknown"


def with_observed_highs(
    df: DataFrame, observations: DataFrame, **date_cols: str
) -> DataFrame:
    """Inner-join the location's observed high for each ``output_col=date_col`` pair, dropping unmatched rows."""
    # Each join rescans both inputs, so materialize them when there is more than one join.
    maybe_materialize = (
        materialize if len(date_cols) > 1 else lambda input_df, _label: input_df
    )
    df = maybe_materialize(df, "cases")
    relevant_observations = filter_to_dates(
        observations.filter(is_finite("temp_max")), df, *date_cols.values()
    )
    highs = maybe_materialize(
        build_lookup_table(
            relevant_observations, OBSERVATION_KEY, F.max("temp_max").alias("value")
        ),
        "highs",
    )
    for output_col, date_col in date_cols.items():
        df = df.join(
            highs.withColumnsRenamed({"weather_date": date_col, "value": output_col}),
            ["location_name", date_col],
        )
    return df


def get_distinct_predictions(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate predictions in the version history, ignoring version timestamps, and add ``lead_days``."""
    return (
        history.filter(
            is_finite("predicted_temp_max") & col("train_end_date").isNotNull()
        )
        .select(*FORECAST_KEY, "train_end_date", "predicted_temp_max", *extra_cols)
        .distinct()
        .withColumn("lead_days", datediff("forecast_date", "train_end_date"))
    )


def compute_accuracy_by_model(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute bias, MAE and RMSE per location and model."""
    model = coalesce("model_name", lit(UNKNOWN_MODEL)).alias("model_name")
    predictions = forecasts.filter(is_finite("predicted_temp_max")).select(
        *FORECAST_KEY, model, "predicted_temp_max"
    )
    with_actuals = with_observed_highs(
        predictions.distinct(), observations, high="forecast_date"
    )
    return with_actuals.groupBy("location_name", "model_name").agg(
        count("*").alias("case_count"), *_error_statistics()
    )


def compute_error_by_lead(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute error metrics by lead time, the days from the last training date to the forecast date."""
    with_actuals = with_observed_highs(
        get_distinct_predictions(history), observations, high="forecast_date"
    )
    return with_actuals.groupBy("lead_days").agg(
        count("*").alias("case_count"),
        count_distinct("location_name").alias("location_count"),
        *_error_statistics(),
    )


def compute_model_skill(
    issued_forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare each model's MAE per lead time with a persistence baseline (the last training high).

    ``skill`` is the relative reduction in MAE from the baseline. Unlike raw error, it is comparable
    across models that ran on different dates and locations. Forecasts without a model name are
    grouped under ``unknown``.
    """
    predictions = get_distinct_predictions(
        issued_forecasts.fillna(UNKNOWN_MODEL, "model_name"), "model_name"
    )
    return (
        with_observed_highs(
            predictions, observations, high="forecast_date", last_high="train_end_date"
        )
        .groupBy("model_name", "lead_days")
        .agg(
            count("*").alias("case_count"),
            avg(F.abs(forecast_error())).alias("mae"),
            avg(F.abs(col("last_high") - col("high"))).alias("persistence_mae"),
        )
        .withColumn("skill", 1 - try_divide("mae", "persistence_mae"))
    )


def join_forecasts_as_of(
    history: DataFrame, observations: DataFrame, lead_hours: int = 48
) -> DataFrame:
    """Join each observed high to the forecast version valid ``lead_hours`` before the start of its day."""
    cutoff = col("forecast_date").cast("timestamp_ntz") - make_dt_interval(
        hours=lit(lead_hours)
    )
    as_of_forecasts = (
        history.filter(is_finite("predicted_temp_max") & is_valid_at(cutoff))
        .groupBy(*FORECAST_KEY)
        .agg(F.max(struct("valid_from", "predicted_temp_max")).alias("version"))
        .select(*FORECAST_KEY, "version.*")
    )
    return with_observed_highs(
        as_of_forecasts, observations, high="forecast_date"
    ).select(
        "location_name",
        col("forecast_date").alias("weather_date"),
        "high",
        "predicted_temp_max",
        col("valid_from").alias("issued_at"),
        forecast_error().alias("forecast_error"),
    )


def compute_forecast_revisions(history: DataFrame) -> DataFrame:
    """Summarize how each forecast changed from its first version to its last."""
    versions = (
        history.filter(is_finite("predicted_temp_max"))
        .groupBy(*FORECAST_KEY, "valid_from")
        .agg(F.max("predicted_temp_max").alias("value"))
    )
    previous_value = lag("value").over(
        Window.partitionBy(*FORECAST_KEY).orderBy("valid_from")
    )
    return (
        versions.withColumn(
            "change", coalesce(F.abs(col("value") - previous_value), lit(0.0))
        )
        .groupBy(*FORECAST_KEY)
        .agg(
            count("*").alias("issue_count"),
            min_by("value", "valid_from").alias("first_prediction"),
            max_by("value", "valid_from").alias("last_prediction"),
            F.sum("change").alias("total_change"),
            F.max("change").alias("largest_change"),
        )
    )


def forecast_error() -> Column:
    """Return the signed error: predicted minus observed high."""
    return col("predicted_temp_max") - col("high")


def _error_statistics() -> list[Column]:
    error = forecast_error()
    return [
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
    ]
