"""Grouped linear regression: one model per location or lead time, fitted in a single aggregation."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    datediff,
    lag,
    lit,
    pandas_udf,
    sin,
)

from gaugebook.analytics.accuracy import (
    forecast_error,
    get_distinct_predictions,
    with_observed_highs,
)
from gaugebook.analytics.climate import LONG_SERIES_DAYS
from gaugebook.functions.numbers import root_mean_square
from gaugebook.operators.series import daily_window, daily_highs, lag_calendar_days

DAYS_PER_YEAR = 365.25
HIGH_LAG_COLUMNS = [f"high_{days}" for days in range(1, 8)]

# A covariance this small relative to its mean product is floating-point summation error, e.g. for a constant series.
SUMMATION_TOLERANCE = 1e-12


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, str],
    target: str,
    penalty: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Fit a ridge regression per key, minimising squared error plus ``penalty`` times the squared weights.

    Spark reduces each group, regardless of size, to its sufficient statistics (sums and sums of products).
    Only those are sent to Python, where all groups in a batch are solved at once. The intercept isn't penalised.

    Args:
        features: Mapping from output weight name to feature column.
        extra_aggs: Additional aggregates to compute in the same pass.

    Returns:
        The keys, ``case_count``, ``intercept``, the weights, ``rmse`` and the additional aggregates.
    """
    variables = [col(name) for name in (*features.values(), target)]
    num_vars = len(variables)
    upper = np.triu_indices(num_vars)
    output_cols = ["intercept", *features, "rmse"]

    @pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def solve(
        counts: pd.Series, sums: pd.Series, product_sums: pd.Series
    ) -> pd.DataFrame:
        inv_counts = 1 / counts.to_numpy()[:, None]
        means = np.stack(sums) * inv_counts
        products = np.empty((len(counts), num_vars, num_vars))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = (
            np.stack(product_sums) * inv_counts
        )
        covariance = products - means[:, :, None] * means[:, None, :]
        covariance[np.abs(covariance) < SUMMATION_TOLERANCE * np.abs(products)] = 0
        ridge = np.eye(num_vars - 1) * penalty * inv_counts[:, :, None]
        weights = (
            np.linalg.pinv(covariance[:, :-1, :-1] + ridge, hermitian=True)
            @ covariance[:, :-1, -1:]
        )[..., 0]
        # The residual is the target minus the weighted features; its mean is the intercept.
        residual_coefs = np.column_stack([-weights, np.ones(len(counts))])
        variance = np.einsum("gi,gij,gj->g", residual_coefs, covariance, residual_coefs)
        fitted = [
            (residual_coefs * means).sum(axis=1),
            weights,
            np.sqrt(np.maximum(variance, 0)),
        ]
        return pd.DataFrame(np.column_stack(fitted), columns=output_cols)

    moments = df.groupBy(*keys).agg(
        count("*").alias("case_count"),
        array(*[F.sum(value) for value in variables]).alias("sums"),
        array(
            *[F.sum(variables[i] * variables[j]) for i, j in zip(*upper, strict=True)]
        ).alias("product_sums"),
        *extra_aggs,
    )
    extra_cols = moments.drop(*keys, "case_count", "sums", "product_sums").columns
    solved = moments.withColumn("model", solve("case_count", "sums", "product_sums"))
    return solved.select(*keys, "case_count", "model.*", *extra_cols)


def with_lagged_highs(highs: DataFrame) -> DataFrame:
    """Add lags ``high_1`` to ``high_7`` and their mean, dropping rows that lack any of the previous seven days."""
    *recent_lags, oldest_lag = HIGH_LAG_COLUMNS
    lags = {
        name: lag("high", days).over(daily_window())
        for days, name in enumerate(recent_lags, start=1)
    }
    return (
        highs.withColumns(
            {
                **lags,
                oldest_lag: lag_calendar_days(
                    "high", len(HIGH_LAG_COLUMNS), daily_window()
                ),
            }
        )
        .dropna(subset=oldest_lag)
        .withColumn("baseline", sum(map(col, HIGH_LAG_COLUMNS)) / len(HIGH_LAG_COLUMNS))
    )


def fit_seasonal_curves(
    observations: DataFrame,
    origin: date = date(2022, 1, 1),
    min_days: int = LONG_SERIES_DAYS,
) -> DataFrame:
    """Fit an annual cycle and linear trend to each long series, with time measured in years from ``origin``."""
    years = datediff("weather_date", lit(origin)) / DAYS_PER_YEAR
    examples = daily_highs(observations).withColumns(
        {
            "years": years,
            "sine": sin(2 * math.pi * years),
            "cosine": cos(2 * math.pi * years),
        }
    )
    features = {"trend_per_year": "years", "sine_term": "sine", "cosine_term": "cosine"}
    curves = fit_ridge(examples, ["location_name"], features, "high", 0.0)
    return curves.filter(col("case_count") >= min_days).withColumnRenamed(
        "case_count", "day_count"
    )


def fit_autoregressions(
    observations: DataFrame, min_examples: int = 100, penalty: float = 1.0
) -> DataFrame:
    """Fit an AR(7) model of daily highs per location, and report its RMSE alongside a rolling-mean baseline's."""
    features = {
        f"weight_{days}": name for days, name in enumerate(HIGH_LAG_COLUMNS, start=1)
    }
    baseline_rmse = root_mean_square(col("baseline") - col("high")).alias(
        "baseline_rmse"
    )
    examples = with_lagged_highs(daily_highs(observations))
    models = fit_ridge(
        examples, ["location_name"], features, "high", penalty, baseline_rmse
    )
    return models.filter(col("case_count") >= min_examples)


def fit_forecast_corrections(
    history: DataFrame,
    observations: DataFrame,
    min_examples: int = 30,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a linear correction per lead time from the issued forecast and the last high in its training window."""
    scored = with_observed_highs(
        get_distinct_predictions(history),
        observations,
        high="forecast_date",
        last_high="train_end_date",
    )
    features = {
        "forecast_weight": "predicted_temp_max",
        "last_high_weight": "last_high",
    }
    rmse_before = root_mean_square(forecast_error()).alias("rmse_before")
    return (
        fit_ridge(scored, ["lead_days"], features, "high", penalty, rmse_before)
        .filter(col("case_count") >= min_examples)
        .select(
            "lead_days",
            "case_count",
            "intercept",
            *features,
            "rmse_before",
            col("rmse").alias("rmse_after"),
        )
    )
