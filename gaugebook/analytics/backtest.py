"""Rolling-origin backtests of the rolling-mean forecast on each series of daily highs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    element_at,
    inline,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gaugebook.functions.numbers import EPSILON, percentile_rank
from gaugebook.operators.series import calendar_window, daily_highs
from gaugebook.settings import DEFAULT_FORECAST, LOOKBACK_DAYS, ForecastSettings


def compute_backtest_scores(
    observations: DataFrame, settings: ForecastSettings = DEFAULT_FORECAST
) -> DataFrame:
    """Compute rolling-mean bias and MAE, and the persistence baseline's MAE, per location and lead time."""

    def build_lead_metrics(lead: int) -> Column:
        target = col(_target_column_name(lead))
        error = col("prediction") - target
        return struct(
            lit(lead).alias("lead_days"),
            F.count(target).alias("case_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            avg(F.abs(col("high") - target)).alias("persistence_mae"),
        )

    return (
        _build_forecast_origins(observations, settings)
        .groupBy("location_name")
        .agg(array(*map(build_lead_metrics, _leads(settings))).alias("leads"))
        .select("location_name", inline("leads"))
        .filter(col("case_count") > 0)
    )


def evaluate_window_sizes(
    observations: DataFrame,
    window_sizes: Sequence[int] = (1, 3, 7, 14, 30),
    min_samples: int = 30,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute next-day MAE per location and window size, and flag the best size. Ties go to the smallest."""

    def score_window(window_size: int) -> Column:
        error = col(f"mean_{window_size}") - col(_target_column_name(1))
        return struct(
            lit(window_size).alias("window_size"), avg(F.abs(error)).alias("mae")
        )

    origins = _with_lag_and_lead_highs(
        observations, max(window_sizes), lookback_days, horizon_days=1
    ).withColumns(
        {
            f"mean_{window_size}": _trailing_mean(window_size)
            for window_size in window_sizes
        }
    )
    min_mae = array_min("scores.mae")
    best_size = array_min(
        F.filter("scores", lambda score: score["mae"] - min_mae <= EPSILON)[
            "window_size"
        ]
    )
    return (
        origins.groupBy("location_name")
        .agg(
            F.count(_target_column_name(1)).alias("case_count"),
            array(*map(score_window, window_sizes)).alias("scores"),
        )
        .filter(col("case_count") >= min_samples)
        .select(
            "location_name", "case_count", best_size.alias("best"), inline("scores")
        )
        .withColumn("is_best", col("window_size") == col("best"))
        .select("location_name", "window_size", "case_count", "mae", "is_best")
    )


def compute_prediction_intervals(
    observations: DataFrame,
    percentiles: tuple[int, int] = (10, 90),
    min_samples: int = 20,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Return each location's latest forecast with prediction intervals from its residual percentiles per lead time."""
    residual_count = size("errors").cast("bigint")

    def collect_residuals(lead: int) -> Column:
        sorted_residuals = sort_array(
            collect_list(col(_target_column_name(lead)) - col("prediction"))
        )
        return struct(lit(lead).alias("lead_days"), sorted_residuals.alias("errors"))

    def compute_bound(percentile: int) -> Column:
        residual = element_at("errors", percentile_rank(residual_count, percentile))
        return when(residual_count >= min_samples, col("predicted_temp_max") + residual)

    latest_forecasts = (
        _build_forecast_origins(observations, settings)
        .groupBy("location_name")
        .agg(
            F.max("weather_date").alias("last_date"),
            max_by("prediction", "weather_date").alias("predicted_temp_max"),
            array(*map(collect_residuals, _leads(settings))).alias("leads"),
        )
    )
    return latest_forecasts.select(
        "location_name", "last_date", "predicted_temp_max", inline("leads")
    ).select(
        "location_name",
        date_add("last_date", col("lead_days")).alias("forecast_date"),
        "predicted_temp_max",
        residual_count.alias("error_count"),
        compute_bound(percentiles[0]).alias("lower_bound"),
        compute_bound(percentiles[1]).alias("upper_bound"),
    )


def _build_forecast_origins(
    observations: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return each daily high with the prediction made on that date and one target column per lead time."""
    highs = _with_lag_and_lead_highs(
        observations, settings.window, settings.lookback_days, settings.horizon_days
    )
    return highs.withColumn("prediction", _trailing_mean(settings.window))


def _with_lag_and_lead_highs(
    observations: DataFrame, window_size: int, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Return daily highs with lag and lead columns. Lags older than ``lookback_days`` are null."""
    series_window = calendar_window()

    def build_lag_column(offset: int) -> Column:
        is_recent = (
            datediff("weather_date", lag("weather_date", offset).over(series_window))
            <= lookback_days
        )
        return when(is_recent, lag("high", offset).over(series_window)).alias(
            f"high_before_{offset}"
        )

    return daily_highs(observations).select(
        "*",
        *map(build_lag_column, range(1, window_size)),
        *_lead_high_columns(horizon_days),
    )


def _trailing_mean(window_size: int) -> Column:
    """Return the mean of the last ``window_size`` highs. Values outside the lookback are never summed."""
    lagged_highs = [col(f"high_before_{offset}") for offset in range(1, window_size)]
    count = sum((high.isNotNull().cast("int") for high in lagged_highs), lit(1))
    return sum(map(zeroifnull, lagged_highs), col("high")) / count


def _lead_high_columns(horizon_days: int) -> list[Column]:
    """Return the high exactly N calendar days later for each lead N. Date gaps can only reduce its row offset."""
    series_window = calendar_window()
    candidates = [
        (
            datediff(
                F.lead("weather_date", offset).over(series_window), "weather_date"
            ),
            F.lead("high", offset).over(series_window),
        )
        for offset in range(1, horizon_days + 1)
    ]
    return [
        coalesce(
            *[when(days_ahead == lead, high) for days_ahead, high in candidates[:lead]]
        ).alias(_target_column_name(lead))
        for lead in range(1, horizon_days + 1)
    ]


def _leads(settings: ForecastSettings) -> range:
    return range(1, settings.horizon_days + 1)


def _target_column_name(lead: int) -> str:
    return f"high_after_{lead}"
