"""The rolling-mean forecast and its variants, computed for all locations in a single query plan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    desc,
    element_at,
    explode,
    flatten,
    get,
    isnan,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from gaugebook.functions.numbers import array_mean, array_tail, is_finite, nan_as_null
from gaugebook.operators.locations import get_configured_names, get_valid_entries
from gaugebook.operators.neighbours import materialize_points, find_nearest_candidate
from gaugebook.operators.series import daily_highs
from gaugebook.operators.skew import top_n_per_key, build_lookup_table, split_hot_keys
from gaugebook.schemas import METRICS, OBSERVATION_KEY
from gaugebook.settings import DEFAULT_FORECAST, ForecastSettings


def collect_last_values(
    history: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Collect the last ``window_size`` non-null, non-NaN entries of ``value`` per key, oldest first."""
    valid_rows = history.filter(col("value").isNotNull() & ~isnan("value"))
    latest_rows = top_n_per_key(
        valid_rows, keys, [desc("weather_date"), desc("value")], window_size
    )
    sorted_entries = sort_array(collect_list(struct("weather_date", "value")))
    return latest_rows.groupBy(*keys).agg(sorted_entries["value"].alias("last_values"))


def training_summary(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    settings: ForecastSettings,
    metrics: Sequence[str],
) -> DataFrame:
    """Summarize the training data per configured location name and metric, including names without history.

    The training date range includes rows with missing values. The forecast starts on the day after
    that range ends, or on ``as_of`` if there is no history.
    """
    metrics = list(dict.fromkeys(metrics))
    if not metrics or not set(metrics) <= set(METRICS) & set(observations.columns):
        raise ValueError(
            f"metrics must be metric columns of the observations, got {metrics}"
        )

    history = observations.filter(col("weather_date") >= settings.first_day(as_of))
    history_stats = history.groupBy("location_name").agg(
        count("*").alias("history_rows"), *_training_date_aggregates()
    )
    unpivoted = history.unpivot(OBSERVATION_KEY, metrics, "metric", "value")
    series_key = ["location_name", "metric"]
    return (
        get_configured_names(locations)
        .join(history_stats, "location_name", "left")
        .withColumn("metric", explode(lit(metrics)))
        .join(
            collect_last_values(unpivoted, series_key, settings.window),
            series_key,
            "left",
        )
        .withColumns(
            {
                "history_rows": zeroifnull("history_rows"),
                **_cold_start_defaults(lit(as_of)),
            }
        )
    )


def explode_horizon(
    forecasts: DataFrame, first_date: Column, horizon_days: int
) -> DataFrame:
    """Explode each row into ``horizon_days`` rows, adding a 1-based ``step_no`` and a ``forecast_date``."""
    steps = lit(list(range(1, horizon_days + 1))).cast("array<int>")
    exploded = forecasts.withColumn("step_no", explode(steps))
    return exploded.withColumn(
        "forecast_date", date_add(first_date, col("step_no") - 1)
    )


def rolling_mean_forecast(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast every day of the horizon as the mean of each configured location name's latest values."""
    return _flat_forecast(
        training_summary(observations, locations, as_of, settings, [settings.target]),
        settings,
    )


def rolling_mean_forecasts_by_day(
    stored: DataFrame,
    incoming: DataFrame,
    locations: DataFrame,
    as_of_dates: Sequence[date],
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Compute a point-in-time forecast per ``as_of`` date, as if each incoming run was loaded on its run date.

    Each run is first aggregated to one row per location name and date, keeping only the values that
    can affect a forecast. That row is valid until the date of the key's next run. It is exploded by
    ``as_of`` only after the last shuffle, so extra dates don't increase the shuffle size. Only hot
    keys are also pre-reduced before that shuffle; all other keys are shuffled once.
    """
    value = nan_as_null(settings.target).alias("value")
    version_key = [*OBSERVATION_KEY, "run_ts"]
    combined = stored.select(*OBSERVATION_KEY, value).unionByName(
        incoming.select(*version_key, value), True
    )
    recent = combined.filter(
        col("weather_date") >= settings.first_day(min(as_of_dates))
    )
    as_of = col("as_of")
    exploded_dates = explode(lit(list(as_of_dates)))
    sorted_values = flatten(
        sort_array(collect_list(struct("weather_date", "values")))["values"]
    )

    def keep_top_values(df: DataFrame) -> DataFrame:
        return top_n_per_key(df, version_key, [desc("value")], settings.window).drop(
            "rank_no"
        )

    regular_rows, hot_key_rows, num_partitions = split_hot_keys(recent, "location_name")
    summaries = (
        keep_top_values(
            regular_rows.unionByName(keep_top_values(hot_key_rows)).repartition(
                num_partitions, "location_name"
            )
        )
        .groupBy(version_key)
        .agg(sort_array(collect_list("value")).alias("values"))
        .withColumn(
            "next_run",
            lead("run_ts").over(Window.partitionBy(*OBSERVATION_KEY).orderBy("run_ts")),
        )
        .withColumn("as_of", exploded_dates)
        .filter(col("run_ts").isNull() | (to_date("run_ts") <= as_of))
        .filter(col("next_run").isNull() | (to_date("next_run") > as_of))
        .filter(col("weather_date") >= date_sub(as_of, settings.lookback_days))
        .groupBy("location_name", "as_of")
        .agg(
            *_training_date_aggregates(),
            array_tail(sorted_values, settings.window).alias("last_values"),
        )
    )
    location_dates = get_configured_names(locations).withColumn("as_of", exploded_dates)
    summary = location_dates.join(
        summaries, ["location_name", "as_of"], "left"
    ).withColumns(_cold_start_defaults(as_of))
    return _flat_forecast(summary, settings, "as_of")


def metric_forecasts(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    metrics: Sequence[str] = METRICS,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Compute the rolling-mean forecast for each metric, along with the number of values used."""
    summary = training_summary(observations, locations, as_of, settings, metrics)
    predicted = summary.withColumn(
        "prediction", array_mean(col("last_values"), settings.fallback)
    )
    return explode_horizon(predicted, col("first_date"), settings.horizon_days).select(
        "location_name",
        "metric",
        "forecast_date",
        "prediction",
        size("last_values").alias("values_used"),
    )


def check_forecast_readiness(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Return each configured location name's training summary and its first failed check, or ``ready``."""
    value_count = size("last_values")
    status = (
        when(col("history_rows") == 0, "no_history")
        .when(value_count == 0, "no_values")
        .when(col("train_end_date") < as_of, "stale")
        .when(value_count < settings.window, "short")
        .otherwise("ready")
    )
    return training_summary(
        observations, locations, as_of, settings, [settings.target]
    ).select(
        "location_name",
        "history_rows",
        "train_start_date",
        "train_end_date",
        "last_values",
        status.alias("readiness"),
    )


def recursive_forecast(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Compute a recursive rolling-mean forecast, feeding each day's prediction into the next day's window."""

    def append_prediction(values: Column, _step: Column) -> Column:
        return array_append(
            values, array_mean(array_tail(values, settings.window), settings.fallback)
        )

    steps = array_repeat(lit(0), settings.horizon_days)
    summary = training_summary(
        observations, locations, as_of, settings, [settings.target]
    )
    extended = summary.withColumn(
        "course",
        aggregate(steps, col("last_values").cast("array<double>"), append_prediction),
    )
    return explode_horizon(extended, col("first_date"), settings.horizon_days).select(
        "location_name",
        "step_no",
        "forecast_date",
        element_at("course", size("last_values") + col("step_no")).alias(
            "predicted_temp_max"
        ),
    )


def smoothed_trend_forecast(
    observations: DataFrame,
    horizon_days: int = DEFAULT_FORECAST.horizon_days,
    smoothing_level: float = 0.5,
    smoothing_trend: float = 0.1,
    damping: float = 0.8,
) -> DataFrame:
    """Forecast daily highs using exponential smoothing with a damped trend (Gardner and McKenzie, 1985).

    The recurrence runs over one array per location name, which holds at most one high per calendar day.
    """

    def make_state(level: Column, trend: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, high: Column) -> Column:
        damped_trend = damping * state["trend"]
        level = smoothing_level * high + (1 - smoothing_level) * (
            state["level"] + damped_trend
        )
        return make_state(
            level,
            smoothing_trend * (level - state["level"])
            + (1 - smoothing_trend) * damped_trend,
        )

    series = (
        daily_highs(observations)
        .groupBy("location_name")
        .agg(
            F.max("weather_date").alias("last_date"),
            sort_array(collect_list(struct("weather_date", "high")))["high"].alias(
                "highs"
            ),
        )
    )
    final_state = aggregate(
        F.slice("highs", 2, size("highs")),
        make_state(get("highs", 0), lit(0.0)),
        update_state,
    )
    fitted = series.select("location_name", "last_date", final_state.alias("final"))
    trend_multipliers = [
        sum(damping**day for day in range(1, step + 1))
        for step in range(1, horizon_days + 1)
    ]
    trend_multiplier = element_at(lit(trend_multipliers), col("step_no"))
    return explode_horizon(fitted, date_add("last_date", 1), horizon_days).select(
        "location_name",
        "forecast_date",
        (col("final.level") + col("final.trend") * trend_multiplier).alias(
            "predicted_temp_max"
        ),
    )


def nearest_neighbour_forecasts(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    radius_km: float = 100.0,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Impute a prediction for each named entry without recent values from the nearest entry that has one.

    Entries with a duplicate name are excluded as donors, because their history mixes several sites.
    """
    history = observations.filter(
        (col("weather_date") >= settings.first_day(as_of)) & is_finite(settings.target)
    )
    recent = collect_last_values(
        history.withColumn("value", col(settings.target)),
        ["location_name"],
        settings.window,
    )
    predictions = recent.select(
        "location_name", array_mean(col("last_values"), settings.fallback).alias("mean")
    )
    name_lookup = build_lookup_table(
        locations.unionByName(predictions, allowMissingColumns=True),
        ["location_name"],
        count("location_id").alias("entry_count"),
        F.max("mean").alias("prediction"),
    )
    named_entries = get_valid_entries(locations).join(name_lookup, "location_name")
    points = materialize_points(
        named_entries, "location_id", "location_name", "entry_count", "prediction"
    )
    recipients = points.filter(col("prediction").isNull()).select(
        "id", "position", "location_name"
    )
    donors = points.filter(col("prediction").isNotNull() & (col("entry_count") == 1))
    donor_predictions = donors.select(col("id").alias("neighbour_id"), "prediction")
    return recipients.join(
        find_nearest_candidate(recipients, donors, radius_km).join(
            donor_predictions, "neighbour_id"
        ),
        "id",
        "left",
    ).select(
        col("id").alias("location_id"),
        "location_name",
        col("neighbour_id").alias("donor_id"),
        "distance_km",
        coalesce("prediction", lit(settings.fallback)).alias("predicted_temp_max"),
    )


def _training_date_aggregates() -> list[Column]:
    return [
        F.min("weather_date").alias("train_start_date"),
        F.max("weather_date").alias("train_end_date"),
    ]


def _cold_start_defaults(as_of: Column) -> dict[str, Column]:
    return {
        "last_values": coalesce("last_values", array()),
        "first_date": coalesce(date_add("train_end_date", 1), as_of),
    }


def _flat_forecast(
    summary: DataFrame, settings: ForecastSettings, *extra_columns: str
) -> DataFrame:
    predicted = summary.withColumn(
        "predicted_temp_max", array_mean(col("last_values"), settings.fallback)
    )
    return explode_horizon(predicted, col("first_date"), settings.horizon_days).select(
        *extra_columns,
        "location_name",
        "forecast_date",
        "predicted_temp_max",
        lit(settings.model_name).alias("model_name"),
        "train_start_date",
        "train_end_date",
    )
