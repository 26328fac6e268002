"""Summary tables for dashboards."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    floor,
    lit,
    map_from_entries,
    pmod,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from gaugebook.functions.dates import explode_periods
from gaugebook.functions.geo import has_coordinates
from gaugebook.functions.numbers import finite_or_null, is_finite
from gaugebook.operators.locations import get_configured_names
from gaugebook.operators.series import WET_DAY_MM, daily_highs, has_rain_value
from gaugebook.operators.skew import top_n_per_key, reduce_series
from gaugebook.schemas import OBSERVATION_KEY

DAYS_PER_WEEK = 7


def get_latest_conditions(
    observations: DataFrame, forecasts: DataFrame, locations: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest high, its age, its week-over-week change and tomorrow's forecast per configured location."""
    # Bucket by date modulo 8: each of the last eight days is the latest in its own bucket. Eight
    # rows per location therefore cover the week, and the rest of the history is never shuffled.
    latest_per_bucket = (
        observations.filter(is_finite("temp_max") & (col("weather_date") <= as_of))
        .groupBy("location_name", pmod(unix_date("weather_date"), DAYS_PER_WEEK + 1))
        .agg(F.max(struct("weather_date", "temp_max")).alias("latest"))
    )
    recent_highs = latest_per_bucket.groupBy("location_name").agg(
        F.max("latest.weather_date").alias("last_date"),
        map_from_entries(collect_list("latest")).alias("highs"),
    )
    next_day_forecasts = (
        forecasts.filter(
            is_finite("predicted_temp_max")
            & (col("forecast_date") == as_of + timedelta(days=1))
        )
        .groupBy("location_name")
        .agg(
            F.max(struct("created_at", "predicted_temp_max"))[
                "predicted_temp_max"
            ].alias("tomorrow_forecast")
        )
    )
    latest_high = try_element_at("highs", "last_date")
    return (
        get_configured_names(locations)
        .join(recent_highs, "location_name", "left")
        .join(next_day_forecasts, "location_name", "left")
        .select(
            "location_name",
            "last_date",
            latest_high.alias("high"),
            datediff(lit(as_of), "last_date").alias("days_behind"),
            (
                latest_high
                - try_element_at("highs", date_sub("last_date", DAYS_PER_WEEK))
            ).alias("week_change"),
            "tomorrow_forecast",
        )
    )


def compute_period_summaries(
    observations: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Aggregate temperature and rainfall per location and period."""
    readings = observations.withColumns(
        {
            "high": finite_or_null("temp_max"),
            "low": finite_or_null("temp_min"),
            "rain": when(has_rain_value(), col("precip_mm")),
        }
    )
    # Partition by series before exploding so each day is shuffled once instead of once per grain.
    return (
        reduce_series(readings, OBSERVATION_KEY, high=F.max, low=F.min, rain=F.max)
        .select("*", explode_periods("weather_date", grains))
        .groupBy("location_name", "grain", "period_start")
        .agg(
            count("*").cast("int").alias("day_count"),
            avg("high").alias("mean_high"),
            F.max("high").alias("max_high"),
            F.min("low").alias("min_low"),
            F.sum("rain").alias("rain_mm"),
            count_if(col("rain") >= WET_DAY_MM).cast("int").alias("wet_days"),
        )
    )


def aggregate_highs_by_grid_cell(
    observations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate monthly highs per grid cell, weighting each site (coordinate pair) equally."""
    site_key = ["latitude", "longitude"]
    monthly_site_stats = (
        observations.filter(is_finite("temp_max") & has_coordinates())
        .groupBy(*site_key, "weather_date")
        .agg(F.max("temp_max").alias("high"))
        .groupBy(*site_key, trunc("weather_date", "month").alias("month_start"))
        .agg(avg("high").alias("site_mean"), F.max("high").alias("site_max"))
    )
    cell_lat, cell_lon = (
        (floor(floor(name) / cell_degrees) * cell_degrees).cast("int")
        for name in site_key
    )
    return monthly_site_stats.groupBy(
        cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"), "month_start"
    ).agg(
        count("*").alias("site_count"),
        avg("site_mean").alias("mean_high"),
        F.max("site_max").alias("max_high"),
    )


def rank_hottest_per_day(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hottest locations per day, breaking ties by name."""
    ranked = top_n_per_key(
        daily_highs(observations),
        ["weather_date"],
        [desc("high"), "location_name"],
        top_n,
    )
    return ranked.select("weather_date", "rank_no", "location_name", "high")
