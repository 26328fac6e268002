"""Daily time series with one value per location and date.

A location name shared by many sites has many rows per date. The aggregations here use partial
aggregation before the shuffle and leave at most one row per calendar day in each series, which
makes it safe to hold a whole series in one window partition or array.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from gaugebook.functions.numbers import is_finite, percent_change
from gaugebook.operators.locations import get_configured_names
from gaugebook.operators.skew import reduce_series
from gaugebook.schemas import OBSERVATION_KEY
from gaugebook.settings import LOOKBACK_DAYS

WET_DAY_MM = 1.0


def daily_highs(observations: DataFrame) -> DataFrame:
    """Return the maximum finite ``temp_max`` as ``high`` for each location and date that has one."""
    return (
        observations.filter(is_finite("temp_max"))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("temp_max").alias("high"))
    )


def partitioned_daily_highs(observations: DataFrame) -> DataFrame:
    """Compute :func:`daily_highs` and partition the result by location name in the same shuffle."""
    highs = observations.filter(is_finite("temp_max")).withColumn(
        "high", col("temp_max")
    )
    return reduce_series(highs, OBSERVATION_KEY, high=F.max)


def has_rain_value() -> Column:
    """Return whether ``precip_mm`` is finite and non-negative."""
    return is_finite("precip_mm") & (col("precip_mm") >= 0)


def daily_rain(observations: DataFrame) -> DataFrame:
    """Return the maximum valid ``precip_mm`` as ``rain`` for each location and date that has one."""
    return (
        observations.filter(has_rain_value())
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("precip_mm").alias("rain"))
    )


def filter_to_dates(
    observations: DataFrame, dates_df: DataFrame, *date_cols: str
) -> DataFrame:
    """Filter observations to the dates in the ``date_cols`` of ``dates_df``, without shuffling the observations.

    The number of distinct dates is bounded by the calendar, so they are safe to broadcast.
    """
    dates = dates_df.select(explode(array(*date_cols)).alias("weather_date")).distinct()
    return observations.join(broadcast(dates), "weather_date", "left_semi")


def daily_window(keys: Sequence[str] = ("location_name",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("weather_date")


def calendar_window() -> WindowSpec:
    """Return a per-location window ordered by epoch day, so range frames are measured in calendar days."""
    return Window.partitionBy("location_name").orderBy(unix_date("weather_date"))


def lag_calendar_days(col_name: str, days: int, window: WindowSpec) -> Column:
    """Return a column's value ``days`` calendar days earlier, or null if the series has a gap in that range."""
    is_contiguous = (
        datediff("weather_date", lag("weather_date", days).over(window)) == days
    )
    return when(is_contiguous, lag(col_name, days).over(window))


def consecutive_runs(
    daily_df: DataFrame, group_cols: Sequence[str], min_days: int, *aggregates: Column
) -> DataFrame:
    """Find maximal runs of at least ``min_days`` consecutive dates per location and ``group_cols``."""
    partition_cols = ["location_name", *group_cols]
    # Gaps and islands: the date minus the row number is constant within a run.
    anchor = date_sub("weather_date", row_number().over(daily_window(partition_cols)))
    return (
        daily_df.withColumn("anchor", anchor)
        .groupBy(*partition_cols, "anchor")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            *aggregates,
        )
        .filter(col("day_count") >= min_days)
        .drop("anchor")
    )


def calendar_trends(observations: DataFrame) -> DataFrame:
    """Compute the seven-day moving average and day-over-day change of daily highs, using calendar days."""
    week_window = calendar_window().rangeBetween(-6, 0)
    high, previous = col("high"), col("previous")
    return (
        daily_highs(observations)
        .select(
            "*",
            count("*").over(week_window).cast("int").alias("days_in_window"),
            avg(high).over(week_window).alias("avg_7_days"),
            lag_calendar_days("high", 1, calendar_window()).alias("previous"),
        )
        .withColumns(
            {
                "change_degrees": high - previous,
                "change_pct": percent_change(high, previous),
            }
        )
        .drop("previous")
    )


def best_known_values(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the latest observed high per location and date, falling back to the latest forecast."""

    def select_candidates(
        df: DataFrame, date_col: str, value_col: str, ts_col: str, is_observed: bool
    ) -> DataFrame:
        candidate = struct(
            lit(is_observed).alias("is_observed"),
            col(ts_col).alias("at"),
            col(value_col).alias("value"),
        )
        return df.filter(is_finite(value_col)).select(
            "location_name",
            col(date_col).alias("weather_date"),
            candidate.alias("claim"),
        )

    observed = select_candidates(
        observations, "weather_date", "temp_max", "ingested_at", is_observed=True
    )
    predicted = select_candidates(
        forecasts,
        "forecast_date",
        "predicted_temp_max",
        "created_at",
        is_observed=False,
    )
    return reduce_series(
        observed.unionByName(predicted), OBSERVATION_KEY, claim=F.max
    ).select(
        *OBSERVATION_KEY,
        col("claim.value").alias("temp_max"),
        (~col("claim.is_observed")).alias("is_forecast"),
        col("claim.at").alias("written_at"),
    )


def find_missing_ranges(
    observations: DataFrame,
    locations: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find date ranges with no rows, flagging those that start before the lookback window for backfill.

    Configured locations are checked through ``as_of``; other locations only through their last row.
    """
    observed_keys = observations.filter(col("weather_date") <= as_of).select(
        *OBSERVATION_KEY
    )
    # A sentinel row on the day after as_of lets trailing gaps be detected like any other gap.
    sentinels = get_configured_names(locations).withColumn(
        "weather_date", lit(as_of + timedelta(days=1))
    )
    return (
        reduce_series(observed_keys.unionByName(sentinels), OBSERVATION_KEY)
        .withColumn("next_date", lead("weather_date").over(daily_window()))
        .select(
            "location_name",
            date_add("weather_date", 1).alias("gap_start"),
            date_sub("next_date", 1).alias("gap_end"),
            (datediff("next_date", "weather_date") - 1).alias("day_count"),
        )
        .filter(col("day_count") > 0)
        .withColumn(
            "needs_backfill", col("gap_start") < as_of - timedelta(days=lookback_days)
        )
    )


def interpolate_short_gaps(observations: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return daily highs with gaps of at most ``max_gap_days`` filled by linear interpolation."""
    spans = daily_highs(observations).withColumns(
        {
            "span": datediff(lead("weather_date").over(daily_window()), "weather_date"),
            "rise": lead("high").over(daily_window()) - col("high"),
        }
    )
    gap_days = col("span") - 1
    step = col("step")
    steps = sequence(lit(0), when(gap_days <= max_gap_days, gap_days).otherwise(0))
    return spans.withColumn("step", explode(steps)).select(
        "location_name",
        date_add("weather_date", step).alias("weather_date"),
        when(step > 0, col("high") + col("rise") * step / col("span"))
        .otherwise(col("high"))
        .alias("high"),
        (step > 0).alias("is_filled"),
    )
