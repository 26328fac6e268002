"""Unsupervised anomaly scoring of observations to detect likely sensor faults.

Each reading is converted to signals that are stable for a healthy sensor: its deviation from the
site's seasonal normal and from nearby sites, the consistency of its metrics, and the run length of
repeated values. Each signal's centre and spread are estimated from quantiles, which are robust to
the faults themselves. A reading's score is its largest absolute z-score.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    log,
    month,
    percentile,
    percentile_approx,
    rint,
    sqrt,
    when,
    xxhash64,
)

from gaugebook import schemas
from gaugebook.analytics.audits import plausibility_rules
from gaugebook.functions.geo import has_coordinates
from gaugebook.functions.numbers import clamp, finite_or_null
from gaugebook.operators.series import WET_DAY_MM, daily_window, lag_calendar_days
from gaugebook.operators.skew import build_lookup_table, split_hot_keys
from gaugebook.sources.scratch import materialize, scratch_scope
from gaugebook.sources.store import Store, TableSpec

SUSPECT_SCORE = 6.0

# Minimum score for a physically impossible reading.
IMPOSSIBLE_SCORE = 10.0

MIN_SEASON_DAYS = 10
MIN_CELL_SITES = 3

# One-degree grid cells are numbered in row-major order, from longitude -180 to 180 inclusive.
CELLS_PER_ROW = 361

# Signals are binned and clamped to bound the size of their histograms.
BIN_WIDTH = 0.05
MAX_SIGNAL = 200.0

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
INTERDECILE_RANGE_SIGMAS = 2.563

SIGNALS = (
    "season_high",
    "season_low",
    "neighbours",
    "daily_range",
    "mean_balance",
    "rain_amount",
    "stuck",
)

# Coordinates distinguish sites with the same name. Missing ones become NaN, which unlike null matches in joins.
_SITE_KEYS = ["site_lat", "site_lon", "location_name"]

# Reference values that each reading is compared against.
_CONTEXT_COLUMNS = [
    "high",
    "normal_high",
    "normal_low",
    "unchanged_days",
    "cell_anomaly",
]

SIGNAL_NORMS = TableSpec(
    "fault_signal_norms", "signal string, centre double, spread double"
)
FAULT_SCORES = TableSpec(
    "fault_scores",
    f"{schemas.OBSERVATIONS}, fault_score double, main_signal string, is_suspect boolean",
)


def score_readings(
    store: Store, observations: DataFrame, suspect_threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Fit and write ``fault_signal_norms``, then write and return every observation with its fault score.

    ``main_signal`` is the highest-scoring signal. A row with no values scores 0.
    """
    with scratch_scope(store.spark):
        signals = materialize(compute_fault_signals(observations), "fault-signals")
        norms = store[SIGNAL_NORMS].replace(fit_signal_norms(signals)).collect()

        scores = {
            norm.signal: F.abs(col(norm.signal) - norm.centre) / norm.spread
            for norm in norms
        }
        scores["impossible"] = when(
            greatest(*plausibility_rules().values()), IMPOSSIBLE_SCORE
        )
        main_signal = coalesce(
            *[when(scores[name] == col("fault_score"), name) for name in sorted(scores)]
        )
        scored = signals.withColumn(
            "fault_score", greatest(*scores.values(), lit(0.0))
        ).withColumns(
            {
                "main_signal": main_signal,
                "is_suspect": col("fault_score") >= suspect_threshold,
            }
        )
        return store[FAULT_SCORES].replace(scored)


def compute_fault_signals(observations: DataFrame) -> DataFrame:
    """Add one column per fault signal, with null where the signal can't be computed."""
    high, low, mean, rain = (finite_or_null(metric) for metric in schemas.METRICS)
    # A reading is only compared within its area: its grid cell, or its own site if it has no cell.
    areas = _with_site_and_cell(observations).select(
        *observations.columns, coalesce("cell", xxhash64(*_SITE_KEYS)).alias("area")
    )
    regular_rows, hot_rows, num_partitions = split_hot_keys(areas, "area")
    enriched = _with_partition_local_context(
        _with_site_and_cell(regular_rows.repartition(num_partitions, "area"))
    )
    return enriched.unionByName(
        _with_joined_context(_with_site_and_cell(hot_rows))
    ).select(
        *observations.columns,
        (high - col("normal_high")).alias("season_high"),
        (low - col("normal_low")).alias("season_low"),
        (high - col("normal_high") - col("cell_anomaly")).alias("neighbours"),
        (high - low).alias("daily_range"),
        (mean - (high + low) / 2).alias("mean_balance"),
        when(rain >= WET_DAY_MM, log(rain)).alias("rain_amount"),
        when(high == col("high"), sqrt(col("unchanged_days") - 1)).alias("stuck"),
    )


def fit_signal_norms(signals: DataFrame) -> DataFrame:
    """Estimate each signal's centre and spread from its histogram."""
    histogram = (
        signals.unpivot([], list(SIGNALS), "signal", "value")
        .dropna()
        .groupBy(
            "signal",
            (rint(clamp(col("value"), MAX_SIGNAL) / BIN_WIDTH) * BIN_WIDTH).alias(
                "value"
            ),
        )
        .count()
    )
    p10, median, p90 = (
        percentile("value", quantile, col("count")) for quantile in (0.1, 0.5, 0.9)
    )
    is_stuck = col("signal") == "stuck"
    spread = greatest((p90 - p10) / INTERDECILE_RANGE_SIGMAS, lit(2 * BIN_WIDTH))
    return histogram.groupBy("signal").agg(
        when(is_stuck, 0.0).otherwise(median).alias("centre"),
        when(is_stuck, _stuck_spread()).otherwise(spread).alias("spread"),
    )


def _stuck_spread() -> Column:
    """Return an aggregate for the spread that scales the ``stuck`` signal to an equivalent z-score.

    If a high repeats by chance with probability p, then n repeats are about as rare as a deviation
    of sqrt(-2 n ln p) standard deviations in a normal distribution. The signal is sqrt(n).
    """
    repeats = col("value") ** 2
    repeat_probability = (F.sum(col("count") * repeats / (repeats + 1)) + 1) / (
        F.sum("count") + 2
    )
    return 1 / sqrt(-2 * log(repeat_probability))


def _with_site_and_cell(df: DataFrame) -> DataFrame:
    """Add the site's coordinates and its one-degree grid ``cell``."""
    nan = lit(math.nan)
    cell = when(
        has_coordinates(), floor("latitude") * CELLS_PER_ROW + floor("longitude")
    )
    return df.withColumns(
        {
            "site_lat": coalesce("latitude", nan),
            "site_lon": coalesce("longitude", nan),
            "cell": cell,
        }
    )


def _with_partition_local_context(df: DataFrame) -> DataFrame:
    """Add the context columns to rows already partitioned by area, without another shuffle."""
    site_keys = ["area", *_SITE_KEYS]
    site_window = daily_window(site_keys)
    same_day_window = site_window.rangeBetween(Window.currentRow, Window.currentRow)
    daily = df.withColumns(
        {
            "high": F.max(finite_or_null("temp_max")).over(same_day_window),
            "low": F.max(finite_or_null("temp_min")).over(same_day_window),
            "opens_day": ~lag("weather_date")
            .over(site_window)
            .eqNullSafe(col("weather_date")),
        }
    )
    anomaly = when(
        col("opens_day") & col("cell").isNotNull(), col("high") - col("normal_high")
    )
    site_count, median = (
        agg.over(Window.partitionBy("area", "cell", "weather_date"))
        for agg in _cell_totals(anomaly)
    )
    has_key = col("location_name").isNotNull() & col("weather_date").isNotNull()
    return (
        _with_site_context(daily, site_keys, col("opens_day"))
        .withColumn("cell_anomaly", when(site_count >= MIN_CELL_SITES, median))
        .select(
            *df.columns,
            *[when(has_key, col(name)).alias(name) for name in _CONTEXT_COLUMNS],
        )
    )


def _with_joined_context(df: DataFrame) -> DataFrame:
    """Add the context columns for areas too large for one task, by aggregating per site and date and joining back."""
    join_keys = [*_SITE_KEYS, "weather_date"]
    extremes = F.max(finite_or_null("temp_max")).alias("high"), F.max(
        finite_or_null("temp_min")
    ).alias("low")
    daily = _with_site_context(
        df.groupBy(*join_keys, "cell").agg(*extremes), _SITE_KEYS, lit(True)
    )
    context = _with_cell_anomaly(materialize(daily.drop("low"), "site-days"))
    return df.join(context.select(*join_keys, *_CONTEXT_COLUMNS), join_keys, "left")


def _with_site_context(
    daily: DataFrame, site_keys: list[str], is_counted: Column
) -> DataFrame:
    """Add the calendar month's median temperatures and the total length in days of each run of identical highs.

    ``is_counted`` must be true for exactly one row per site and date.
    """
    month_window = Window.partitionBy(*site_keys, "month_no")

    def monthly_median(name: str) -> Column:
        value = when(is_counted, col(name))
        return when(
            count(value).over(month_window) >= MIN_SEASON_DAYS,
            F.median(value).over(month_window),
        )

    has_changed = ~coalesce(
        col("high") == lag_calendar_days("high", 1, daily_window(site_keys)), lit(False)
    )
    return (
        daily.withColumn(
            "changed_on", when(is_counted & has_changed, col("weather_date"))
        )
        .withColumn(
            "unchanged_since", F.max("changed_on").over(daily_window(site_keys))
        )
        .withColumn(
            "unchanged_days",
            count_if(is_counted).over(
                Window.partitionBy(*site_keys, "unchanged_since")
            ),
        )
        .withColumn("month_no", month("weather_date"))
        .withColumns(
            {"normal_high": monthly_median("high"), "normal_low": monthly_median("low")}
        )
        .drop("changed_on", "unchanged_since", "month_no")
    )


def _with_cell_anomaly(site_days: DataFrame) -> DataFrame:
    """Add the daily median anomaly across the sites in the same one-degree grid cell."""
    site_count, median = _cell_totals(col("high") - col("normal_high"))
    cell_anomaly = when(site_count >= MIN_CELL_SITES, median).alias("cell_anomaly")
    cell_lookup = build_lookup_table(
        site_days.dropna(subset="cell"), ["cell", "weather_date"], cell_anomaly
    )
    return site_days.join(cell_lookup.dropna(), ["cell", "weather_date"], "left")


def _cell_totals(anomaly: Column) -> tuple[Column, Column]:
    """Return aggregates for the anomalies' count and approximate median, which uses bounded memory."""
    return count(anomaly), percentile_approx(anomaly, 0.5, 100)
