"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from gaugebook.functions.dates import explode_periods
from gaugebook.functions.numbers import is_finite, percent_change
from gaugebook.operators.series import daily_window, daily_highs, lag_calendar_days

# Sketch sizes and their approximation errors.
QUANTILE_SKETCH_SIZE = 1024  # rank error within about 0.3%
SWING_PERCENTILE_ACCURACY = 1000  # rank error within 0.1%
DISTINCT_SKETCH_BITS = 14  # standard error of 0.8%
MAX_TRACKED_NAMES = 1500  # count error within 0.2% of total rows

# Number of intermediate groups used to combine per-partition name sketches before the final merge.
MERGE_GROUPS = 256


def estimate_high_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of all highs per month and year. Yearly values merge the monthly KLL sketches."""
    monthly_sketches = (
        observations.filter(is_finite("temp_max"))
        .groupBy(trunc("weather_date", "month").alias("month_start"))
        .agg(kll_sketch_agg_double("temp_max", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    period_sketches = (
        monthly_sketches.select(
            "sketch", explode_periods("month_start", ["month", "year"])
        )
        .groupBy("grain", "period_start")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    return period_sketches.select(
        "grain",
        "period_start",
        kll_sketch_get_n_double("sketch").alias("value_count"),
        *[
            kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p:02d}")
            for p in (5, 50, 95)
        ],
    )


def estimate_swing_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute day-over-day percent change in each location's high."""
    percentiles = (50, 90, 99)
    return (
        daily_highs(observations)
        .withColumn("previous", lag_calendar_days("high", 1, daily_window()))
        .withColumn("swing", F.abs(percent_change(col("high"), col("previous"))))
        .dropna(subset="swing")
        .groupBy("location_name")
        .agg(
            count("*").alias("swing_count"),
            percentile_approx(
                "swing", [p / 100 for p in percentiles], SWING_PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns({f"p{p}": col("quantiles")[i] for i, p in enumerate(percentiles)})
        .drop("quantiles")
    )


def count_reporting_locations(
    observations: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate the number of distinct locations reporting a high per day and over the trailing ``window_days``."""
    # Hash the names because the HLL sketch ignores empty strings.
    daily_sketches = (
        observations.filter(is_finite("temp_max"))
        .groupBy(col("weather_date").alias("reported_on"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("location_name"), DISTINCT_SKETCH_BITS).alias(
                "names"
            ),
        )
        .withColumn("locations", hll_sketch_estimate("names"))
    )
    is_report_date = col("weather_date") == col("reported_on")
    return (
        daily_sketches.withColumn(
            "offset", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .withColumn("weather_date", date_add("reported_on", col("offset")))
        .groupBy("weather_date")
        .agg(
            F.max(when(is_report_date, col("rows"))).alias("row_count"),
            F.max(when(is_report_date, col("locations"))).alias("locations_1_day"),
            hll_sketch_estimate(hll_union_agg("names")).alias(
                f"locations_{window_days}_days"
            ),
        )
        .dropna(subset="row_count")
    )


def find_frequent_names(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all names with at least ``min_share`` of the rows, and none below half that share.

    The guarantee holds for ``min_share >= 0.01``.
    """
    max_tracked = lit(MAX_TRACKED_NAMES)
    partial_sketches = (
        observations.select(
            "location_name", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("location_name"), max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail merging zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_names = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        merged.select("total_rows", inline(top_names))
        .filter(col("count") >= 0.75 * min_share * col("total_rows"))
        .select(
            col("item").alias("location_name"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
