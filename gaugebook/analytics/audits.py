"""Data quality audits for issues that the mart's own tests don't detect."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    to_date,
    when,
)

from gaugebook.functions.numbers import is_finite, nan_as_null
from gaugebook.functions.windows import unbounded_frame
from gaugebook.operators.series import consecutive_runs, daily_highs
from gaugebook.operators.skew import with_trailing_window_columns
from gaugebook.operators.staging import with_key_check

# The range of air temperatures on Earth, in degrees Celsius.
MIN_PLAUSIBLE_TEMP = -90.0
MAX_PLAUSIBLE_TEMP = 60.0


def find_duplicate_keys(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Find duplicate keys in each table. ``variants`` is 1 if the rows match apart from their write timestamp."""
    return _find_table_duplicates(
        observations, "raw_daily", "weather_date", "ingested_at"
    ).unionByName(
        _find_table_duplicates(
            forecasts, "forecast_daily", "forecast_date", "created_at"
        )
    )


def plausibility_rules() -> dict[str, Column]:
    """Return predicates that flag implausible observations, by rule name. Missing values are not violations."""
    high, low, mean = (
        nan_as_null(name) for name in ("temp_max", "temp_min", "temp_mean")
    )
    return {
        "min_above_max": low > high,
        "mean_outside": (mean > high) | (mean < low),
        "temperature_range": (least(high, low, mean) < MIN_PLAUSIBLE_TEMP)
        | (greatest(high, low, mean) > MAX_PLAUSIBLE_TEMP),
        "negative_rain": col("precip_mm") < 0,
    }


def count_plausibility_violations(observations: DataFrame) -> DataFrame:
    """Count violations per location and rule, with the first and last failure dates."""
    rules = plausibility_rules()
    violated_rules = array_compact(
        array(*[when(rule, name) for name, rule in rules.items()])
    )
    return (
        observations.filter(greatest(*rules.values()))
        .select(
            "location_name", "weather_date", explode(violated_rules).alias("rule_name")
        )
        .groupBy("location_name", "rule_name")
        .agg(
            count("*").alias("failures"),
            F.min("weather_date").alias("first_failure"),
            F.max("weather_date").alias("last_failure"),
        )
    )


def find_flatline_periods(observations: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days on which a location reports an identical high."""
    runs = consecutive_runs(daily_highs(observations), ["high"], min_days)
    return runs.select("location_name", "start_date", "end_date", "day_count", "high")


def find_spatial_outliers(
    observations: DataFrame, tolerance: float = 10.0, min_readings: int = 3
) -> DataFrame:
    """Find highs more than ``tolerance`` from the daily median of their one-degree grid cell.

    The median is computed from counts per distinct value, so window partition size is bounded by
    the number of distinct temperatures, even in a dense cell.
    """
    cell_key = ["cell_lat", "cell_lon", "weather_date"]
    reading_cols = [
        "location_name",
        "latitude",
        "longitude",
        "weather_date",
        "temp_max",
    ]
    readings = observations.filter(
        is_finite("latitude") & is_finite("longitude") & is_finite("temp_max")
    ).select(
        *reading_cols,
        floor("latitude").alias("cell_lat"),
        floor("longitude").alias("cell_lon")
    )
    cumulative_window = Window.partitionBy(*cell_key).orderBy("temp_max")
    cell_window = unbounded_frame(cumulative_window)
    is_at_or_above_median = 2 * col("up_to_here") >= col("cell_readings")
    outlier_values = (
        readings.distinct()
        .groupBy(*cell_key, "temp_max")
        .count()
        .withColumns(
            {
                "up_to_here": F.sum("count").over(cumulative_window),
                "cell_readings": F.sum("count").over(cell_window),
            }
        )
        .filter(col("cell_readings") >= min_readings)
        .withColumn(
            "cell_median",
            F.min(when(is_at_or_above_median, col("temp_max"))).over(cell_window),
        )
        .filter(F.abs(col("temp_max") - col("cell_median")) > tolerance)
    )
    outliers = readings.join(outlier_values, [*cell_key, "temp_max"])
    return outliers.select(*reading_cols, "cell_readings", "cell_median").distinct()


def compute_revision_stats(batches: DataFrame) -> DataFrame:
    """Compute how often and how much highs change between fetches, by observation age at the earlier fetch."""
    site_key = ["location_name", "latitude", "longitude"]
    site_date_key = [*site_key, "weather_date"]
    valid_rows = with_key_check(batches).filter(
        col("problem").isNull() & is_finite("temp_max")
    )
    highs_by_run = valid_rows.groupBy(*site_date_key, "run_ts").agg(
        F.max("temp_max").alias("high")
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier_high": lag("high").over(window),
            "earlier_run": lag("run_ts").over(window),
        }

    return (
        with_trailing_window_columns(
            highs_by_run,
            site_date_key,
            ["run_ts"],
            1,
            build_lag_columns,
            batches.select(site_key),
        )
        .dropna(subset="earlier_run")
        .withColumn("change", F.abs(col("high") - col("earlier_high")))
        .groupBy(datediff(to_date("earlier_run"), "weather_date").alias("age_days"))
        .agg(
            count("*").alias("pair_count"),
            count_if(col("change") > 0).alias("revised_count"),
            avg("change").alias("mean_change"),
            F.max("change").alias("largest_change"),
        )
    )


def _find_table_duplicates(
    df: DataFrame, table_name: str, date_col: str, timestamp_col: str
) -> DataFrame:
    variants = df.groupBy(*df.drop(timestamp_col).columns).agg(
        count("*").alias("copies"), F.max(timestamp_col).alias("written")
    )
    return (
        variants.groupBy("location_name", col(date_col).alias("key_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variants"),
            F.max("written").alias("last_written"),
        )
        .filter(col("row_count") > 1)
        .select(lit(table_name).alias("table_name"), "*")
    )
