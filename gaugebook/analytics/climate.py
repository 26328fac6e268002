"""Climate statistics over the full history of each location."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    datediff,
    dayofyear,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    transform_values,
    trunc,
    when,
    year,
)

from gaugebook.functions.numbers import EPSILON, array_sum, is_finite, percentile_rank
from gaugebook.functions.windows import unbounded_frame, preceding_frame
from gaugebook.operators.series import (
    WET_DAY_MM,
    daily_window,
    consecutive_runs,
    daily_highs,
    daily_rain,
    lag_calendar_days,
)
from gaugebook.schemas import OBSERVATION_KEY

LONG_SERIES_DAYS = 730


def compute_anomalies(observations: DataFrame) -> DataFrame:
    """Compute each high's anomaly and z-score relative to the location's mean for that calendar month."""
    stddev = col("deviation")
    return (
        daily_highs(observations)
        .withColumn("month_no", F.month("weather_date"))
        .withColumns(
            {
                "normal_high": avg("high").over(_calendar_month_window()),
                "deviation": F.stddev("high").over(_calendar_month_window()),
            }
        )
        .withColumn("anomaly", col("high") - col("normal_high"))
        .withColumn("z_score", when(stddev > EPSILON, col("anomaly") / stddev))
        .drop("month_no", "deviation")
    )


def find_hot_spells(
    observations: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with highs above the given percentile for the location."""
    rank_window = Window.partitionBy("location_name").orderBy("high")
    is_at_rank = row_number().over(rank_window) == percentile_rank(
        count("*").over(unbounded_frame(rank_window)), percentile
    )
    hot_days = (
        daily_highs(observations)
        .withColumn("high_at_rank", when(is_at_rank, col("high")))
        .withColumn(
            "threshold", F.max("high_at_rank").over(unbounded_frame(rank_window))
        )
        .filter(col("high") > col("threshold"))
    )
    excess = F.sum(col("high") - col("threshold")).alias("excess_degrees")
    return consecutive_runs(
        hot_days, ["threshold"], min_days, F.max("high").alias("peak_high"), excess
    ).select(
        "location_name",
        "start_date",
        "end_date",
        "day_count",
        "threshold",
        "peak_high",
        "excess_degrees",
    )


def compute_yearly_rain_extremes(observations: DataFrame) -> DataFrame:
    """Compute the maximum 1-day and 5-day rainfall and the longest dry spell per location and year."""
    five_day_window = daily_window().rowsBetween(-4, 0)
    continues_spell = (lag_calendar_days("rain", 1, daily_window()) < WET_DAY_MM) & (
        dayofyear("weather_date") > 1
    )
    spell_days = datediff("weather_date", F.max("fresh_start").over(daily_window())) + 1
    return (
        daily_rain(observations)
        .withColumns(
            {
                "five_day_rain": when(
                    lag_calendar_days("rain", 4, daily_window()).isNotNull(),
                    F.sum("rain").over(five_day_window),
                ),
                "fresh_start": when(continues_spell, None).otherwise(
                    col("weather_date")
                ),
            }
        )
        .withColumn("dry_days", when(col("rain") < WET_DAY_MM, spell_days).otherwise(0))
        .groupBy("location_name", year("weather_date").alias("year_no"))
        .agg(
            count("*").cast("int").alias("day_count"),
            F.max("rain").alias("max_1_day_mm"),
            F.max("five_day_rain").alias("max_5_day_mm"),
            F.max("dry_days").alias("longest_dry_spell"),
        )
    )


def find_record_breaking_days(observations: DataFrame) -> DataFrame:
    """Find days that break a location's record high for the calendar month, excluding its first year of data."""
    preceding_window = preceding_frame(_calendar_month_window().orderBy("weather_date"))
    # After filtering to record-setting days, each row's predecessor is the record it broke.
    record_highs = (
        daily_highs(observations)
        .withColumn("month_no", F.month("weather_date"))
        .withColumn("previous_record", F.max("high").over(preceding_window))
        .filter(
            col("previous_record").isNull() | (col("high") > col("previous_record"))
        )
    )
    return (
        record_highs.withColumns(
            {
                "previous_date": F.max("weather_date").over(preceding_window),
                "first_date": F.min("weather_date").over(preceding_window),
            }
        )
        .filter(year("first_date") < year("weather_date"))
        .drop("month_no", "first_date")
    )


def compute_monthly_degree_days(
    observations: DataFrame, base_temp: float = 18.0
) -> DataFrame:
    """Compute heating and cooling degree days per location and month, with year-to-date totals."""
    temperatures = (
        observations.filter(is_finite("temp_mean"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(struct("ingested_at", "temp_mean"))["temp_mean"].alias("temperature")
        )
    )
    monthly_totals = (
        temperatures.repartition("location_name")
        .groupBy("location_name", trunc("weather_date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("day_count"),
            F.sum(greatest(base_temp - col("temperature"), lit(0.0))).alias("heating"),
            F.sum(greatest(col("temperature") - base_temp, lit(0.0))).alias("cooling"),
        )
    )
    ytd_window = Window.partitionBy("location_name", year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumns(
        {
            f"{metric}_to_date": F.sum(metric).over(ytd_window)
            for metric in ("heating", "cooling")
        }
    )


def detect_change_points(
    observations: DataFrame,
    min_days: int = LONG_SERIES_DAYS,
    min_segment_days: int = 90,
) -> DataFrame:
    """Find the strongest change point in the mean anomaly of each series with at least ``min_days`` of data."""
    preceding_window = preceding_frame(daily_window())
    full_window = unbounded_frame(daily_window())
    splits = (
        daily_highs(observations)
        .repartition("location_name")
        .withColumn("month_no", F.month("weather_date"))
        .withColumn("anomaly", col("high") - avg("high").over(_calendar_month_window()))
        .select(
            *OBSERVATION_KEY,
            count("*").over(preceding_window).alias("earlier_days"),
            F.sum("anomaly").over(preceding_window).alias("earlier_sum"),
            count("*").over(full_window).alias("days"),
            F.sum("anomaly").over(full_window).alias("total"),
        )
    )
    days_before = col("earlier_days")
    days_after = col("days") - col("earlier_days")
    return (
        splits.filter(
            (col("days") >= min_days)
            & (least(days_before, days_after) >= min_segment_days)
        )
        .withColumn(
            "shift",
            (col("total") - col("earlier_sum")) / days_after
            - col("earlier_sum") / days_before,
        )
        .withColumn(
            "score", F.abs("shift") * sqrt(days_before * days_after / col("days"))
        )
        .withColumn("best_score", F.max("score").over(full_window))
        .filter(col("best_score") - col("score") <= EPSILON)
        .groupBy("location_name")
        .agg(
            F.min(
                struct(col("weather_date").alias("shift_date"), "shift", "score")
            ).alias("split")
        )
        .select("location_name", "split.*")
    )


def compute_network_index(
    observations: DataFrame, min_days: int = 20, iterations: int = 20
) -> DataFrame:
    """Compute a network-wide monthly temperature index, adjusted for sites being added and removed.

    The method alternates between location baselines (the mean of value minus index per calendar
    month) and the index (the mean of value minus baseline). Both steps are linear, so they combine
    into ``index = offset + weights * index``, where the weights link a month to the same calendar
    month in other years. Offsets and weights are computed in one pass over the data, and the
    iterations then run on twelve year-by-year matrices.
    """
    monthly_means = (
        daily_highs(observations)
        .repartition("location_name")
        .groupBy("location_name", trunc("weather_date", "month").alias("month_start"))
        .agg(avg("high").alias("value"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    equations = _index_equations(monthly_means)
    systems = equations.groupBy(F.month("month_start")).agg(
        collect_list(struct("*")).alias("months")
    )
    solved = systems.withColumn("index", _iterate_index(col("months"), iterations))
    return solved.select("index", inline("months")).select(
        "month_start",
        "location_count",
        col("index")[col("month_start")].alias("temperature_index"),
    )


def _index_equations(monthly_means: DataFrame) -> DataFrame:
    """Compute each month's location count, offset (mean anomaly from unadjusted baselines) and summed weights."""
    anomalies = monthly_means.withColumn("month_no", F.month("month_start")).select(
        "month_start",
        (col("value") - avg("value").over(_calendar_month_window())).alias("departure"),
        collect_list("month_start")
        .over(_calendar_month_window())
        .alias("baseline_months"),
    )
    is_same_month = col("other_month") == col("month_start")
    return (
        anomalies.withColumn("other_month", explode("baseline_months"))
        .groupBy("month_start", "other_month")
        .agg(
            F.sum(1 / size("baseline_months")).alias("weight"),
            count("*").alias("locations"),
            avg("departure").alias("departure"),
        )
        .groupBy("month_start")
        .agg(
            F.max(when(is_same_month, col("locations"))).alias("location_count"),
            F.max(when(is_same_month, col("departure"))).alias("offset"),
            map_from_entries(collect_list(struct("other_month", "weight"))).alias(
                "weights"
            ),
        )
    )


def _iterate_index(equations: Column, iterations: int) -> Column:
    """Run fixed-point iteration starting from zero and return a map from month to index value."""

    def to_month_map(values: Column) -> Column:
        return map_from_arrays(equations["month_start"], values).cast(
            "map<date, double>"
        )

    def update_index(index: Column, _iteration: Column) -> Column:
        def evaluate_equation(equation: Column) -> Column:
            weighted_terms = transform_values(
                equation["weights"], lambda month, weight: weight * index[month]
            )
            return (
                equation["offset"]
                + array_sum(map_values(weighted_terms)) / equation["location_count"]
            )

        return to_month_map(transform(equations, evaluate_equation))

    initial_index = to_month_map(array_repeat(lit(0.0), size(equations)))
    return aggregate(array_repeat(lit(0), iterations), initial_index, update_index)


def _calendar_month_window() -> WindowSpec:
    """Return a window partitioned by location and calendar month, spanning all years."""
    return Window.partitionBy("location_name", "month_no")
