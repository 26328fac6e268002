"""Homogenize long series by detecting and correcting artificial breakpoints relative to their neighbours.

Nearby sites have similar weather, so their difference series is stable unless one was relocated or
got a new sensor. As in the pairwise method of Menne and Williams (2009), a breakpoint is attributed
to a site only if it appears against most of its neighbours. A series' breakpoints are fitted jointly,
and refitted whenever a new breakpoint is detected in a neighbour, until convergence. Breakpoints
have monthly resolution, and earlier values are adjusted to the level of the latest segment.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    month,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    try_element_at,
    when,
    year,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugebook.analytics.climate import LONG_SERIES_DAYS
from gaugebook.functions import geo
from gaugebook.functions.numbers import array_median, array_sum, is_finite
from gaugebook.learning.steps import (
    MIN_SEGMENT_MONTHS,
    MIN_NEIGHBOURS,
    detect_breakpoints,
)
from gaugebook.operators.neighbours import find_k_nearest
from gaugebook.operators.reach import split_by_name
from gaugebook.operators.series import partitioned_daily_highs
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Store, TableSpec

MIN_OVERLAP_DAYS = 15

BREAKPOINTS = TableSpec(
    "series_jumps", "location_name string, jump_date date, jump double, strength double"
)
ADJUSTED_HIGHS = TableSpec(
    "adjusted_highs",
    "location_name string, weather_date date, high double, adjustment double, adjusted_high double, status string",
)


@dataclass(frozen=True)
class BreakpointSettings:
    """Settings for neighbour selection and breakpoint detection.

    Attributes:
        neighbours: Number of nearest long series to compare each series with.
        radius_km: Maximum distance to a neighbour.
        min_strength: Minimum t-statistic that a breakpoint must reach against most neighbours.
        min_jump: Minimum level shift to correct, in degrees.
    """

    neighbours: int = 7
    radius_km: float = 300.0
    min_strength: float = 5.0
    min_jump: float = 0.5

    def __post_init__(self) -> None:
        if self.min_strength <= 0:
            raise ValueError("min_strength must be positive")


DEFAULT_BREAKPOINT_SETTINGS = BreakpointSettings()


def homogenize(
    store: Store,
    observations: DataFrame,
    settings: BreakpointSettings = DEFAULT_BREAKPOINT_SETTINGS,
) -> DataFrame:
    """Write detected breakpoints to ``series_jumps``, then write and return every high with its adjustment.

    ``status`` is ``checked`` if the series was tested for breakpoints. Otherwise its adjustment is 0
    and the status gives the reason: ``short``, ``no_single_site`` or ``few_neighbours``.
    """
    monthly = materialize(_highs_by_month(observations), "months")
    sites = materialize(
        _resolve_site_positions(observations, monthly, settings), "sites"
    )
    points = sites.filter(col("obstacle").isNull()).select(
        col("location_name").alias("id"), "position"
    )
    neighbours = find_k_nearest(points, settings.neighbours, settings.radius_km).select(
        col("id").alias("location_name"), col("neighbour_id").alias("neighbour")
    )
    checked = _detect_network_breakpoints(
        materialize(_monthly_differences(monthly, neighbours), "differences"), settings
    )
    breakpoints = checked.select("location_name", inline("jumps"))
    store[BREAKPOINTS].replace(
        breakpoints.withColumn(
            "jump_date", expr("make_date(month_no div 12, month_no % 12 + 1, 1)")
        )
    )

    later_breakpoints = F.filter("jumps", lambda bp: bp["month_no"] > col("month_no"))
    status = when(col("jumps").isNotNull(), "checked").otherwise(
        coalesce("obstacle", lit("few_neighbours"))
    )
    return store[ADJUSTED_HIGHS].replace(
        monthly.join(sites.join(checked, "location_name", "left"), "location_name")
        .withColumns(
            {
                "adjustment": zeroifnull(array_sum(later_breakpoints["jump"])),
                "status": status,
            }
        )
        .select(
            "location_name",
            "adjustment",
            "status",
            "month_start",
            posexplode("highs").alias("day", "high"),
        )
        .dropna(subset="high")
        .withColumn("weather_date", date_add("month_start", col("day")))
        .withColumn("adjusted_high", col("high") + col("adjustment"))
    )


def _highs_by_month(observations: DataFrame) -> DataFrame:
    """Return one row per location and month, with its highs in an array ordered by day of month."""
    highs_by_day = [F.max(when(col("day") == day, col("high"))) for day in range(1, 32)]
    return (
        partitioned_daily_highs(observations)
        .withColumn("day", dayofmonth("weather_date"))
        .groupBy("location_name", trunc("weather_date", "month").alias("month_start"))
        .agg(array(*highs_by_day).alias("highs"), count("*").alias("day_count"))
        .withColumn("month_no", 12 * year("month_start") + month("month_start") - 1)
    )


def _resolve_site_positions(
    observations: DataFrame, monthly: DataFrame, settings: BreakpointSettings
) -> DataFrame:
    """Return each series' position and its exclusion reason (``obstacle``), if any.

    A location with no coordinates, or with widely scattered ones, is not treated as a single site.
    """
    position = geo.to_cartesian(col("latitude"), col("longitude"))
    box = col("box")
    sites = (
        observations.filter(geo.has_coordinates())
        .select("location_name", "latitude", "longitude")
        .distinct()
        .groupBy("location_name")
        .agg(F.min(position).alias("position"), geo.bounding_box(position).alias("box"))
        .filter(geo.chord_distance(box["low"], box["high"]) <= settings.radius_km)
    )
    lengths = monthly.groupBy("location_name").agg(F.sum("day_count").alias("days"))
    reason = when(col("days") < LONG_SERIES_DAYS, "short").when(
        col("position").isNull(), "no_single_site"
    )
    return lengths.join(sites, "location_name", "left").select(
        "location_name", "position", reason.alias("obstacle")
    )


def _monthly_differences(monthly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's ``months`` and their median daily ``differences``, which are robust to outlier days."""
    neighbour_highs = monthly.select(
        col("location_name").alias("neighbour"),
        "month_no",
        col("highs").alias("theirs"),
    )
    # Collapse each series to one row so the name is the only join key and each pair's months share a partition.
    by_month = map_from_entries(collect_list(struct("month_no", "highs")))
    series = (
        monthly.dropna(subset="month_no")
        .groupBy("location_name")
        .agg(by_month.alias("by_month"))
    )
    daily_diffs = array_compact(
        zip_with("highs", "theirs", lambda high, neighbour_high: high - neighbour_high)
    )
    pair_keys = ["location_name", "neighbour"]
    # Passing the array through explode makes Spark evaluate it once for both the filter and the median.
    return (
        neighbour_highs.join(pairs, "neighbour")
        .join(series, "location_name")
        .select(
            *pair_keys,
            "month_no",
            "theirs",
            try_element_at("by_month", "month_no").alias("highs"),
        )
        .select(
            *pair_keys,
            "month_no",
            explode(array(sort_array(daily_diffs))).alias("daily"),
        )
        .withColumn("difference", array_median(col("daily")))
        .filter((size("daily") >= MIN_OVERLAP_DAYS) & is_finite("difference"))
        .groupBy(pair_keys)
        .agg(sort_array(collect_list(struct("month_no", "difference"))).alias("course"))
        .filter(size("course") >= 2 * MIN_SEGMENT_MONTHS)
        .select(
            *pair_keys,
            col("course.month_no").alias("months"),
            col("course.difference").alias("differences"),
        )
    )


def _detect_network_breakpoints(
    pairs: DataFrame, settings: BreakpointSettings
) -> DataFrame:
    """Return the breakpoints (``jumps``) of every series that has enough neighbours.

    ``suspect`` accumulates every month in which any pass detected a breakpoint in a series, and its
    neighbours' regressions include a step term for each. That set only grows and the number of months
    is finite, so the loop terminates.
    """
    first_pass = _run_detection_pass(
        pairs.withColumn("own_jumps", array().cast("array<int>")), settings
    )
    state = first_pass.withColumns(
        {"suspect": col("jumps.month_no"), "has_news": size("jumps") > 0}
    )
    while not (state := materialize(state, "jumps")).filter("has_news").isEmpty():
        neighbour_state = state.selectExpr(
            "location_name AS neighbour", "suspect AS own_jumps", "has_news"
        )
        # Find the affected names first, so each pass only shuffles the differences of the series it refits.
        refit_names = pairs.join(
            neighbour_state.filter("has_news"), "neighbour", "left_semi"
        ).select("location_name")
        candidates, _ = split_by_name(pairs, refit_names)
        pending = candidates.join(neighbour_state, "neighbour", "left").join(
            refit_names, "location_name", "left_semi"
        )
        state = (
            state.join(
                _run_detection_pass(pending, settings).withColumnRenamed(
                    "jumps", "refitted"
                ),
                "location_name",
                "left",
            )
            .withColumn("jumps", coalesce("refitted", "jumps"))
            .withColumn("has_news", size(array_except("jumps.month_no", "suspect")) > 0)
            .withColumn("suspect", array_union("suspect", "jumps.month_no"))
            .drop("refitted")
        )
    return state.select("location_name", "jumps")


def _run_detection_pass(pairs: DataFrame, settings: BreakpointSettings) -> DataFrame:
    return_type = DataType.fromDDL(
        "array<struct<month_no: int, jump: double, strength: double>>"
    )
    arrow_type = to_arrow_type(return_type)
    thresholds = (settings.min_strength, settings.min_jump)

    @arrow_udf(return_type)
    def detect_breakpoints_udf(sites: pa.Array) -> pa.Array:
        return pa.array(
            [detect_breakpoints(site.as_py(), *thresholds) for site in sites],
            arrow_type,
        )

    return (
        pairs.groupBy("location_name")
        .agg(collect_list(struct("months", "differences", "own_jumps")).alias("pairs"))
        .filter(size("pairs") >= MIN_NEIGHBOURS)
        .select("location_name", detect_breakpoints_udf("pairs").alias("jumps"))
    )
