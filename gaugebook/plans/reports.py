"""Queries for dashboards, climate statistics and location list maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.analytics import climate, dashboards, sites, sketches
from gaugebook.jobs.maintenance import publish_period_summary
from gaugebook.operators import series
from gaugebook.plans.context import LOADED_DAY, create_scratch_store
from gaugebook.sources.inputs import read_input, read_inputs


def mart_calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's moving average and change over calendar days, so gaps and duplicates don't shift windows."""
    return series.calendar_trends(read_input(spark, data_dir, "raw_daily"))


def best_known_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per location and date, preferring the observation and falling back to the forecast."""
    return series.best_known_values(
        *read_inputs(spark, data_dir, "raw_daily", "forecast_daily")
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each series of daily highs by linear interpolation."""
    return series.interpolate_short_gaps(read_input(spark, data_dir, "raw_daily"))


def dashboard_latest(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Return each location's latest high, data freshness, week-over-week change and next-day forecast."""
    observations, forecasts, locations = read_inputs(
        spark, data_dir, "raw_daily", "forecast_daily", "locations"
    )
    return dashboards.get_latest_conditions(observations, forecasts, locations, as_of)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly, monthly and yearly temperature and rainfall aggregates per location."""
    return publish_period_summary(create_scratch_store(spark, data_dir))


def dashboard_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily highs by month and five-degree grid cell."""
    return dashboards.aggregate_highs_by_grid_cell(
        read_input(spark, data_dir, "raw_daily")
    )


def hottest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest locations for each date."""
    return dashboards.rank_hottest_per_day(read_input(spark, data_dir, "raw_daily"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily high's anomaly relative to the location's normal for that calendar month."""
    return climate.compute_anomalies(read_input(spark, data_dir, "raw_daily"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days that are unusually hot for their location."""
    return climate.find_hot_spells(read_input(spark, data_dir, "raw_daily"))


def rainfall_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum 1-day and 5-day rainfall and the longest dry spell per location and year."""
    return climate.compute_yearly_rain_extremes(
        read_input(spark, data_dir, "raw_daily")
    )


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a location broke its record high for that calendar month."""
    return climate.find_record_breaking_days(read_input(spark, data_dir, "raw_daily"))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per location and month, with year-to-date totals."""
    return climate.compute_monthly_degree_days(read_input(spark, data_dir, "raw_daily"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change point (persistent level shift) in each series with sufficient history."""
    return climate.detect_change_points(read_input(spark, data_dir, "raw_daily"))


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide monthly temperature index that is robust to locations being added or removed."""
    return climate.compute_network_index(read_input(spark, data_dir, "raw_daily"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily highs across all locations per month and year."""
    return sketches.estimate_high_quantiles(read_input(spark, data_dir, "raw_daily"))


def approx_pct_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percent change quantiles per location, for comparison with the swing check's threshold."""
    return sketches.estimate_swing_quantiles(read_input(spark, data_dir, "raw_daily"))


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting locations per day and over a trailing 30-day window."""
    return sketches.count_reporting_locations(read_input(spark, data_dir, "raw_daily"))


def approx_heavy_hitter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter location names in the observations, a sign that many sites share a name."""
    return sketches.find_frequent_names(read_input(spark, data_dir, "raw_daily"))


def location_config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location names that the proposed lists add, remove or relocate."""
    return sites.diff_location_config(
        *read_inputs(spark, data_dir, "locations", "location_lists")
    )


def location_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location names with duplicate config entries or multiple spellings."""
    return sites.find_name_conflicts(
        *read_inputs(spark, data_dir, "locations", "raw_daily")
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours within 50 km."""
    return sites.find_nearest_locations(read_input(spark, data_dir, "locations"))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into connected components, linking pairs at most 10 km apart."""
    return sites.cluster_locations(read_input(spark, data_dir, "locations"))


def site_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and distance of each site relocation, which can explain level shifts in its series."""
    return sites.detect_relocations(read_input(spark, data_dir, "raw_daily"))
