"""Data quality checks and audit queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.analytics import audits
from gaugebook.jobs.transform import run_data_tests
from gaugebook.operators import quality
from gaugebook.operators.series import find_missing_ranges
from gaugebook.operators.snapshot import find_invalid_histories, find_unrecorded_changes
from gaugebook.operators.staging import validate_staged_runs
from gaugebook.plans.context import LOADED_DAY, read_staging, create_scratch_store
from gaugebook.sources.inputs import read_input, read_inputs


def job_quality_gate(
    spark: SparkSession, data_dir: str, report_only: bool = True
) -> DataFrame:
    """Run the mart's five data tests and report the results and whether a snapshot may proceed."""
    return run_data_tests(
        create_scratch_store(spark),
        quality.with_percent_change(read_staging(spark, data_dir)),
        report_only,
    )


def check_mart_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with missing highs and the dates to refetch."""
    return quality.find_missing_highs(read_staging(spark, data_dir))


def check_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart rows that change by more than 150 percent from the previous row."""
    return quality.find_excessive_changes(read_staging(spark, data_dir))


def check_load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in each staged run and report whether it would be accepted."""
    return validate_staged_runs(
        *read_inputs(spark, data_dir, "raw_batches", "forecast_batches")
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables, whether their rows are identical or conflicting."""
    return audits.find_duplicate_keys(
        *read_inputs(spark, data_dir, "raw_daily", "forecast_daily")
    )


def check_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible observations per location and rule."""
    return audits.count_plausibility_violations(
        read_input(spark, data_dir, "raw_daily")
    )


def check_stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a location reports the same high on consecutive days."""
    return audits.find_flatline_periods(read_input(spark, data_dir, "raw_daily"))


def check_against_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highs that are outliers compared with nearby sites on the same day."""
    return audits.find_spatial_outliers(read_input(spark, data_dir, "raw_daily"))


def check_snapshot_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecast keys with an invalid version history."""
    return find_invalid_histories(read_input(spark, data_dir, "forecast_snapshot"))


def check_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecast deletions, restores and edits that the version history did not capture."""
    return find_unrecorded_changes(
        *read_inputs(spark, data_dir, "forecast_snapshot", "forecast_daily")
    )


def series_gaps(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Find missing date ranges in each series, flagging those beyond the daily lookback window for backfill."""
    return find_missing_ranges(
        *read_inputs(spark, data_dir, "raw_daily", "locations"), as_of
    )


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long fetched values keep being revised, to help size each run's lookback window."""
    return audits.compute_revision_stats(read_input(spark, data_dir, "raw_batches"))
