"""Queries that publish the final table, mart and SCD Type 2 snapshot, individually or in full daily runs."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugebook.jobs import daily, maintenance, transform
from gaugebook.jobs.forecast import refresh_final
from gaugebook.operators.quality import with_percent_change
from gaugebook.operators.snapshot import forecasts_as_of
from gaugebook.plans.context import (
    FETCHED_DAY,
    SNAPSHOT_AS_OF,
    read_staging,
    create_scratch_store,
)
from gaugebook.settings import RunClock
from gaugebook.sources import tables
from gaugebook.sources.inputs import read_input, read_inputs

log = logging.getLogger(__name__)


def job_final_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the final table from all actuals and forecasts."""
    return refresh_final(create_scratch_store(spark, data_dir))


def job_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the mart, snapshotting the forecasts only if its data quality checks pass."""
    store = create_scratch_store(spark, data_dir)
    with _log_and_suppress_gate_failure():
        transform.run_transform(store)
    return store[tables.MART].read()


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart, then refresh it incrementally from the pending batches."""
    store = create_scratch_store(spark, data_dir)
    transform.publish_mart(store, read_staging(spark, data_dir))
    return maintenance.refresh_mart(store, read_input(spark, data_dir, "raw_batches"))


def job_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the snapshot table with the current forecasts."""
    return transform.take_snapshot(
        create_scratch_store(spark, data_dir),
        read_input(spark, data_dir, "forecast_daily"),
    )


def snapshot_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the initial forecast snapshot in an empty store."""
    return transform.take_snapshot(
        create_scratch_store(spark), read_input(spark, data_dir, "forecast_daily")
    )


def snapshot_gate_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the snapshot table only for locations that pass the data quality checks."""
    forecasts = read_input(spark, data_dir, "forecast_daily")
    staging = with_percent_change(read_staging(spark, data_dir))
    return transform.snapshot_passing_locations(
        create_scratch_store(spark, data_dir), forecasts, staging
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = SNAPSHOT_AS_OF
) -> DataFrame:
    """Return a point-in-time view of the forecast table as of ``moment``."""
    return forecasts_as_of(read_input(spark, data_dir, "forecast_snapshot"), moment)


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted snapshot, merging consecutive versions whose forecast values are unchanged."""
    return maintenance.compact_snapshot(create_scratch_store(spark, data_dir))


def snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the snapshot table so that each key has one open version and no duplicates, overlaps or gaps."""
    return maintenance.repair_snapshot(create_scratch_store(spark, data_dir))


def job_daily(
    spark: SparkSession, data_dir: str, as_of: date = FETCHED_DAY
) -> DataFrame:
    """Run the daily pipeline from landed responses through the snapshot and return the mart."""
    store = create_scratch_store(spark, data_dir)
    with _log_and_suppress_gate_failure():
        daily.run_day(
            store,
            *read_inputs(spark, data_dir, "locations", "api_responses"),
            RunClock.for_day(as_of),
        )
    return store[tables.MART].read()


def job_daily_restart(
    spark: SparkSession, data_dir: str, as_of: date = FETCHED_DAY
) -> DataFrame:
    """Stop the daily pipeline after the forecast merge, resume it, and return the snapshot table."""
    store = create_scratch_store(spark, data_dir)
    locations, responses = read_inputs(spark, data_dir, "locations", "api_responses")
    clock = RunClock.for_day(as_of)
    gate_policy = transform.GatePolicy.REPORT_ONLY
    daily.run_day(
        store,
        locations,
        responses,
        clock,
        gate=gate_policy,
        stop_after=daily.Stage.FORECAST,
    )
    daily.run_day(store, locations, responses, clock, gate=gate_policy)
    return store[tables.SNAPSHOT].read()


def job_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all tables up to date after missed daily runs and return the snapshot table."""
    return daily.recover(
        create_scratch_store(spark, data_dir),
        *read_inputs(spark, data_dir, "locations", "api_responses"),
    )


def job_first_run(
    spark: SparkSession, data_dir: str, as_of: date = FETCHED_DAY
) -> DataFrame:
    """Initialize a new store from the first responses and read its final table through the catalog."""
    store = replace(create_scratch_store(spark), database=f"trial_{uuid.uuid4().hex}")
    daily.set_up(
        store,
        *read_inputs(spark, data_dir, "locations", "api_responses"),
        RunClock.for_day(as_of),
    )
    return spark.table(f"{store.database}.{tables.FINAL.name}")


@contextmanager
def _log_and_suppress_gate_failure() -> Iterator[None]:
    """Log and suppress quality gate failures, which block only the snapshot and leave the mart readable."""
    try:
        yield
    except transform.QualityGateError as error:
        log.warning("the snapshot was not taken: %s", error)
