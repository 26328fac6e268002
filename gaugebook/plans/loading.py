"""Queries that fetch, decode and load observations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugebook.jobs import ingest, maintenance
from gaugebook.jobs.backfill import backfill
from gaugebook.jobs.fetch import fetch_payloads
from gaugebook.jobs.spellings import merge_spellings
from gaugebook.operators.locations import parse_location_lists
from gaugebook.operators.payloads import decode_responses
from gaugebook.operators.requests import build_daily_requests, build_backfill_requests
from gaugebook.operators.series import find_missing_ranges
from gaugebook.operators.staging import normalize_rows, get_valid_rows
from gaugebook.operators.upsert import preview_upsert
from gaugebook.plans.context import (
    FETCHED_DAY,
    LOADED_DAY,
    SERVICE_URL,
    create_scratch_store,
)
from gaugebook.settings import RunClock
from gaugebook.sources.inputs import read_input, read_inputs
from gaugebook.sources.service import RequestPolicy, archived_service, recorded_service


def locations_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON location lists into typed rows, flagging invalid entries."""
    return parse_location_lists(read_input(spark, data_dir, "location_lists"))


def request_table(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Build the daily API request for each valid location."""
    return build_daily_requests(
        read_input(spark, data_dir, "locations"), SERVICE_URL, as_of
    ).drop("latitude", "longitude")


def backfill_requests(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Build API requests to backfill gaps older than the daily lookback window."""
    observations, locations = read_inputs(spark, data_dir, "raw_daily", "locations")
    requests = build_backfill_requests(
        find_missing_ranges(observations, locations, as_of),
        locations,
        SERVICE_URL,
        as_of,
    )
    return requests.drop("latitude", "longitude")


def job_backfill(
    spark: SparkSession, data_dir: str, as_of: date = LOADED_DAY
) -> DataFrame:
    """Backfill historical gaps from the service archive and return the inserted rows and dates still missing."""
    return backfill(
        create_scratch_store(spark, data_dir),
        read_input(spark, data_dir, "locations"),
        archived_service(
            *read_inputs(spark, data_dir, "service_archive", "archive_outages")
        ),
        SERVICE_URL,
        RunClock.for_day(as_of),
        policy=RequestPolicy(pause_seconds=0, calls_per_task=1),
    )


def job_fetch(
    spark: SparkSession, data_dir: str, as_of: date = FETCHED_DAY
) -> DataFrame:
    """Fetch and land payloads, with retries, by replaying the responses recorded on ``as_of``."""
    recorded = read_input(spark, data_dir, "api_responses").filter(
        col("run_ts").cast("date") == as_of
    )
    return fetch_payloads(
        create_scratch_store(spark),
        read_input(spark, data_dir, "locations"),
        recorded_service(recorded),
        SERVICE_URL,
        RunClock.for_day(as_of),
        policy=RequestPolicy(pause_seconds=0, calls_per_task=1),
    ).select(
        "location_id",
        "location_name",
        "attempts",
        "succeeded",
        "response_id",
        "http_status",
        "payload",
    )


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the response archive into daily rows, keeping every fetched version of each day."""
    return ingest.flatten_archive(
        create_scratch_store(spark), read_input(spark, data_dir, "api_responses")
    )


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that would fail a load and return them with their rejection reasons."""
    rejected = ingest.quarantine_responses(
        create_scratch_store(spark),
        decode_responses(read_input(spark, data_dir, "api_responses")),
    )
    return rejected.select("response_id", "location_id", "run_ts", "reason")


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed responses into the observations table, applying each run atomically."""
    return ingest.load_responses(
        create_scratch_store(spark, data_dir),
        read_input(spark, data_dir, "api_responses"),
    )


def stage_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast fetched rows to their target types, flagging rows with invalid keys."""
    return normalize_rows(read_input(spark, data_dir, "raw_batches"))


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping batches of late-arriving and revised rows into the observations table."""
    return ingest.load_row_batches(
        create_scratch_store(spark, data_dir),
        read_input(spark, data_dir, "raw_batches"),
    )


def raw_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the deletes, inserts and updates that loading the pending batches would apply."""
    pending = get_valid_rows(read_input(spark, data_dir, "raw_batches"))
    return preview_upsert(read_input(spark, data_dir, "raw_daily"), pending)


def raw_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the latest row for each location and date."""
    return maintenance.repair_keys(create_scratch_store(spark, data_dir))


def job_merge_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge series split across spelling variants of a location name and return the final table with former names."""
    return merge_spellings(
        create_scratch_store(spark, data_dir), read_input(spark, data_dir, "locations")
    )


def raw_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish observations after cleaning missing-value sentinels, swapped min/max values and mistyped highs."""
    return maintenance.publish_clean_observations(create_scratch_store(spark, data_dir))
