"""Table definitions for the batch jobs.

Tables queried by date are partitioned by date. None is partitioned by location, so a frequent location
name cannot create a skewed partition.
"""

from gaugebook import schemas
from gaugebook.schemas import FORECAST_KEY, OBSERVATION_KEY
from gaugebook.sources.store import Partition, TableSpec

BY_WEATHER_YEAR = Partition("weather_year", "int", "year(weather_date)")
BY_RUN_DATE = Partition("run_date", "date", "to_date(run_ts)")

# Daily pipeline tables, in processing order.
FETCHED_ANSWERS = TableSpec(
    "fetched_answers",
    f"{schemas.FETCH_RESULTS}, landed_at timestamp_ntz",
    partition=BY_RUN_DATE,
)
OBSERVATIONS = TableSpec(
    "raw_daily", schemas.OBSERVATIONS, OBSERVATION_KEY, BY_WEATHER_YEAR
)
FORECASTS = TableSpec("forecast_daily", schemas.FORECASTS, FORECAST_KEY)
FINAL = TableSpec("final_daily", schemas.FINAL)
MART = TableSpec(
    "daily_mart",
    schemas.MART,
    partition=Partition("observation_year", "int", "year(observation_date)"),
)
SNAPSHOT = TableSpec("forecast_snapshot", schemas.SNAPSHOT, FORECAST_KEY)

# Tables derived on demand.
FETCHED_DAYS = TableSpec("fetched_days", schemas.FETCHED_DAYS)
ISSUED_FORECASTS = TableSpec("issued_forecasts", f"as_of date, {schemas.PREDICTION}")
BACKFILL_RESULTS = TableSpec("backfill_answers", schemas.FETCH_RESULTS)
SPELLING_MAP = TableSpec(
    "spelling_map",
    "location_name string, kept_name string, entries bigint, rows bigint, spelling_count bigint",
)
MERGED_LOCATIONS = TableSpec("merged_locations", schemas.LOCATIONS)
COMPACT_SNAPSHOT = TableSpec(
    "forecast_snapshot_compact",
    "location_name string, forecast_date date, predicted_temp_max double, model_name string, "
    f"{schemas.VALIDITY}, version_count bigint",
)
CLEAN_OBSERVATIONS = TableSpec(
    "clean_daily", f"{schemas.OBSERVATIONS}, repairs array<string>"
)
PERIOD_SUMMARY = TableSpec(
    "period_summary",
    "location_name string, grain string, period_start date, day_count int, mean_high double, "
    "max_high double, min_low double, rain_mm double, wet_days int",
)

# Quarantine tables, which retain all rejected, removed and superseded records across runs.
REJECTED_RESPONSES = TableSpec(
    "rejected_responses", f"{schemas.RESPONSES}, reason string", partition=BY_RUN_DATE
)
REJECTED_ROWS = TableSpec(
    "rejected_rows", f"{schemas.ROW_BATCHES}, problem string", partition=BY_RUN_DATE
)
REMOVED_OBSERVATIONS = TableSpec(
    "removed_observations",
    f"{schemas.OBSERVATIONS}, copies bigint, table_version bigint",
)
SUPERSEDED_OBSERVATIONS = TableSpec(
    "outranked_observations", f"{schemas.OBSERVATIONS}, kept_name string"
)
SUPERSEDED_FORECASTS = TableSpec(
    "outranked_forecasts", f"{schemas.FORECASTS}, kept_name string"
)

# Report tables, which describe the latest run of each job.
_VOIDED_RUNS_SCHEMA = "run_ts timestamp_ntz, reason string, failures bigint"

FETCH_FAILURES = TableSpec(
    "fetch_failures", "location_id bigint, location_name string, reason string"
)
VOIDED_FETCH_RUNS = TableSpec("voided_fetch_runs", _VOIDED_RUNS_SCHEMA)
VOIDED_ROW_RUNS = TableSpec("voided_row_runs", _VOIDED_RUNS_SCHEMA)
VOIDED_FORECAST_RUNS = TableSpec("voided_forecast_runs", _VOIDED_RUNS_SCHEMA)
REMAINING_GAPS = TableSpec(
    "remaining_gaps",
    "location_name string, start_date date, end_date date, day_count int, outcome string",
)
TEST_REPORT = TableSpec(
    "test_report",
    "check_name string, failures bigint, passed boolean, snapshot_allowed boolean",
)
BLOCKED_LOCATIONS = TableSpec(
    "blocked_locations", "location_name string, check_name string, failures bigint"
)
