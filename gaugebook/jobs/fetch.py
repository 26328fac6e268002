"""Fetch payloads from the weather service and store them for ingestion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from gaugebook.functions.dates import timestamp_ntz_literal
from gaugebook.operators.locations import get_invalid_entries
from gaugebook.operators.payloads import http_failure_reason
from gaugebook.operators.requests import build_daily_requests, build_backfill_requests
from gaugebook.operators.series import find_missing_ranges
from gaugebook.operators.skew import build_lookup_table
from gaugebook.settings import LOOKBACK_DAYS, RunClock
from gaugebook.sources import tables
from gaugebook.sources.service import (
    DEFAULT_POLICY,
    RequestPolicy,
    WeatherService,
    fetch,
)
from gaugebook.sources.store import Store


def fetch_payloads(
    store: Store,
    locations_df: DataFrame,
    service: WeatherService,
    base_url: str,
    clock: RunClock,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    policy: RequestPolicy = DEFAULT_POLICY,
    backfill: bool = False,
) -> DataFrame:
    """Call the service for every valid location entry, archive the responses and return them as stored.

    With ``backfill``, also request missing dates before the lookback window. Fetching again with the
    same clock supersedes that run's responses. Entries that are invalid or whose attempts all failed
    are reported in the ``fetch_failures`` table.
    """
    requests_df = build_daily_requests(
        locations_df, base_url, clock.as_of, lookback_days
    )
    if backfill:
        gaps_df = find_missing_ranges(
            store[tables.OBSERVATIONS].read(), locations_df, clock.as_of, lookback_days
        )
        backfill_requests_df = build_backfill_requests(
            gaps_df, locations_df, base_url, clock.as_of, lookback_days
        )
        requests_df = requests_df.unionByName(backfill_requests_df.drop("missing_days"))
    results_df = fetch(
        requests_df.withColumn("run_ts", timestamp_ntz_literal(clock.stamp)),
        service,
        policy,
    )
    landed_at = timestamp_ntz_literal(RunClock.now().stamp)

    archive_table = store[tables.FETCHED_ANSWERS]
    archive_table.append(results_df.withColumn("landed_at", landed_at))
    landed_df = archive_table.read(
        (col(tables.BY_RUN_DATE.name) == clock.stamp.date())
        & (col("landed_at") == landed_at)
    )

    location_cols = ["location_id", "location_name"]
    invalid_df = get_invalid_entries(locations_df).select(
        *location_cols, lit("bad_coordinate").alias("reason")
    )
    failed_df = landed_df.filter(~col("succeeded")).select(
        *location_cols, http_failure_reason().alias("reason")
    )
    store[tables.FETCH_FAILURES].replace(invalid_df.unionByName(failed_df))
    return landed_df


def read_landed_responses(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Read the responses from the latest fetch of each run in an inclusive date range, ready for ingestion."""
    landed_df = store[tables.FETCHED_ANSWERS].read(
        col(tables.BY_RUN_DATE.name).between(start_date, end_date)
    )
    latest_fetch_df = build_lookup_table(
        landed_df, ["run_ts"], F.max("landed_at").alias("landed_at")
    )
    return as_responses(
        landed_df.join(latest_fetch_df, ["run_ts", "landed_at"], "left_semi")
    )


def as_responses(results_df: DataFrame) -> DataFrame:
    """Prepare fetch results for decoding by deriving any missing ``response_id`` from the request."""
    request_id = xxhash64("run_ts", "start_date").bitwiseXOR(col("location_id"))
    return results_df.withColumn("response_id", coalesce("response_id", request_id))
