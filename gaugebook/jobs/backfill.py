"""Backfill missing dates that are older than the daily lookback window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    when,
    year,
)

from gaugebook.functions.dates import timestamp_ntz_literal
from gaugebook.functions.numbers import finite_or_null
from gaugebook.jobs.fetch import as_responses
from gaugebook.jobs.ingest import quarantine_responses
from gaugebook.operators.locations import get_valid_entries
from gaugebook.operators.payloads import (
    get_rejected_responses,
    explode_daily_rows,
    decode_responses,
)
from gaugebook.operators.requests import build_backfill_requests
from gaugebook.operators.series import consecutive_runs, find_missing_ranges
from gaugebook.operators.skew import build_lookup_table
from gaugebook.schemas import METRICS, OBSERVATION_KEY
from gaugebook.settings import LOOKBACK_DAYS, RunClock
from gaugebook.sources import tables
from gaugebook.sources.scratch import cached, materialize
from gaugebook.sources.service import (
    DEFAULT_POLICY,
    RequestPolicy,
    WeatherService,
    fetch,
)
from gaugebook.sources.store import Store


def backfill(
    store: Store,
    locations_df: DataFrame,
    service: WeatherService,
    base_url: str,
    clock: RunClock,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    policy: RequestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Fetch and insert missing observations before the lookback window, leaving existing rows unchanged.

    Raw responses are written to ``backfill_answers``, and a failed request doesn't stop the others.
    Dates that are still missing are written to ``remaining_gaps`` as ranges, each with the first
    matching ``outcome``: ``no_entry`` (no valid location entry has the name), ``in_lookback``
    (handled by the daily run), ``failed`` (the request failed) or ``not_served``.

    Returns:
        The inserted rows as written, with the outcome ``loaded``, plus a row for each date still missing.
    """
    table = store[tables.OBSERVATIONS]
    run_ts = timestamp_ntz_literal(clock.stamp)
    existing_df = table.read()
    gaps_df = materialize(
        find_missing_ranges(existing_df, locations_df, clock.as_of, lookback_days),
        "gaps",
    )
    missing_keys_df = _explode_date_ranges(gaps_df, "gap_start", "gap_end").select(
        *OBSERVATION_KEY
    )
    requests_df = build_backfill_requests(
        gaps_df, locations_df, base_url, clock.as_of, lookback_days
    ).withColumn("run_ts", run_ts)
    results_df = store[tables.BACKFILL_RESULTS].replace(
        fetch(materialize(requests_df, "requests"), service, policy)
    )

    with cached(decode_responses(as_responses(results_df))) as decoded_df:
        quarantine_responses(store, decoded_df)
        fetched_df = explode_daily_rows(decoded_df).join(
            missing_keys_df, OBSERVATION_KEY, "left_semi"
        )
        fetched_df = fetched_df.withColumns(
            {
                "ingested_at": run_ts,
                **{metric: finite_or_null(metric) for metric in METRICS},
            }
        )
        written_df = table.replace(
            existing_df.unionByName(fetched_df.select(existing_df.columns))
        )
        inserted_df = written_df.filter(col("ingested_at") == run_ts).join(
            missing_keys_df, OBSERVATION_KEY, "left_semi"
        )

        unfilled_df = missing_keys_df.join(
            build_lookup_table(inserted_df, OBSERVATION_KEY),
            OBSERVATION_KEY,
            "left_anti",
        )
        failures_df = get_rejected_responses(decoded_df).withColumn(
            "year_no", year("start_date")
        )
        is_in_lookback = col("weather_date") >= clock.as_of - timedelta(
            days=lookback_days
        )
        outcome = (
            when(col("entries").isNull(), "no_entry")
            .when(is_in_lookback, "in_lookback")
            .when(col("failures").isNotNull(), "failed")
            .otherwise("not_served")
        )
        request_key = ["location_name", "year_no"]
        classified_df = (
            unfilled_df.withColumn("year_no", year("weather_date"))
            .join(
                failures_df.groupBy(request_key).agg(count("*").alias("failures")),
                request_key,
                "left",
            )
            .join(_count_entries_by_name(locations_df), "location_name", "left")
            .withColumn("outcome", outcome)
        )
        remaining_gaps_df = store[tables.REMAINING_GAPS].replace(
            consecutive_runs(classified_df, ["outcome"], 1)
        )

    still_missing_df = _explode_date_ranges(
        remaining_gaps_df, "start_date", "end_date"
    ).select(*OBSERVATION_KEY, "outcome")
    loaded_df = inserted_df.select(*existing_df.columns, lit("loaded").alias("outcome"))
    return loaded_df.unionByName(still_missing_df, allowMissingColumns=True)


def _explode_date_ranges(
    ranges_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    exploded_df = ranges_df.withColumn(
        "day_number", explode(sequence(unix_date(start_col), unix_date(end_col)))
    )
    return exploded_df.withColumn("weather_date", date_from_unix_date("day_number"))


def _count_entries_by_name(locations_df: DataFrame) -> DataFrame:
    return (
        get_valid_entries(locations_df)
        .groupBy("location_name")
        .agg(count("*").alias("entries"))
    )
