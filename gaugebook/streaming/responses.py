"""Streaming jobs that ingest and monitor landed weather API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from gaugebook import schemas
from gaugebook.functions.dates import truncate_to_minute, seconds_between
from gaugebook.jobs.ingest import load_rows, quarantine_responses
from gaugebook.operators.payloads import (
    MIN_HTTP_ERROR_STATUS,
    explode_daily_rows,
    decode_responses,
)
from gaugebook.operators.reach import split_by_batch_overlap
from gaugebook.operators.upsert import keep_latest_daily_runs, upsert_observations
from gaugebook.schemas import OBSERVATION_KEY
from gaugebook.sources import tables
from gaugebook.sources.scratch import cached, materialize
from gaugebook.sources.store import Store, TableSpec
from gaugebook.streaming.changes import ChangeLog
from gaugebook.streaming.landing import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_landing_stream,
    start,
)

THROTTLED_STATUS = 429

# Streamed rows keep their response ID and position to distinguish a late duplicate from another site in the same run.
PENDING_DAYS = TableSpec("pending_days", schemas.FETCHED_DAYS)
STREAMED_DAYS = TableSpec("streamed_days", schemas.FETCHED_DAYS)

FETCH_HEALTH = ChangeLog(
    TableSpec(
        "fetch_health",
        "minute_start timestamp_ntz, call_count bigint, timeouts bigint, throttled bigint, other_errors bigint, "
        "payload_bytes bigint, longest_delay_seconds double, batch_id bigint",
    ),
    ["minute_start"],
)


def start_ingest(
    store: Store,
    landing: str,
    pace: TriggerSettings = AVAILABLE_NOW,
    max_copies: int = 50,
) -> StreamingQuery:
    """Start a stream that upserts observations from landed responses, quarantining invalid responses individually.

    An upsert rewrites the whole table. To limit write amplification, rows are buffered in ``pending_days``
    until the upsert would rewrite at most ``max_copies`` stored rows per pending row.
    :func:`read_live_observations` includes the buffered rows, and :func:`upsert_pending` flushes them early.
    """
    stored_count = store[tables.OBSERVATIONS].read().count()

    def ingest_batch(store: Store, responses: DataFrame, _batch_id: int) -> None:
        nonlocal stored_count
        with cached(decode_responses(responses)) as decoded:
            quarantine_responses(store, decoded)
            pending = store[PENDING_DAYS].append(explode_daily_rows(decoded))
        if pending.count() * max_copies >= stored_count:
            stored_count = upsert_pending(store).count()

    return start(
        store,
        "ingest",
        read_landing_stream(store, landing, schemas.RESPONSES, pace),
        ingest_batch,
        pace,
    )


def read_live_observations(store: Store) -> DataFrame:
    """Return the observations, including streamed rows that are still pending."""
    return upsert_observations(
        store[tables.OBSERVATIONS].read(), _split_latest_streamed_days(store)[0]
    )


def upsert_pending(store: Store) -> DataFrame:
    """Upsert pending rows into the observations table and return the updated table.

    While the ingest stream is running, only the stream itself may call this.
    """
    pending = store[PENDING_DAYS].read()
    if pending.isEmpty():
        return store[tables.OBSERVATIONS].create_if_absent()
    affected, unaffected = _split_latest_streamed_days(store)
    updates = materialize(affected, "streamed-days")
    observations = load_rows(store, updates)
    store[STREAMED_DAYS].replace(unaffected.unionByName(updates))
    store[PENDING_DAYS].replace(pending.limit(0))
    return observations


def start_fetch_health(
    store: Store, landing: str, pace: TriggerSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that aggregates API calls, errors, timeouts and delay per minute; see :func:`read_fetch_health`.

    The state holds every response ID, since duplicates can arrive arbitrarily late, plus one row per minute.
    """
    calls = read_landing_stream(store, landing, schemas.RESPONSES, pace).select(
        "response_id",
        truncate_to_minute(col("fetched_at")).alias("minute_start"),
        "http_status",
        coalesce(octet_length("payload"), lit(0)).alias("payload_bytes"),
        seconds_between(col("run_ts"), col("fetched_at")).alias("delay_seconds"),
    )
    minute_metrics = _aggregate_calls_per_minute(calls.dropDuplicates(["response_id"]))
    return start(store, "fetch_health", minute_metrics, FETCH_HEALTH.record, pace)


def read_fetch_health(store: Store) -> DataFrame:
    """Return the latest API health metrics for each minute."""
    return FETCH_HEALTH.current(store)


def _split_latest_streamed_days(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return each streamed key's latest-run rows, split into those overlapping the pending batch and the rest.

    Pending rows are deduplicated against previously streamed rows, so a late run can't overwrite a newer one.
    """
    pending = store[PENDING_DAYS].read()
    overlapping, unaffected = split_by_batch_overlap(
        store[STREAMED_DAYS].read(), pending, "weather_date"
    )
    return (
        keep_latest_daily_runs(
            overlapping.unionByName(pending), OBSERVATION_KEY, ["response_id", "day_no"]
        ),
        unaffected,
    )


def _aggregate_calls_per_minute(calls: DataFrame) -> DataFrame:
    status = col("http_status")
    return calls.groupBy("minute_start").agg(
        count("*").alias("call_count"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status == THROTTLED_STATUS).alias("throttled"),
        count_if(
            (status >= MIN_HTTP_ERROR_STATUS) & (status != THROTTLED_STATUS)
        ).alias("other_errors"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("delay_seconds").alias("longest_delay_seconds"),
    )
