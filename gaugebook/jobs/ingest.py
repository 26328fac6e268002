"""Load landed payloads and staged rows into the observation table."""

from pyspark.sql import DataFrame

from gaugebook.jobs.quarantine import append_to_quarantine
from gaugebook.operators.payloads import (
    get_rejected_responses,
    explode_daily_rows,
    decode_responses,
)
from gaugebook.operators.staging import (
    count_failures_per_run,
    get_invalid_rows,
    get_valid_rows,
)
from gaugebook.operators.upsert import upsert_observations
from gaugebook.sources import tables
from gaugebook.sources.scratch import cached
from gaugebook.sources.store import Store


def load_responses(
    store: Store, responses_df: DataFrame, whole_runs: bool = True
) -> DataFrame:
    """Upsert the responses' daily rows into the observation table and return it.

    Invalid responses are quarantined in ``rejected_responses``. With ``whole_runs``, a run containing
    one is rejected entirely and reported in ``voided_fetch_runs``; otherwise only that response is skipped.
    """
    with cached(decode_responses(responses_df)) as decoded_df:
        quarantine_responses(store, decoded_df)
        if whole_runs:
            rejected_runs_df = store[tables.VOIDED_FETCH_RUNS].replace(
                count_failures_per_run(get_rejected_responses(decoded_df), "reason")
            )
            updates_df = explode_daily_rows(
                decoded_df.join(rejected_runs_df, "run_ts", "left_anti")
            )
        else:
            updates_df = explode_daily_rows(decoded_df)
        return load_rows(store, updates_df)


def load_row_batches(store: Store, batches_df: DataFrame) -> DataFrame:
    """Upsert staged rows into the observation table and return it.

    A run containing an invalid key is rejected entirely and reported in ``voided_row_runs``.
    """
    rejected_runs_df = store[tables.VOIDED_ROW_RUNS].replace(
        count_failures_per_run(get_invalid_rows(batches_df), "problem")
    )
    valid_df = get_valid_rows(batches_df).join(rejected_runs_df, "run_ts", "left_anti")
    return load_rows(store, valid_df)


def load_rows(store: Store, updates_df: DataFrame) -> DataFrame:
    """Upsert rows with a ``run_ts`` into the observation table and return it. Empty input skips the rewrite."""
    table = store[tables.OBSERVATIONS]
    if table.version() and updates_df.isEmpty():
        return table.read()
    return table.replace(upsert_observations(table.read(), updates_df))


def flatten_archive(store: Store, responses_df: DataFrame) -> DataFrame:
    """Write every fetched version of each daily row to ``fetched_days`` and return that table."""
    return store[tables.FETCHED_DAYS].replace(
        explode_daily_rows(decode_responses(responses_df))
    )


def quarantine_responses(store: Store, decoded_df: DataFrame) -> DataFrame:
    """Append invalid decoded responses to ``rejected_responses`` without duplicates and return that table."""
    return append_to_quarantine(
        store, tables.REJECTED_RESPONSES, get_rejected_responses(decoded_df)
    )
