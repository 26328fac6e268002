"""Jobs that repair, compact or incrementally refresh stored tables between daily runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugebook.analytics.dashboards import compute_period_summaries
from gaugebook.jobs.quarantine import append_to_quarantine
from gaugebook.operators.cleaning import repair_values
from gaugebook.operators.mart import refresh_mart_rows
from gaugebook.operators.snapshot import rebuild_validity_intervals, compact_history
from gaugebook.operators.staging import get_invalid_rows, get_valid_rows
from gaugebook.operators.upsert import (
    get_latest_observations,
    get_superseded_observations,
)
from gaugebook.sources import tables
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Store


def repair_keys(store: Store) -> DataFrame:
    """Deduplicate observations, keeping the latest per key. Return the table with each key's ``rows_removed``.

    Superseded rows are first archived in ``removed_observations``, tagged with their source table version.
    """
    table = store[tables.OBSERVATIONS]
    latest_df = materialize(get_latest_observations(table.read()), "newest")
    superseded_df = get_superseded_observations(table.read(), latest_df).withColumn(
        "table_version", lit(table.version())
    )
    append_to_quarantine(store, tables.REMOVED_OBSERVATIONS, superseded_df)
    table.replace(latest_df)
    return latest_df


def publish_clean_observations(store: Store) -> DataFrame:
    """Correct detectable errors in the observations, write the result to ``clean_daily`` and return it."""
    return store[tables.CLEAN_OBSERVATIONS].replace(
        repair_values(store[tables.OBSERVATIONS].read())
    )


def refresh_mart(store: Store, batches_df: DataFrame) -> DataFrame:
    """Incrementally refresh the published mart with late-arriving and revised rows, and return it.

    Only affected series are recomputed. Rows with invalid keys are quarantined in ``rejected_rows``. The
    observation table is not changed: load the rows there too, or the next rebuild will revert the update.
    """
    mart_table = store[tables.MART]
    if not mart_table.version():
        raise FileNotFoundError(f"no mart has been published at {mart_table.path}")
    append_to_quarantine(store, tables.REJECTED_ROWS, get_invalid_rows(batches_df))
    valid_df = get_valid_rows(batches_df)
    return (
        mart_table.read()
        if valid_df.isEmpty()
        else mart_table.replace(refresh_mart_rows(mart_table.read(), valid_df))
    )


def repair_snapshot(store: Store) -> DataFrame:
    """Rewrite the version history without duplicates, overlaps or gaps, and return it."""
    history_table = store[tables.SNAPSHOT]
    return history_table.replace(rebuild_validity_intervals(history_table.read()))


def compact_snapshot(store: Store) -> DataFrame:
    """Write the version history without timestamp-only changes to ``forecast_snapshot_compact`` and return it."""
    return store[tables.COMPACT_SNAPSHOT].replace(
        compact_history(store[tables.SNAPSHOT].read())
    )


def publish_period_summary(store: Store) -> DataFrame:
    """Write and return the weekly, monthly and yearly summaries used by dashboards."""
    return store[tables.PERIOD_SUMMARY].replace(
        compute_period_summaries(store[tables.OBSERVATIONS].read())
    )
