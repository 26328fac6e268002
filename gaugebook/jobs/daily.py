"""Pipeline orchestration: the resumable daily run, initial store setup and catch-up for missed runs."""

import logging
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval, to_date

from gaugebook.jobs import transform
from gaugebook.jobs.forecast import (
    issue_forecasts,
    merge_runs,
    refresh_final,
    read_training_rows,
)
from gaugebook.jobs.ingest import load_responses, load_rows, quarantine_responses
from gaugebook.jobs.transform import (
    GatePolicy,
    create_staging_view,
    publish_mart,
    run_data_tests,
)
from gaugebook.operators.forecast import rolling_mean_forecasts_by_day
from gaugebook.operators.payloads import explode_daily_rows, decode_responses
from gaugebook.operators.snapshot import build_new_versions_by_day
from gaugebook.settings import DEFAULT_FORECAST, ForecastSettings, RunClock
from gaugebook.sources import tables
from gaugebook.sources.scratch import cached
from gaugebook.sources.store import Store

log = logging.getLogger(__name__)


class Stage(StrEnum):
    """The stages of a daily run, in execution order."""

    INGEST = "ingest"
    FORECAST = "forecast"
    FINAL = "final"
    MART = "mart"
    TESTS = "tests"
    SNAPSHOT = "snapshot"


class RunJournal:
    """Persists a run's clock and completed stages as files in the store so that the run can be resumed."""

    def __init__(
        self, store: Store, clock: RunClock, run_id: str | None = None
    ) -> None:
        """Open a run's journal. ``clock`` is saved for a new run; otherwise it only supplies the default run ID."""
        self._store, self._files = store, store.files
        self._folder = f"{store.root}/runs/{run_id or clock.as_of}"
        path = f"{self._folder}/clock.json"
        if not self._files.exists(path):
            self._files.create_json(
                path,
                {"as_of": clock.as_of.isoformat(), "stamp": clock.stamp.isoformat()},
            )
        saved_clock = self._files.read_json(path)
        self.clock = RunClock(
            date.fromisoformat(saved_clock["as_of"]),
            datetime.fromisoformat(saved_clock["stamp"]),
        )

    def is_finished(self, stage: Stage) -> bool:
        """Return whether a stage has published all its outputs."""
        return self._files.exists(f"{self._folder}/{stage}.json")

    def finish(self, stage: Stage) -> None:
        """Record that a stage has published all its outputs."""
        record = {
            "finished_at": RunClock.now().stamp.isoformat(),
            "forecasts": self._store[tables.FORECASTS].version(),
        }
        self._files.create_json(f"{self._folder}/{stage}.json", record)

    def forecasts_changed_since(self, stage: Stage) -> bool:
        """Return whether another job has written to the forecast table since a stage finished."""
        record = self._files.read_json(f"{self._folder}/{stage}.json")
        return record["forecasts"] != self._store[tables.FORECASTS].version()


def run_day(
    store: Store,
    locations_df: DataFrame,
    responses_df: DataFrame,
    clock: RunClock,
    settings: ForecastSettings = DEFAULT_FORECAST,
    *,
    gate: GatePolicy = GatePolicy.ENFORCE,
    whole_runs: bool = True,
    run_id: str | None = None,
    stop_after: Stage | None = None,
) -> None:
    """Run the daily pipeline: ingest, forecast, rebuild the final table and the mart, test and snapshot.

    Each stage reads the previous stage's published output. A resumed run skips completed stages and
    reuses its original clock. An interrupted stage is rerun, which is safe because every stage is
    idempotent for a given clock. Forecasts merged while the run was stopped are tested before they
    are added to the snapshot.

    Args:
        whole_runs: If true, an invalid response rejects its entire fetch run; otherwise only it is skipped.
        run_id: Run identifier, defaulting to ``as_of``. Use a new ID to rerun a completed day.
        stop_after: The last stage to run in this invocation.

    Raises:
        QualityGateError: A data test failed under ``GatePolicy.ENFORCE``; only the snapshot is skipped.
    """
    journal = RunJournal(store, clock, run_id)
    clock = journal.clock

    def snapshot_tested_forecasts() -> None:
        if journal.forecasts_changed_since(Stage.FINAL):
            transform.run_transform(store, gate)
        else:
            transform.snapshot_with_quality_gate(
                store, store[tables.FORECASTS].read(), gate
            )

    stage_handlers = {
        Stage.INGEST: lambda: load_responses(store, responses_df, whole_runs),
        Stage.FORECAST: lambda: issue_forecasts(store, locations_df, clock, settings),
        Stage.FINAL: lambda: refresh_final(store),
        Stage.MART: lambda: publish_mart(
            store, create_staging_view(store[tables.FINAL].read())
        ),
        Stage.TESTS: lambda: run_data_tests(
            store, store[tables.MART].read(), report_only=True
        ),
        Stage.SNAPSHOT: snapshot_tested_forecasts,
    }
    for stage in Stage:
        if journal.is_finished(stage):
            log.info("stage %s is finished already", stage)
        else:
            log.info("stage %s starts", stage)
            stage_handlers[stage]()
            journal.finish(stage)
        if stage == stop_after:
            return


def create_tables(store: Store) -> None:
    """Create the observation, forecast and final tables if they don't exist."""
    for spec in (tables.OBSERVATIONS, tables.FORECASTS, tables.FINAL):
        store[spec].create_if_absent()


def set_up(
    store: Store,
    locations_df: DataFrame,
    responses_df: DataFrame,
    clock: RunClock,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Create a new store's tables, populate them from the initial responses and return the final table."""
    create_tables(store)
    load_responses(store, responses_df)
    issue_forecasts(store, locations_df, clock, settings)
    return refresh_final(store)


def run_catch_up(
    store: Store,
    locations_df: DataFrame,
    responses_df: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Generate point-in-time forecasts for missed days, load their observations and return ``issued_forecasts``.

    The lookback window is reconstructed as of each day, so all days are forecast in one pass and the
    observation table is written once, at the end. Previously issued forecasts are not recomputed,
    since later observations could introduce look-ahead bias. Invalid responses are quarantined
    individually.
    """
    table = store[tables.ISSUED_FORECASTS]
    with cached(decode_responses(responses_df)) as decoded_df:
        quarantine_responses(store, decoded_df)
        updates_df = explode_daily_rows(decoded_df)
        if missed_dates := sorted(
            _collect_distinct_dates(responses_df, "run_ts")
            - _collect_distinct_dates(table.read(), "as_of")
        ):
            training_df = read_training_rows(store, missed_dates[0], settings)
            issued_df = rolling_mean_forecasts_by_day(
                training_df, updates_df, locations_df, missed_dates, settings
            )
            table.replace(table.read().unionByName(issued_df))
        load_rows(store, updates_df)
    return table.read()


def recover(
    store: Store,
    locations_df: DataFrame,
    responses_df: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Run catch-up, update every table as if the missed daily runs had completed, and return the version history.

    Each day's forecasts are timestamped at noon on that day and create their own versions, though
    every table is written only once. Data tests run on the rebuilt mart in report-only mode.
    """
    issued_df = run_catch_up(store, locations_df, responses_df, settings)
    history_table = store[tables.SNAPSHOT]
    if run_dates := _collect_distinct_dates(responses_df, "run_ts"):
        noon_ts = col("as_of").cast("timestamp_ntz") + make_dt_interval(hours=lit(12))
        runs_df = issued_df.filter(col("as_of").isin(*run_dates)).withColumns(
            {"run_ts": noon_ts, "created_at": noon_ts}
        )
        # Write the history first: after the merge, a retry couldn't reconstruct the forecasts as of the first day.
        existing_df = store[tables.FORECASTS].read()
        first_run_ts = RunClock.for_day(min(run_dates)).stamp
        transform.append_versions(
            store,
            build_new_versions_by_day(
                history_table.read(), existing_df, runs_df, first_run_ts
            ),
        )
        merge_runs(store, runs_df)
    run_data_tests(
        store,
        publish_mart(store, create_staging_view(refresh_final(store))),
        report_only=True,
    )
    return history_table.create_if_absent()


def _collect_distinct_dates(df: DataFrame, col_name: str) -> set[date]:
    """Collect a column's distinct dates to the driver. Dates have low cardinality, so the result is small."""
    return {day for (day,) in df.select(to_date(col_name)).distinct().collect()}
