"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugebook import schemas
from gaugebook.jobs import (
    backfill,
    daily,
    fetch,
    forecast,
    ingest,
    maintenance,
    spellings,
    transform,
)
from gaugebook.plans.catalogue import all_queries
from gaugebook.session import build_session
from gaugebook.settings import DEFAULT_FORECAST, ForecastSettings, RunClock
from gaugebook.sources.inputs import read_locations
from gaugebook.sources.scratch import scratch_scope
from gaugebook.sources.service import DEFAULT_POLICY, RequestPolicy, http_service
from gaugebook.sources.store import Store
from gaugebook.streaming import forecasts, observations, responses
from gaugebook.streaming.landing import AVAILABLE_NOW, TriggerSettings

log = logging.getLogger(__name__)

QUALITY_GATE_EXIT_CODE = 3

# For queries that train a model, the holdout period starts this many days before --as-of.
HOLDOUT_DAYS = 89

STREAMS = {
    "ingest": responses.start_ingest,
    "fetch-health": responses.start_fetch_health,
    "forecasts": observations.start_live_forecasts,
    "swing-alerts": observations.start_swing_alerts,
    "history": forecasts.start_live_history,
}

_OPTIONS = {
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--seed": {
        "help": "folder of <table>.parquet files that tables start from until they are first written"
    },
    "--database": {
        "help": "catalog database in which to keep the main tables readable by name"
    },
    "--locations": {
        "required": True,
        "help": "the configured locations, as Parquet or as a .json list",
    },
    "--responses": {
        "help": "landed responses; by default those that 'fetch' landed in the store"
    },
    "--batches": {"required": True, "help": "the staged rows, as Parquet"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day to work on; by default today in UTC",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day that was missed",
    },
    "--lookback-days": {
        "type": int,
        "default": DEFAULT_FORECAST.lookback_days,
        "help": "days of history to use",
    },
    "--horizon-days": {
        "type": int,
        "default": DEFAULT_FORECAST.horizon_days,
        "help": "days to predict",
    },
    "--window": {
        "type": int,
        "default": DEFAULT_FORECAST.window,
        "help": "number of latest values to average",
    },
    "--target": {
        "type": str.lower,
        "choices": schemas.METRICS,
        "default": DEFAULT_FORECAST.target,
    },
    "--base-url": {"required": True, "help": "address of the weather service"},
    "--attempts": {
        "type": int,
        "default": DEFAULT_POLICY.attempts,
        "help": "calls per location before giving up",
    },
    "--tasks": {"type": int, "help": "Spark tasks that call the service at a time"},
    "--backfill": {
        "action": "store_true",
        "help": "also fetch the older days that the store lacks",
    },
    "--skip-bad": {
        "action": "store_true",
        "help": "skip a bad response alone instead of voiding its run",
    },
    "--gate": {
        "type": transform.GatePolicy,
        "choices": list(transform.GatePolicy),
        "default": transform.GatePolicy.ENFORCE,
    },
    "--run-id": {"help": "name of the run to start or resume; by default its day"},
    "--stop-after": {"type": daily.Stage, "choices": list(daily.Stage)},
    "--landing": {"required": True, "help": "folder in which the input files land"},
    "--forecast-landing": {
        "required": True,
        "help": "folder in which the forecast runs land",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--max-files": {
        "type": int,
        "default": AVAILABLE_NOW.max_files,
        "help": "most files per micro-batch",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new folder to write the result to; without it, the first rows are shown"
    },
    "job": {"choices": list(STREAMS)},
    "query": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}
_STORE_OPTIONS = ("--store", "--seed", "--database")
_MODEL_OPTIONS = (
    "--locations",
    "--lookback-days",
    "--horizon-days",
    "--window",
    "--target",
)
_SERVICE_OPTIONS = ("--base-url", "--attempts", "--tasks")
_TRIGGER_OPTIONS = ("--interval", "--max-files")

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 3 if the quality gate blocked the snapshot."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local_cores)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except transform.QualityGateError as error:
        log.error("the snapshot was not taken: %s", error)
        return QUALITY_GATE_EXIT_CODE
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugebook", description="Daily weather jobs on Apache Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command(
        "fetch",
        _fetch,
        *_STORE_OPTIONS,
        *_SERVICE_OPTIONS,
        "--locations",
        "--as-of",
        "--lookback-days",
        "--backfill"
    )
    add_command(
        "setup", _setup, *_STORE_OPTIONS, *_MODEL_OPTIONS, "--as-of", "--responses"
    )
    add_command(
        "daily",
        _daily,
        *_STORE_OPTIONS,
        *_MODEL_OPTIONS,
        "--as-of",
        "--responses",
        "--skip-bad",
        "--gate",
        "--run-id",
        "--stop-after"
    )
    add_command(
        "catch-up",
        _catch_up,
        *_STORE_OPTIONS,
        *_MODEL_OPTIONS,
        "--since",
        "--responses"
    )
    add_command(
        "recover", _recover, *_STORE_OPTIONS, *_MODEL_OPTIONS, "--since", "--responses"
    )
    add_command(
        "backfill",
        _backfill,
        *_STORE_OPTIONS,
        *_SERVICE_OPTIONS,
        "--locations",
        "--as-of",
        "--lookback-days"
    )
    add_command(
        "ingest", _ingest, *_STORE_OPTIONS, "--as-of", "--responses", "--skip-bad"
    )
    add_command("forecast", _forecast, *_STORE_OPTIONS, *_MODEL_OPTIONS, "--as-of")
    add_command("transform", _transform, *_STORE_OPTIONS, "--gate")
    add_command("load-rows", _load_rows, *_STORE_OPTIONS, "--batches")
    add_command("merge-forecasts", _merge_forecasts, *_STORE_OPTIONS, "--batches")
    add_command("refresh-mart", _refresh_mart, *_STORE_OPTIONS, "--batches")
    add_command("repair-keys", _repair_keys, *_STORE_OPTIONS)
    add_command("merge-spellings", _merge_spellings, *_STORE_OPTIONS, "--locations")
    add_command("repair-snapshot", _repair_snapshot, *_STORE_OPTIONS)
    add_command("compact-snapshot", _compact_snapshot, *_STORE_OPTIONS)
    add_command(
        "stream", _stream, "job", *_STORE_OPTIONS, "--landing", *_TRIGGER_OPTIONS
    )
    add_command(
        "stream-scores",
        _stream_scores,
        *_STORE_OPTIONS,
        "--landing",
        "--forecast-landing",
        *_TRIGGER_OPTIONS
    )
    add_command("load-pending", _load_pending, *_STORE_OPTIONS)
    add_command("query", _query, "query", "--data", "--as-of", "--output")
    return parser


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the weather service for every location and store the raw responses."""
    fetch.fetch_payloads(
        _store(spark, args),
        read_locations(spark, args.locations),
        http_service(),
        args.base_url,
        _clock(args),
        lookback_days=args.lookback_days,
        policy=RequestPolicy(attempts=args.attempts, tasks=args.tasks),
        backfill=args.backfill,
    )


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store's tables and populate them from the initial responses."""
    store = _store(spark, args)
    locations_df = read_locations(spark, args.locations)
    clock = _clock(args)
    daily.set_up(
        store,
        locations_df,
        _read_responses(store, args, clock.as_of, clock.as_of),
        clock,
        _settings(args),
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the daily pipeline: ingest, forecast, publish, test and snapshot."""
    store = _store(spark, args)
    clock = daily.RunJournal(store, _clock(args), args.run_id).clock
    daily.run_day(
        store,
        read_locations(spark, args.locations),
        _read_responses(store, args, clock.as_of, clock.as_of),
        clock,
        _settings(args),
        gate=args.gate,
        whole_runs=not args.skip_bad,
        run_id=args.run_id,
        stop_after=args.stop_after,
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load missed days and write their forecasts to a separate table."""
    store = _store(spark, args)
    daily.run_catch_up(
        store,
        read_locations(spark, args.locations),
        _missed_responses(store, args),
        _settings(args),
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run catch-up and apply the missed forecasts to the forecast table, its history and the mart."""
    store = _store(spark, args)
    daily.recover(
        store,
        read_locations(spark, args.locations),
        _missed_responses(store, args),
        _settings(args),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing dates before the lookback window and report the remaining gaps."""
    backfill.backfill(
        _store(spark, args),
        read_locations(spark, args.locations),
        http_service(),
        args.base_url,
        _clock(args),
        lookback_days=args.lookback_days,
        policy=RequestPolicy(attempts=args.attempts, tasks=args.tasks),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landed responses into the observation table."""
    store = _store(spark, args)
    as_of = _clock(args).as_of
    ingest.load_responses(
        store, _read_responses(store, args, as_of, as_of), whole_runs=not args.skip_bad
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate and merge the day's forecasts, then rebuild the final table."""
    forecast.run_forecast(
        _store(spark, args),
        read_locations(spark, args.locations),
        _clock(args),
        _settings(args),
    )


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and test the mart, then snapshot the forecasts."""
    transform.run_transform(_store(spark, args), args.gate)


def _load_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert staged observation rows."""
    ingest.load_row_batches(
        _store(spark, args),
        spark.read.schema(schemas.ROW_BATCHES).parquet(args.batches),
    )


def _merge_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge staged forecast runs."""
    batches_df = spark.read.schema(schemas.FORECAST_BATCHES).parquet(args.batches)
    forecast.merge_forecast_batches(_store(spark, args), batches_df)


def _refresh_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the published mart with staged observation rows."""
    maintenance.refresh_mart(
        _store(spark, args),
        spark.read.schema(schemas.ROW_BATCHES).parquet(args.batches),
    )


def _repair_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate observations, keeping the latest record per location and date."""
    maintenance.repair_keys(_store(spark, args))


def _merge_spellings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge time series stored under different spellings of the same location name."""
    spellings.merge_spellings(
        _store(spark, args), read_locations(spark, args.locations)
    )


def _repair_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the validity intervals of each key's forecast versions to remove overlaps and gaps."""
    maintenance.repair_snapshot(_store(spark, args))


def _compact_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted version history without timestamp-only changes."""
    maintenance.compact_snapshot(_store(spark, args))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a streaming job."""
    STREAMS[args.job](
        _store(spark, args),
        args.landing,
        TriggerSettings(args.max_files, args.interval),
    ).awaitTermination()


def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score streamed forecasts against streamed observations."""
    trigger = TriggerSettings(args.max_files, args.interval)
    forecasts.start_scoring(
        _store(spark, args), args.forecast_landing, args.landing, trigger
    ).awaitTermination()


def _load_pending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the rows still pending after the ingest stream has stopped."""
    responses.upsert_pending(_store(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    query = all_queries()[args.query]
    clock = _clock(args)
    date_kwargs = {
        "as_of": clock.as_of,
        "moment": clock.stamp,
        "holdout_start": clock.as_of - timedelta(days=HOLDOUT_DAYS),
    }
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        args.data,
        **{name: value for name, value in date_kwargs.items() if name in query_params}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.seed, args.database)


def _clock(args: argparse.Namespace) -> RunClock:
    return RunClock.for_day(args.as_of) if args.as_of else RunClock.now()


def _settings(args: argparse.Namespace) -> ForecastSettings:
    return ForecastSettings(
        args.lookback_days, args.horizon_days, args.window, args.target
    )


def _missed_responses(store: Store, args: argparse.Namespace) -> DataFrame:
    responses_df = _read_responses(store, args, args.since, date.max)
    return responses_df.filter(responses_df.run_ts >= args.since)


def _read_responses(
    store: Store, args: argparse.Namespace, start_date: date, end_date: date
) -> DataFrame:
    if args.responses:
        return store.spark.read.schema(schemas.RESPONSES).parquet(args.responses)
    return fetch.read_landed_responses(store, start_date, end_date)
