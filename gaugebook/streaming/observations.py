"""Streaming jobs that derive live forecasts and temperature swing alerts from landed observations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    greatest,
    lag,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugebook import schemas
from gaugebook.functions.numbers import (
    array_mean,
    array_tail,
    finite_or_null,
    percent_change,
)
from gaugebook.operators.forecast import explode_horizon
from gaugebook.operators.quality import MAX_PERCENT_CHANGE, exceeds_change_threshold
from gaugebook.operators.reach import split_by_name, with_batch_date_bounds
from gaugebook.operators.series import daily_window
from gaugebook.operators.skew import top_n_per_key
from gaugebook.operators.staging import get_valid_rows
from gaugebook.schemas import OBSERVATION_KEY
from gaugebook.settings import DEFAULT_FORECAST, ForecastSettings
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Partition, Store, TableSpec
from gaugebook.streaming.changes import ChangeLog
from gaugebook.streaming.landing import (
    AVAILABLE_NOW,
    TriggerSettings,
    read_landing_stream,
    start,
)

# Each date takes the maximum value from its latest run, so a revision can overwrite a value with null.
LATEST_RUN_PRECEDENCE = ("run_ts", "value")

_BY_MONTH = Partition("weather_month", "date", "trunc(weather_date, 'month')")
_KEY_SCHEMA = "location_name string, weather_date date"

LIVE_FORECASTS = ChangeLog(
    TableSpec(
        "live_forecasts",
        "location_name string, step_no int, forecast_date date, predicted_temp_max double, values_used int, "
        "train_end_date date, batch_id bigint",
    ),
    ["location_name", "step_no"],
)
SWING_ALERT_DAYS = ChangeLog(
    TableSpec(
        "swing_alert_days",
        f"{_KEY_SCHEMA}, run_ts timestamp_ntz, value double",
        partition=_BY_MONTH,
    ),
    OBSERVATION_KEY,
    LATEST_RUN_PRECEDENCE,
)
SWING_ALERTS = ChangeLog(
    TableSpec(
        "swing_alerts",
        f"{_KEY_SCHEMA}, temp_max double, previous_temp_max double, pct_change double, stands boolean, batch_id bigint",
        partition=_BY_MONTH,
    ),
    OBSERVATION_KEY,
)


def start_live_forecasts(
    store: Store,
    landing: str,
    pace: TriggerSettings = AVAILABLE_NOW,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> StreamingQuery:
    """Maintain each location's rolling-mean forecast as of its latest streamed date; see :func:`read_live_forecasts`.

    The state for each location is a ring buffer with one slot per lookback day. Each slot holds the
    latest run of its latest date, so the state has a fixed size and no lateness cutoff is needed. The
    lookback and horizon can't be changed once the stream has a checkpoint.
    """
    slot_count = settings.lookback_days + 1
    reports = read_daily_metric_stream(store, landing, pace, settings.target).select(
        "location_name",
        pmod(unix_date("weather_date"), slot_count).alias("slot"),
        struct("weather_date", "run_ts", "value").alias("report"),
    )
    slot, report = col("slot"), col("report")
    ring_buffers = reports.groupBy("location_name").agg(
        F.max("report.weather_date").alias("train_end_date"),
        array(
            *[F.max(when(slot == index, report)) for index in range(slot_count)]
        ).alias("ring"),
    )
    return start(
        store,
        "live_forecasts",
        _forecast_from_buffers(ring_buffers, settings),
        LIVE_FORECASTS.record,
        pace,
    )


def read_live_forecasts(store: Store) -> DataFrame:
    """Return the latest streamed forecast for each location."""
    return LIVE_FORECASTS.current(store).drop("step_no")


def start_swing_alerts(
    store: Store,
    landing: str,
    pace: TriggerSettings = AVAILABLE_NOW,
    bound: float = MAX_PERCENT_CHANGE,
) -> StreamingQuery:
    """Start a stream that raises alerts for temperature swings; see :func:`swing_alerts`.

    An alert is retracted if the percent change no longer exceeds ``bound`` after a revision.
    """
    reports = read_daily_metric_stream(store, landing, pace)
    return start(
        store, "swing_alerts", reports, partial(_process_alert_batch, bound=bound), pace
    )


def swing_alerts(store: Store) -> DataFrame:
    """Return the active alerts, excluding retracted ones."""
    return SWING_ALERTS.current(store).filter("stands").drop("stands")


def read_daily_metric_stream(
    store: Store, landing: str, pace: TriggerSettings, metric: str = "temp_max"
) -> DataFrame:
    """Stream each run's ``metric`` by location and date as ``value``, replacing non-finite values with null."""
    valid_df = get_valid_rows(
        read_landing_stream(store, landing, schemas.ROW_BATCHES, pace)
    )
    return valid_df.select(
        *OBSERVATION_KEY, "run_ts", finite_or_null(metric).alias("value")
    )


def _forecast_from_buffers(
    ring_buffers: DataFrame, settings: ForecastSettings
) -> DataFrame:
    lookback_start = date_sub("train_end_date", settings.lookback_days)
    valid_entries = F.filter(
        "ring", lambda x: (x["weather_date"] >= lookback_start) & x["value"].isNotNull()
    )
    series = ring_buffers.withColumn(
        "last_values", array_tail(sort_array(valid_entries)["value"], settings.window)
    )
    return explode_horizon(
        series, date_add("train_end_date", 1), settings.horizon_days
    ).select(
        "location_name",
        "step_no",
        "forecast_date",
        array_mean(col("last_values"), settings.fallback).alias("predicted_temp_max"),
        size("last_values").alias("values_used"),
        "train_end_date",
    )


def _process_alert_batch(
    store: Store, reports: DataFrame, batch_id: int, bound: float
) -> None:
    """Re-evaluate each affected location, from its first changed date through the next observation after its last."""
    if reports.isEmpty():
        return
    SWING_ALERT_DAYS.record(store, SWING_ALERT_DAYS.latest(reports), batch_id)
    daily_changes = (
        _read_surrounding_days(store, reports)
        .withColumnRenamed("value", "temp_max")
        .withColumn("previous_temp_max", lag("temp_max").over(daily_window()))
        .filter(col("weather_date") >= col("reach_from"))
        .select(*OBSERVATION_KEY, "temp_max", "previous_temp_max")
        .withColumn(
            "pct_change", percent_change(col("temp_max"), col("previous_temp_max"))
        )
        .withColumn(
            "stands",
            exceeds_change_threshold(col("pct_change"), bound).eqNullSafe(True),
        )
    )
    evaluated = materialize(daily_changes, "tested-days")
    active_alerts = SWING_ALERTS.current_near(store, evaluated, "weather_date").filter(
        "stands"
    )
    retractions = evaluated.filter(~col("stands")).join(
        active_alerts, OBSERVATION_KEY, "left_semi"
    )
    SWING_ALERTS.record(
        store,
        evaluated.filter("stands").exceptAll(active_alerts).unionByName(retractions),
        batch_id,
    )


def _read_surrounding_days(store: Store, reports: DataFrame) -> DataFrame:
    """Read each batch location's observations within the batch date range, plus the nearest one on either side."""
    log_table = store[SWING_ALERT_DAYS.spec]
    weather_date = col("weather_date")
    first_month = reports.agg(
        unix_date(trunc(date_sub(F.min(weather_date), 1), "month"))
    ).first()[0]
    is_recent = col(_BY_MONTH.name) >= date_from_unix_date(lit(first_month))
    recent = with_batch_date_bounds(
        log_table.read(is_recent), reports, "weather_date"
    ).dropna(subset="reach_from")
    locations = reports.select("location_name").distinct()
    # Older partitions are scanned only if some location has no prior observation in the recent ones.
    locations_with_prior = (
        recent.filter(weather_date < col("reach_from"))
        .select("location_name")
        .distinct()
    )
    older, _ = split_by_name(
        log_table.read(~is_recent),
        locations.join(locations_with_prior, "location_name", "left_anti"),
    )
    candidates = recent.unionByName(
        with_batch_date_bounds(older, reports, "weather_date")
    )

    # Clamp out-of-range dates to a single slot on each side, then keep the nearest date's latest run per slot.
    slot = least(
        greatest(weather_date, date_sub("reach_from", 1)), date_add("reach_to", 1)
    )
    order_by = [
        F.abs(datediff(weather_date, "slot")),
        *map(desc, LATEST_RUN_PRECEDENCE),
    ]
    nearest_per_slot = top_n_per_key(
        candidates.withColumn("slot", slot), ["location_name", "slot"], order_by, 1
    )
    return nearest_per_slot.join(locations, "location_name", "left_semi")
