"""Small incremental batches shuffle few rows, regardless of the size of the history."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, count_if

from gaugebook import ForecastSettings, schemas
from gaugebook.jobs.ingest import load_responses, load_row_batches
from gaugebook.jobs.maintenance import refresh_mart
from gaugebook.jobs.transform import publish_mart
from gaugebook.operators.forecast import rolling_mean_forecasts_by_day
from gaugebook.operators.mart import build_final, build_staging
from gaugebook.operators.staging import get_valid_rows
from gaugebook.sources import tables
from gaugebook.streaming import forecasts, observations, responses
from tests.rows import (
    day,
    make_forecast,
    make_df,
    locations,
    make_payload,
    make_response,
    make_series,
    make_staged_row,
)
from tests.work import counted_work

SITES = [f"site {number}" for number in range(300)]
DAYS = range(1, 41)

# Well below the number of sites, and far below the number of stored daily rows.
SMALL_ROW_LIMIT = 100


@pytest.fixture(scope="module")
def history(spark):
    return make_df(
        spark,
        schemas.OBSERVATIONS,
        [row for name in SITES for row in make_series(name, 1, DAYS)],
    )


@pytest.fixture
def late_row(spark):
    return make_df(
        spark, schemas.ROW_BATCHES, [make_staged_row(60, SITES[7], 35, 900.0)]
    )


def test_loads_do_not_shuffle_history_of_unaffected_sites(
    spark, store, history, late_row, tmp_path
):
    store[tables.OBSERVATIONS].replace(history)
    with counted_work(spark, tmp_path) as metrics:
        load_row_batches(store, late_row)
        loaded_df = load_responses(
            store,
            make_df(
                spark,
                schemas.RESPONSES,
                [make_response(1, 61, SITES[9], make_payload(1, [800]))],
            ),
        )
    assert 0 < metrics["shuffled"] < SMALL_ROW_LIMIT
    assert loaded_df.agg(count("*"), count_if(col("temp_max") > 500)).first() == (
        len(SITES) * len(DAYS),
        2,
    )


def test_mart_refresh_shuffles_only_affected_date_range(
    spark, store, history, late_row, tmp_path
):
    publish_mart(
        store,
        build_staging(build_final(history, make_df(spark, schemas.FORECASTS, []))),
    )
    with counted_work(spark, tmp_path) as metrics:
        refresh_mart(store, late_row)
    assert 0 < metrics["shuffled"] < SMALL_ROW_LIMIT


def test_forecast_backfill_does_not_reshuffle_history_per_day(
    spark, history, late_row, tmp_path
):
    backfill_dates = [day(day_num) for day_num in range(41, 61)]
    forecast_settings = ForecastSettings(horizon_days=1)
    with counted_work(spark, tmp_path) as metrics:
        rolling_mean_forecasts_by_day(
            history,
            get_valid_rows(late_row),
            locations(spark, *SITES),
            backfill_dates,
            forecast_settings,
        ).toArrow()
    assert metrics["shuffled"] < 2 * len(SITES) * (
        len(DAYS) + len(backfill_dates)
    ) + 2 * len(SITES)


RESPONSE_INPUT = SimpleNamespace(
    schema=schemas.RESPONSES,
    past=[
        make_response(response_id, 50, name, make_payload(1, list(DAYS)))
        for response_id, name in enumerate(SITES)
    ],
    late=make_response(-1, 50, SITES[7], make_payload(35, [900.0])),
)
OBSERVATION_INPUT = SimpleNamespace(
    schema=schemas.ROW_BATCHES,
    past=[
        make_staged_row(50, name, day_num, 1.0 + day_num % 2 * 9)
        for name in SITES
        for day_num in DAYS
    ],
    late=make_staged_row(60, SITES[7], 35, 900.0),
)
FORECAST_INPUT = SimpleNamespace(
    schema=schemas.FORECAST_BATCHES,
    past=[make_forecast(name, day_num, 5.0, 1) for name in SITES for day_num in DAYS],
    late=make_forecast(SITES[7], 35, 6.0, 0),
)


@pytest.mark.parametrize(
    ("start", "inputs"),
    [
        (responses.start_ingest, [RESPONSE_INPUT]),
        (responses.start_fetch_health, [RESPONSE_INPUT]),
        (observations.start_swing_alerts, [OBSERVATION_INPUT]),
        (forecasts.start_live_history, [FORECAST_INPUT]),
        (forecasts.start_scoring, [FORECAST_INPUT, OBSERVATION_INPUT]),
    ],
)
def test_single_row_micro_batch_shuffles_and_writes_few_rows(
    spark, store, tmp_path, start, inputs
):
    landing_dirs = [str(tmp_path / f"landing {index}") for index in range(len(inputs))]
    for landing_dir, source in zip(landing_dirs, inputs, strict=True):
        make_df(spark, source.schema, source.past).write.parquet(landing_dir)
    start(store, *landing_dirs).awaitTermination()
    for landing_dir, source in zip(landing_dirs, inputs, strict=True):
        make_df(spark, source.schema, [source.late]).write.parquet(
            landing_dir, mode="append"
        )
    with counted_work(spark, tmp_path) as metrics:
        start(store, *landing_dirs).awaitTermination()
    assert 0 < metrics["shuffled"] < SMALL_ROW_LIMIT
    assert 0 < metrics["written"] < 10
