"""Check reports and audits against hand-computed results on small tables, covering ties, gaps, nulls and boundaries."""

import json
import math
from datetime import date, timedelta
from math import inf, nan

import pyarrow.parquet as pq
import pytest

from gaugebook.plans.catalogue import all_queries
from gaugebook.sources.inputs import INPUT_SCHEMAS, input_path
from tests.compare import assert_rows
from tests.rows import (
    make_arrow_table,
    timestamp_at,
    day,
    make_forecast,
    make_observation,
    make_series,
    make_staged_row,
)

# Day 90 is 2026-03-31, the as-of date used by the queries.
TODAY = 90


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a catalogue query on the given tables, leaving all other inputs empty."""

    def run_query(name, **tables):
        for table, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                input_path(tmp_path, table),
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def make_location_rows(*names):
    return [(index, name, "1", "2") for index, name in enumerate(names)]


def make_observations(name, highs_by_day):
    return [
        make_observation(name, day_num, high) for day_num, high in highs_by_day.items()
    ]


def make_site_observations(name, latitude, longitude, highs_by_day):
    return [
        row | {"latitude": latitude, "longitude": longitude}
        for row in make_observations(name, highs_by_day)
    ]


def version(name, day_num, value, start, end=None, **overrides):
    return make_forecast(name, day_num, value, start) | {
        "valid_from": timestamp_at(start),
        "valid_to": end and timestamp_at(end),
        **overrides,
    }


def test_check_mart_nulls(query):
    observations = [
        *make_series("A", 1, [None, 1.0, nan]),
        *make_series("A", 3, [nan]),
        *make_series("B", 1, [inf]),
    ]
    result = query(
        "check_mart_nulls",
        raw_daily=observations,
        forecast_daily=[make_forecast("B", 9, None, 1)],
    )
    assert_rows(
        result, [("A", False, 4, 3, day(1), day(3)), ("B", True, 1, 1, day(9), day(9))]
    )


def test_check_duplicate_keys(query):
    observations = [
        *make_observations("A", {1: nan, 2: nan}),
        make_observation("A", 1, nan, ingested_at=timestamp_at(5)),
        *make_observations("A", {2: None}),
    ]
    forecasts = [
        make_forecast("A", 1, 1.0, 1),
        make_forecast("A", 1, 1.0, 2),
        make_forecast("a", 1, 1.0, 1),
    ]
    assert_rows(
        query("check_duplicate_keys", raw_daily=observations, forecast_daily=forecasts),
        [
            ("raw_daily", "A", day(1), 2, 1, timestamp_at(5)),
            ("raw_daily", "A", day(2), 2, 2, timestamp_at(0)),
            ("forecast_daily", "A", day(1), 2, 1, timestamp_at(2)),
        ],
    )


def test_check_load_keys(query):
    staged_rows = [make_staged_row(1, "", 1, 0.0)] * 3 + [
        make_staged_row(2, "A", 1, 0.0) | {"date_text": "2026-02-30"}
    ] * 2
    forecasts = [make_forecast("A", 1, 0.0, 1)] * 2 + [make_forecast("A", 1, 0.0, 2)]
    assert_rows(
        query("check_load_keys", raw_batches=staged_rows, forecast_batches=forecasts),
        [
            ("raw_batches", timestamp_at(1), 3, 0, 1, True),
            ("raw_batches", timestamp_at(2), 2, 2, 0, False),
            ("forecast_batches", timestamp_at(1), 2, 0, 1, False),
            ("forecast_batches", timestamp_at(2), 1, 0, 0, True),
        ],
    )


def test_check_plausibility(query):
    observations = [
        make_observation("A", 1, 60.0, temp_min=-90.0, temp_mean=60.0, precip_mm=-0.0),
        make_observation("A", 2, nan, temp_min=nan, temp_mean=5.0, precip_mm=nan),
        make_observation("A", 3, 1.0, temp_min=61.0, temp_mean=2.0),
        make_observation("A", 4, None, temp_min=3.0, temp_mean=2.0, precip_mm=-0.1),
    ]
    violations = {
        "min_above_max": (1, 3, 3),
        "temperature_range": (1, 3, 3),
        "mean_outside": (2, 3, 4),
    }
    expected = [
        ("A", rule, n, day(first), day(last))
        for rule, (n, first, last) in violations.items()
    ]
    assert_rows(
        query("check_plausibility", raw_daily=observations),
        [*expected, ("A", "negative_rain", 1, day(4), day(4))],
    )


def test_check_stuck_values(query):
    observations = [
        *make_series("A", 1, [7.0] * 5 + [nan] + [7.0] * 4),
        *make_observations("A", {3: 2.0}),
    ]
    assert_rows(
        query("check_stuck_values", raw_daily=observations),
        [("A", day(1), day(5), 5, 7.0)],
    )


def test_check_against_neighbours(query):
    cell_rows = [
        row
        for name, high in zip("ABCD", [0.0, 10.0, 20.0, 20.5])
        for row in make_site_observations(name, -0.5, 3.9, {1: high})
    ]
    sparse_cell_rows = [
        *make_site_observations("E", 0.5, 3.9, {1: 0.0}) * 2,
        *make_site_observations("F", 0.5, 3.9, {1: 50.0}),
    ]
    result = query(
        "check_against_neighbours", raw_daily=cell_rows * 2 + sparse_cell_rows
    )
    assert_rows(result, [("D", -0.5, 3.9, day(1), 20.5, 4, 10.0)])


def test_check_snapshot_intervals(query):
    intervals_by_name = {
        "sound": [(1, 2), (2, None)],
        "hole": [(1, 2), (3, None)],
        "twice": [(1, None)] * 2,
        "empty": [(2, 2)],
    }
    history = [
        version(name, 9, 1.0, *interval)
        for name, intervals in intervals_by_name.items()
        for interval in intervals
    ]
    assert_rows(
        query("check_snapshot_intervals", forecast_snapshot=history),
        [
            ("hole", day(9), 2, 1, 0, 0, 1),
            ("twice", day(9), 2, 2, 0, 1, 0),
            ("empty", day(9), 1, 0, 1, 0, 0),
        ],
    )


def test_check_snapshot_drift(query):
    current_states = {
        "same": (1.0, 5),
        "newer": (2.0, 6),
        "restored": (1.0, 4),
        "edited": (2.0, 5),
    }
    history = [version(name, 9, 1.0, 5) for name in [*current_states, "deleted"]] + [
        version("closed", 9, 1.0, 5, 6)
    ]
    forecasts = [
        make_forecast(name, 9, *state) for name, state in current_states.items()
    ]
    result = query(
        "check_snapshot_drift", forecast_snapshot=history, forecast_daily=forecasts
    )
    assert_rows(
        result.select("location_name", "drift"),
        [(name, name) for name in ("restored", "edited", "deleted")],
    )


def test_revisions_by_age(query):
    staged_rows = [
        make_staged_row(run, "A", 1, high)
        for run, high in [(2, 5.0), (2, 1.0), (3, nan), (4, 8.0), (9, 8.0)]
    ]
    other_site_rows = [
        make_staged_row(run, "A", 1, high) | {"latitude": 1.0}
        for run, high in [(2, 0.0), (3, 1.0)]
    ]
    assert_rows(
        query("revisions_by_age", raw_batches=staged_rows + other_site_rows),
        [(1, 2, 2, 2.0, 3.0), (3, 1, 0, 0.0, 0.0)],
    )


def test_series_gaps(query):
    observations = [
        *make_observations("A", {28: 1.0, 31: None, TODAY + 5: 1.0}),
        *make_observations("dropped", {29: 1.0, 31: 1.0}),
    ]
    assert_rows(
        query(
            "series_gaps",
            raw_daily=observations,
            locations=make_location_rows("A", "A", "new"),
        ),
        [
            ("A", day(29), day(30), 2, True),
            ("A", day(32), day(90), 59, False),
            ("dropped", day(30), day(30), 1, False),
        ],
    )


def test_series_gap_fill(query):
    result = query(
        "series_gap_fill",
        raw_daily=make_observations("A", {0: 0.0, 3: nan, 8: 16.0, 17: 1.0, 18: None}),
    )
    assert_rows(
        result,
        [
            *(("A", day(n), 2.0 * n, 0 < n < 8) for n in range(9)),
            ("A", day(17), 1.0, False),
        ],
    )


def test_mart_calendar_windows(query):
    assert_rows(
        query(
            "mart_calendar_windows",
            raw_daily=make_observations("A", {1: 0.0, 2: 3.0, 7: -6.0, 8: -3.0}) * 2,
        ),
        [
            ("A", day(1), 0.0, 1, 0.0, None, None),
            ("A", day(2), 3.0, 2, 1.5, 3.0, None),
            ("A", day(7), -6.0, 3, -1.0, None, None),
            ("A", day(8), -3.0, 3, -2.0, 3.0, -50.0),
        ],
    )


def test_best_known_series(query):
    observations = [
        *make_observations("A", {1: 9.0, 2: nan, 3: None}),
        make_observation("A", 1, 1.0, ingested_at=timestamp_at(2)),
    ]
    forecasts = [
        make_forecast("A", 1, 5.0, 8),
        make_forecast("A", 2, 5.0, 8),
        make_forecast("A", 2, 6.0, 8),
        make_forecast("A", 2, 7.0, 7),
    ]
    result = query(
        "best_known_series", raw_daily=observations, forecast_daily=forecasts
    )
    assert_rows(
        result,
        [
            ("A", day(1), 1.0, False, timestamp_at(2)),
            ("A", day(2), 6.0, True, timestamp_at(8)),
        ],
    )


def test_dashboard_latest(query):
    observations = [
        *make_observations("A", {81: 4.0, 88: 10.0, 89: nan, TODAY + 1: 50.0}),
        *make_observations("B", {82: 1.0, TODAY: 2.0}),
    ]
    forecasts = [
        make_forecast("B", TODAY + 1, value, run)
        for value, run in [(9.0, 1), (3.0, 2), (nan, 3)]
    ]
    assert_rows(
        query(
            "dashboard_latest",
            raw_daily=observations,
            forecast_daily=forecasts,
            locations=make_location_rows("A", "B", "C", None),
        ),
        [
            ("A", day(88), 10.0, 2, 6.0, None),
            ("B", day(TODAY), 2.0, 0, None, 3.0),
            ("C", *[None] * 5),
        ],
    )


def test_dashboard_rollup(query):
    observations = [
        make_observation("A", 0, 4.0, temp_min=1.0, precip_mm=1.0),
        make_observation("A", 0, 2.0, temp_min=-1.0),
    ]
    result = query(
        "dashboard_rollup",
        raw_daily=[*observations, make_observation("A", 4, nan, precip_mm=-1.0)],
    )
    aggregates = (4.0, 4.0, -1.0, 1.0, 1)
    empty_aggregates = (None, None, None, None, 0)
    assert_rows(
        result,
        [
            ("A", "week", date(2025, 12, 29), 2, *aggregates),
            ("A", "month", date(2025, 12, 1), 1, *aggregates),
            ("A", "year", date(2025, 1, 1), 1, *aggregates),
            ("A", "month", day(1), 1, *empty_aggregates),
            ("A", "year", day(1), 1, *empty_aggregates),
        ],
    )


def test_dashboard_grid_map(query):
    observations = [
        *make_site_observations("A", -0.1, 5.0, {1: 1.0, 2: 2.0}),
        *make_site_observations("B", -0.1, 5.0, {2: 3.0}),
        *make_site_observations("A", -5.0, 9.9, {1: 8.0}),
    ]
    result = query(
        "dashboard_grid_map",
        raw_daily=[
            *observations,
            *make_site_observations("off the map", 90.1, 0.0, {1: 1.0}),
        ],
    )
    assert_rows(result, [(-5, 5, day(1), 2, 5.0, 8.0)])


def test_hottest_locations(query):
    observations = [make_observation(name, 1, 5.0) for name in "abcdefZYXWV"] + [
        make_observation("f", 1, 6.0),
        *make_observations("g", {1: inf}),
    ]
    expected = [
        (day(1), rank, name, 5.0 + (rank == 1))
        for rank, name in enumerate("fVWXYZabcd", start=1)
    ]
    assert_rows(query("hottest_locations", raw_daily=observations), expected)


def test_temperature_anomalies(query):
    result = query(
        "temperature_anomalies",
        raw_daily=make_observations("A", {-360: 0.0, 1: 2.0, 2: 4.0, 40: 5.0, 41: 5.0}),
    )
    expected = [
        (-360, 0.0, 2.0, -2.0, -1.0),
        (1, 2.0, 2.0, 0.0, 0.0),
        (2, 4.0, 2.0, 2.0, 1.0),
    ]
    expected += [(day_num, 5.0, 5.0, 0.0, None) for day_num in (40, 41)]
    assert_rows(result, [("A", day(day_num), *rest) for day_num, *rest in expected])


def test_heat_waves(query):
    observations = [
        *make_series("A", 1, [1.0] * 26 + [2.0, 3.0, 5.0, 4.0]),
        *make_series("B", 1, [1.0] * 27 + [3.0, 3.0, None, 3.0]),
    ]
    assert_rows(
        query("heat_waves", raw_daily=observations),
        [("A", day(28), day(30), 3, 2.0, 5.0, 6.0)],
    )


def test_rainfall_extremes(query):
    precip_by_day = {-2: 1.0, -1: 0.5, 0: 0.0, 1: 0.0, 2: 0.25, 3: -1.0, 4: 0.0, 5: 9.0}
    result = query(
        "rainfall_extremes",
        raw_daily=[
            make_observation("A", n, None, precip_mm=mm)
            for n, mm in precip_by_day.items()
        ],
    )
    assert_rows(result, [("A", 2025, 3, 1.0, None, 2), ("A", 2026, 4, 9.0, 1.75, 2)])


def test_record_highs(query):
    result = query(
        "record_highs",
        raw_daily=make_observations(
            "A", {-360: 1.0, -359: 5.0, 1: 5.0, 2: 6.0, 3: 7.0, 40: 30.0}
        ),
    )
    assert_rows(
        result, [("A", day(2), 6.0, 5.0, day(-359)), ("A", day(3), 7.0, 6.0, day(2))]
    )


def test_degree_days(query):
    means = [
        (0, 10.0, 0),
        (1, 30.0, 0),
        (1, 17.0, 1),
        (1, nan, 2),
        (2, 18.0, 0),
        (70, 20.5, 0),
    ]
    observations = [
        make_observation(
            "A", day_num, None, temp_mean=mean, ingested_at=timestamp_at(run)
        )
        for day_num, mean, run in means
    ]
    assert_rows(
        query("degree_days", raw_daily=observations),
        [
            ("A", date(2025, 12, 1), 1, 8.0, 0.0, 8.0, 0.0),
            ("A", date(2026, 1, 1), 2, 1.0, 0.0, 1.0, 0.0),
            ("A", date(2026, 3, 1), 1, 0.0, 2.5, 1.0, 2.5),
        ],
    )


def test_level_shifts(query):
    two_years = [10.0] * 365 + [12.0] * 365
    result = query(
        "level_shifts",
        raw_daily=[
            *make_series("A", 1, two_years),
            *make_series("short", 1, two_years[1:]),
        ],
    )
    assert_rows(result, [("A", date(2027, 1, 1), 2.0, 2 * math.sqrt(365 / 2))])


def test_network_temperature_index(query):
    existing_site = [
        *make_series("A", 1, [10.0] * 20),
        *make_series("A", 366, [12.0] * 20),
    ]
    new_warm_site = make_series("B", 366, [30.0] * 20)
    sparse_site = make_series("C", 1, [99.0] * 19)
    result = query(
        "network_temperature_index",
        raw_daily=existing_site + new_warm_site + sparse_site,
    )
    assert_rows(result, [(day(1), 1, -4 / 3), (day(366), 2, 2 / 3)])


def test_forecast_accuracy(query):
    forecasts = [
        make_forecast("A", 1, 13.0, 1),
        make_forecast("A", 1, 13.0, 2) | {"model_name": "unknown"},
    ]
    forecasts += [
        make_forecast("A", 2, 0.0, 1),
        make_forecast("A", 2, nan, 1),
        make_forecast("A", 3, 1.0, 1),
    ]
    result = query(
        "forecast_accuracy",
        raw_daily=make_series("A", 1, [10.0, 1.0, None]),
        forecast_daily=forecasts,
    )
    assert_rows(result, [("A", "unknown", 2, 1.0, 2.0, math.sqrt(5))])


def test_forecast_error_by_lead(query):
    forecasts = [("A", 7.0, 1), ("A", 7.0, 2), ("A", 1.0, 3), ("B", 4.0, 1)]
    history = [
        version(name, 3, value, start, train_end_date=day(1))
        for name, value, start in forecasts
    ]
    observations = [make_observation(name, 3, 4.0) for name in "AB"]
    result = query(
        "forecast_error_by_lead",
        raw_daily=observations,
        forecast_snapshot=[*history, version("B", 3, 0.0, 1)],
    )
    assert_rows(result, [(2, 3, 2, 0.0, 2.0, math.sqrt(6))])


def test_forecast_model_skill(query):
    unnamed_model_versions = [
        version("A", 2, 13.0, start, train_end_date=day(1)) for start in (1, 2)
    ]
    trial_forecast = make_forecast("A", 3, 11.0, 1) | {
        "model_name": "trial",
        "train_end_date": day(1),
    }
    tables = {
        "raw_daily": make_series("A", 1, [10.0, 0.0, 10.0]),
        "raw_batches": [make_staged_row(5, "A", 2, 14.0)],
    }
    result = query(
        "forecast_model_skill",
        forecast_snapshot=unnamed_model_versions,
        forecast_batches=[trial_forecast],
        **tables
    )
    assert_rows(
        result, [("unknown", 1, 1, 1.0, 4.0, 0.75), ("trial", 2, 1, 1.0, 0.0, None)]
    )
    assert not any("raw_daily" in file for file in result.inputFiles())


def test_forecast_known_before(query):
    history = [
        version("A", 9, 1.0, 5, 7),
        version("A", 9, 2.0, 7),
        version("A", 9, 9.0, 6),
        version("A", 9, nan, 7),
    ]
    history += [version("B", 9, 1.0, 5, 7), version("B", 9, 2.0, 8)]
    observations = [make_observation(name, 9, 5.0) for name in "AB"]
    result = query(
        "forecast_known_before", raw_daily=observations, forecast_snapshot=history
    )
    assert_rows(result, [("A", day(9), 5.0, 2.0, timestamp_at(7), -3.0)])


def test_forecast_revisions(query):
    history = [
        version("A", 9, value, start)
        for value, start in [(1.0, 1), (5.0, 2), (0.0, 2), (nan, 3), (4.0, 4)]
    ]
    result = query(
        "forecast_revisions", forecast_snapshot=[*history, version("B", 9, 2.0, 1)]
    )
    assert_rows(
        result,
        [("A", day(9), 3, 1.0, 4.0, 5.0, 4.0), ("B", day(9), 1, 2.0, 2.0, 0.0, 0.0)],
    )


def test_forecast_intervals(query):
    # For this linearly increasing series, the next-day errors are 1, 1.5, 2, 2.5, 3, 3.5 and then stay at 4.
    result = query("forecast_intervals", raw_daily=make_series("A", 1, range(1, 22)))
    insufficient_sample_rows = [
        ("A", day(21 + lead), 18.0, 21 - lead, None, None) for lead in range(2, 8)
    ]
    assert_rows(
        result, [("A", day(22), 18.0, 20, 19.5, 22.0), *insufficient_sample_rows]
    )


def test_forecast_window_choice(query):
    observations = [
        *make_series("flat", 1, [3.0] * 31),
        *make_series("rising", 1, range(31)),
        *make_series("short", 1, range(30)),
    ]
    errors = {1: 1.0, 3: 1.95, 7: 3.65, 14: 179.5 / 30, 30: 8.25}
    expected = [
        ("rising", window, 30, error, window == 1) for window, error in errors.items()
    ]
    expected += [("flat", window, 30, 0.0, window == 1) for window in errors]
    assert_rows(query("forecast_window_choice", raw_daily=observations), expected)


def test_forecast_readiness(query):
    cases = {
        "no_history": (29, [1.0]),
        "no_values": (TODAY, [nan]),
        "stale": (83, [1.0] * 7),
    }
    cases |= {"short": (85, [1.0] * 6), "ready": (83, [1.0] * 7 + [None])}
    observations = [
        row for name, history in cases.items() for row in make_series(name, *history)
    ]
    result = query(
        "forecast_readiness",
        raw_daily=observations,
        locations=make_location_rows(*cases),
    )
    assert_rows(
        result.select("location_name", "readiness", "history_rows"),
        zip(cases, cases, [0, 1, 7, 6, 8]),
    )


def test_forecast_all_metrics(query):
    observations = [
        make_observation("A", 80, 4.0, precip_mm=1.0),
        make_observation("A", 81, 8.0),
        make_observation("A", 82, nan),
    ]
    values = {
        "temp_max": (6.0, 2),
        "temp_min": (0.0, 0),
        "temp_mean": (0.0, 0),
        "precip_mm": (1.0, 1),
    }
    expected = [
        ("A", metric, day(day_num), *value)
        for metric, value in values.items()
        for day_num in range(83, 90)
    ]
    assert_rows(
        query(
            "forecast_all_metrics",
            raw_daily=observations,
            locations=make_location_rows("A"),
        ),
        expected,
    )


def test_snapshot_as_of(query):
    as_of = timestamp_at(83, hour=12)
    history = [
        version("begins", 9, None, 1, valid_from=as_of),
        version("begins", 9, 5.0, 2),
        version("ends", 9, 1.0, 1, valid_to=as_of),
        version("ends", 9, 2.0, 1, valid_from=as_of + timedelta(microseconds=1)),
        *(version("tied", 9, value, 1) for value in (None, 3.0, nan)),
    ]
    result = query("snapshot_as_of", forecast_snapshot=history).select(
        "location_name", "predicted_temp_max"
    )
    assert_rows(result, [("begins", None), ("tied", nan)])


def test_snapshot_compaction(query):
    intervals = [
        (1.0, 1, 5),
        (1.0, 2, 3),
        (1.0, 5, 6),
        (2.0, 6, 7),
        (1.0, 7, None),
        (3.0, 8, 8),
    ]
    result = query(
        "snapshot_compaction",
        forecast_snapshot=[version("A", 9, *interval) for interval in intervals],
    )
    assert_rows(
        result.drop("location_name", "forecast_date", "model_name"),
        [
            (1.0, timestamp_at(1), timestamp_at(6), 3),
            (2.0, timestamp_at(6), timestamp_at(7), 1),
            (1.0, timestamp_at(7), None, 1),
        ],
    )


def test_raw_upsert_preview(query):
    rows = [
        (1, 1, 9.0),
        (2, 1, None),
        (2, 1, None),
        (1, 3, 3.0),
        (1, 3, 4.0),
        (1, 4, 4.0),
    ]
    batches = [
        *(make_staged_row(run, "A", day_num, high) for run, day_num, high in rows),
        make_staged_row(1, None, 1, 0.0),
    ]
    assert_rows(
        query(
            "raw_upsert_preview",
            raw_daily=make_series("A", 1, [nan, 2.0, 3.0]),
            raw_batches=batches,
        ),
        [
            ("A", day(1), timestamp_at(2), 1, 2, "same"),
            ("A", day(3), timestamp_at(1), 1, 2, "revised"),
            ("A", day(4), timestamp_at(1), 0, 1, "new"),
        ],
    )


def test_raw_value_repair(query):
    observations = [
        make_observation("A", 1, 68.0, temp_min=10.0, temp_mean=15.0, precip_mm=-99.9),
        make_observation("A", 2, 68.0),
    ]
    result = query("raw_value_repair", raw_daily=observations).select(
        "temp_max", "precip_mm", "repairs"
    )
    assert_rows(
        result, [(20.0, None, ["missing_mark", "fahrenheit_high"]), (68.0, None, [])]
    )


def test_location_config_diff(query):
    proposed = [
        {"name": name, "lat": lat, "lon": 2}
        for name, lat in [("same", " 1e0"), ("moved", 3), ("added", 1)]
    ]
    location_lists = [
        (1, json.dumps(proposed)),
        (2, '[{"name": "removed", "lat": 1, "lon": 2}],"x":1'),
    ]
    assert_rows(
        query(
            "location_config_diff",
            locations=make_location_rows("same", "same", "moved", "removed"),
            location_lists=location_lists,
        ),
        [
            ("same", 2, 1, "same"),
            ("moved", 1, 1, "moved"),
            ("added", 0, 1, "added"),
            ("removed", 1, 0, "removed"),
        ],
    )


def test_location_name_conflicts(query):
    observations = [
        *make_series(" LE\t pre\u0301", 1, [1.0, 2.0]),
        *make_series("Le Pre", 1, [1.0]),
    ]
    result = query(
        "location_name_conflicts",
        raw_daily=observations,
        locations=make_location_rows("Le Pré", "B", "B", "C", None, None),
    )
    assert_rows(
        result, [("le pré", [" LE\t pre\u0301", "Le Pré"], 1, 2), ("b", ["B"], 2, 0)]
    )


def test_site_moves(query):
    moved_rows = [
        *make_site_observations("moved", 0.0, 0.0, {1: 1.0, 2: 1.0}),
        *make_site_observations("moved", 0.0, 1.0, {5: 1.0}),
    ]
    shared_name_rows = [
        *make_site_observations("shared", 0.0, 0.0, {1: 1.0, 2: 1.0, 4: 1.0}),
        *make_site_observations("shared", 40.0, 0.0, {2: 1.0, 3: 1.0}),
    ]
    jittered_rows = [
        *make_site_observations("nudged", 0.0, 0.0, {1: 1.0}),
        *make_site_observations("nudged", 0.0, 0.0001, {2: 1.0}),
    ]
    result = query(
        "site_moves", raw_daily=moved_rows + shared_name_rows + jittered_rows
    )
    assert_rows(result, [("moved", day(5), 0.0, 0.0, 0.0, 1.0, 6371 * math.pi / 180)])
