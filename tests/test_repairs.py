"""Tests for backfilling historical gaps and merging spelling variants of location names."""

import math

from gaugebook import RunClock, schemas
from gaugebook.jobs.backfill import backfill
from gaugebook.jobs.spellings import merge_spellings
from gaugebook.sources import tables
from gaugebook.sources.service import RequestPolicy, archived_service
from tests.compare import assert_rows
from tests.rows import (
    timestamp_at,
    day,
    make_forecast,
    make_df,
    locations,
    make_observation,
    make_series,
)


def test_backfill_inserts_only_missing_days_and_reports_remaining_gaps(spark, store):
    existing_days = {
        "served": [1, 3, 5, 6, 7],
        "down": [1, *range(3, 9)],
        "gone": [1, 3],
    }
    existing_rows = [
        make_observation(name, offset, 0.0)
        for name, offsets in existing_days.items()
        for offset in offsets
    ]
    store[tables.OBSERVATIONS].replace(
        make_df(spark, schemas.OBSERVATIONS, existing_rows)
    )
    archive_rows = [
        (0, 2, 2.0),
        (0, 2, math.inf),
        (0, 3, 3.0),
        (0, 8, 8.0),
        (1, 2, 2.0),
    ]
    archive_df = make_df(
        spark,
        schemas.SERVICE_ARCHIVE,
        [
            (location_id, day(n), high, *[None] * 3)
            for location_id, n, high in archive_rows
        ],
    )
    service = archived_service(
        archive_df, make_df(spark, schemas.ARCHIVE_OUTAGES, [(0, 2, None), (1, 3, 503)])
    )
    locations_df = locations(spark, "served", "down")
    clock = RunClock.for_day(day(8))
    policy = RequestPolicy(pause_seconds=0)

    def run_backfill():
        report_df = backfill(
            store,
            locations_df,
            service,
            "https://weather.example",
            clock,
            lookback_days=2,
            policy=policy,
        )
        return report_df.select(
            "location_name", "weather_date", "outcome", "temp_max", "ingested_at"
        )

    gaps = [
        ("served", 4, "not_served"),
        ("served", 8, "in_lookback"),
        ("down", 2, "failed"),
        ("gone", 2, "no_entry"),
    ]
    missing = [
        (name, day(offset), outcome, None, None) for name, offset, outcome in gaps
    ]
    assert_rows(
        run_backfill(),
        [
            *missing,
            *(
                ("served", day(2), "loaded", high, timestamp_at(8, hour=12))
                for high in (2.0, None)
            ),
        ],
    )
    assert_rows(run_backfill(), missing)
    assert_rows(
        store[tables.REMAINING_GAPS].read(),
        [(name, day(n), day(n), 1, outcome) for name, n, outcome in gaps],
    )
    assert_rows(
        store[tables.OBSERVATIONS].read().select("temp_max"),
        [(0.0,)] * len(existing_rows) + [(2.0,), (None,)],
    )


def test_merge_spellings_keeps_preferred_variant_per_date_under_canonical_name(
    spark, store
):
    nfd_name = "Su\u0308d"
    existing_rows = [
        *make_series("Süd", 1, [None]) * 2,
        *make_series(" SÜD", 1, [10.0, 20.0, 30.0]),
        *make_series(nfd_name, 3, [3.0, 4.0]),
        *make_series("süd", 4, [40.0, 50.0]),
        *make_series("Sud", 1, [7.0]),
    ]
    store[tables.OBSERVATIONS].replace(
        make_df(spark, schemas.OBSERVATIONS, existing_rows)
    )
    forecast_rows = [make_forecast("süd", 9, 1.0, 1), make_forecast("süd\t", 9, 2.0, 2)]
    store[tables.FORECASTS].replace(make_df(spark, schemas.FORECASTS, forecast_rows))
    retained_rows = [
        *[(1, None, "Süd")] * 2,
        (2, 20.0, " SÜD"),
        (3, 30.0, " SÜD"),
        (4, 4.0, nfd_name),
        (5, 50.0, "süd"),
    ]
    expected = [
        ("Süd", day(offset), high, former_name)
        for offset, high, former_name in [*retained_rows, (9, 1.0, "süd")]
    ]
    expected.append(("Sud", day(1), 7.0, "Sud"))

    def run_merge(locations_df):
        return merge_spellings(store, locations_df).select(
            "location_name", "weather_date", "temp_max", "former_name"
        )

    assert_rows(run_merge(locations(spark, "Süd", "SüD", None)), expected)
    locations_df = store[tables.MERGED_LOCATIONS].read()
    assert_rows(locations_df.select("location_name"), [("Süd",), ("Süd",), (None,)])
    assert_rows(run_merge(locations_df), [(*row[:3], row[0]) for row in expected])
    assert_rows(
        store[tables.SUPERSEDED_OBSERVATIONS].read().select("temp_max"),
        [(10.0,), (3.0,), (40.0,)],
    )
    assert_rows(
        store[tables.SUPERSEDED_FORECASTS].read().select("location_name", "kept_name"),
        [("süd\t", "Süd")],
    )
