"""Test that sketch estimates match exact results within their documented error bounds."""

import numpy as np
import pytest

from gaugebook.analytics.sketches import find_frequent_names, count_reporting_locations
from gaugebook.plans import reports
from gaugebook.plans.catalogue import load_sql


def assert_quantiles(values, count, estimates, rank_error):
    values = np.array(values)
    assert count == len(values)
    assert (
        values.min()
        <= min(estimates.values())
        <= max(estimates.values())
        <= values.max()
    )
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + rank_error) * count + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * count - 1


def test_temperature_quantiles(spark, awkward_dir, awkward_db):
    exact = awkward_db.sql(
        """
        SELECT (grain, date_trunc(grain, weather_date)::DATE), list(temp_max)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM raw_daily WHERE isfinite(temp_max)) GROUP BY 1"""
    )
    highs_by_period = dict(exact.fetchall())
    for row in reports.approx_temperature_quantiles(spark, awkward_dir).collect():
        estimates = {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}
        assert_quantiles(
            highs_by_period.pop((row.grain, row.period_start)),
            row.value_count,
            estimates,
            0.01,
        )
    assert not highs_by_period


def test_pct_change_quantiles(spark, awkward_dir, awkward_db):
    changes = awkward_db.sql(load_sql("mart_calendar_windows")).filter(
        "change_pct IS NOT NULL"
    )
    changes_by_location = dict(
        changes.aggregate("location_name, list(abs(change_pct))").fetchall()
    )
    for row in reports.approx_pct_change_quantiles(spark, awkward_dir).collect():
        estimates = {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}
        assert_quantiles(
            changes_by_location.pop(row.location_name),
            row.swing_count,
            estimates,
            0.005,
        )
    assert not changes_by_location


def test_reporting_location_counts(spark, awkward_dir, awkward_db):
    names_by_day_sql = "SELECT weather_date, list(location_name) FROM raw_daily WHERE isfinite(temp_max) GROUP BY 1"
    names_by_day = {
        day.toordinal(): names
        for day, names in awkward_db.sql(names_by_day_sql).fetchall()
    }
    rows = reports.approx_reporting_locations(spark, awkward_dir).collect()
    assert sorted(row.weather_date.toordinal() for row in rows) == sorted(names_by_day)
    for row in rows:
        day = row.weather_date.toordinal()
        window_names = set().union(
            *(
                names_by_day.get(window_day, [])
                for window_day in range(day - 29, day + 1)
            )
        )
        assert row.row_count == len(names_by_day[day])
        assert row.locations_1_day == pytest.approx(
            len(set(names_by_day[day])), rel=0.05, abs=2
        )
        assert row.locations_30_days == pytest.approx(
            len(window_names), rel=0.05, abs=2
        )


def test_reporting_location_counts_at_high_cardinality(spark):
    observations_df = spark.range(300_000).selectExpr(
        "string(id) AS location_name",
        "DATE'2026-01-01' + element_at(array(0, 29, 30), int(id % 3) + 1) AS weather_date",
        "1e0 AS temp_max",
    )
    rows = count_reporting_locations(observations_df).orderBy("weather_date").collect()
    assert [row.locations_1_day for row in rows] == pytest.approx(
        [100_000] * 3, rel=0.05
    )
    assert [row.locations_30_days for row in rows] == pytest.approx(
        [100_000, 200_000, 200_000], rel=0.05
    )


def test_finds_heavy_hitters_among_many_rare_names(spark):
    total = 400_000
    name_expr = """CASE WHEN id % 1000 < 333 THEN '' WHEN id % 1000 < 343 THEN 'one percent'
        WHEN id % 1000 < 347 THEN 'light' ELSE string(id) END AS location_name"""
    rows = find_frequent_names(spark.range(total).selectExpr(name_expr)).collect()
    estimates = {row.location_name: row.estimated_rows for row in rows}
    assert estimates == pytest.approx(
        {"": 0.333 * total, "one percent": 0.01 * total}, abs=0.005 * total
    )
    assert {row.total_rows for row in rows} == {total}


def test_empty_input_has_no_heavy_hitters(spark):
    assert (
        find_frequent_names(
            spark.range(5).filter("id > 9").selectExpr("string(id) AS location_name")
        ).collect()
        == []
    )
