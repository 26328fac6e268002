"""Test the models against reference least-squares fits, holdout data and injected faults. Station networks are synthetic."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from gaugebook import schemas
from gaugebook.learning import faults, homogenize, next_day, zones
from gaugebook.learning.regression import fit_autoregressions
from gaugebook.plans import models
from gaugebook.plans.catalogue import load_sql
from gaugebook.plans.context import HOLDOUT_START
from gaugebook.sources.inputs import read_input
from tests.compare import assert_rows, collect_rows
from tests.rows import timestamp_at, make_df, make_series

FIRST_DAY = date(2022, 1, 1)


@pytest.fixture(scope="module")
def highs(awkward_db):
    """Return daily highs keyed by location name, then by date."""
    highs_by_location = {}
    for name, day, high in awkward_db.sql(load_sql("shared/daily_highs")).fetchall():
        highs_by_location.setdefault(name, {})[day] = high
    return highs_by_location


def build_lag_samples(daily_highs):
    """Yield (date, high, lags) for each date with all seven previous days present, most recent lag first."""
    for day, high in daily_highs.items():
        lags = [daily_highs.get(day - timedelta(days=lag)) for lag in range(1, 8)]
        if None not in lags:
            yield day, high, lags


def rms(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def reference_ridge_fit(features, targets, penalty):
    """Return the intercept, weights and RMSE of a ridge regression, solved as augmented least squares."""
    design = np.column_stack([np.ones(len(targets)), features])
    penalty_rows = np.sqrt(penalty) * np.eye(design.shape[1])[1:]
    solution = np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.concatenate([targets, np.zeros(len(penalty_rows))]),
    )[0]
    return [*solution.tolist(), rms(design @ solution - targets)]


def generate_correlated_readings(site_count, day_count, seed):
    """Generate highs, lows, means and precipitation by site and day, with temperatures correlated across sites."""
    rng = np.random.default_rng(seed)
    shape = (site_count, day_count)
    seasonality = np.sin(2 * np.pi * np.arange(day_count) / 365.25) * rng.uniform(
        7, 9, (site_count, 1)
    )
    shared_anomaly = rng.normal(0, 3, day_count)
    site_offset = rng.normal(0, 1, (site_count, 1))
    high = 15 + seasonality + shared_anomaly + site_offset + rng.normal(0, 1, shape)
    low = high - rng.uniform(6, 12, shape)
    rain = rng.exponential(6, shape) * (rng.random(shape) < 0.3)
    return np.round([high, low, (high + low) / 2 + rng.normal(0, 0.4, shape), rain], 1)


def make_observations_df(spark, readings):
    def make_row(site, day):
        metrics = readings[:, site, day].tolist()
        return (
            f"site {site}",
            48.1 + site / 100,
            11.5,
            FIRST_DAY + timedelta(days=day),
            *metrics,
            timestamp_at(0),
        )

    return make_df(
        spark,
        schemas.OBSERVATIONS,
        [make_row(site, day) for site, day in np.ndindex(readings.shape[1:])],
    )


def test_seasonal_curves_match_reference_least_squares(spark, awkward_dir, highs):
    expected = []
    for name, daily_highs in highs.items():
        if len(daily_highs) >= 730:
            years = np.array([(day - FIRST_DAY).days / 365.25 for day in daily_highs])
            features = np.column_stack(
                [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
            )
            expected.append(
                (
                    name,
                    len(daily_highs),
                    *reference_ridge_fit(features, list(daily_highs.values()), 0),
                )
            )
    assert_rows(
        models.learn_seasonal_curve(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_autoregressions_match_reference_ridge_fit(spark, awkward_dir, highs):
    expected = []
    for name, daily_highs in highs.items():
        if len(samples := list(build_lag_samples(daily_highs))) >= 100:
            _, targets, features = zip(*samples, strict=True)
            expected.append(
                (
                    name,
                    len(samples),
                    *reference_ridge_fit(features, targets, 1),
                    rms(np.mean(features, axis=1) - targets),
                )
            )
    assert_rows(
        models.learn_autoregression(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_constant_series_has_intercept_only_fit(spark):
    fitted_df = fit_autoregressions(
        make_df(spark, schemas.OBSERVATIONS, make_series("stuck", 1, [21.3] * 120))
    )
    assert_rows(fitted_df, [("stuck", 113, 21.3, *[0.0] * 9)])


def test_forecast_corrections_match_reference_ridge_fit(
    spark, awkward_dir, awkward_db, highs
):
    forecasts = awkward_db.sql("""
        SELECT DISTINCT location_name, forecast_date, train_end_date, predicted_temp_max
        FROM forecast_snapshot WHERE isfinite(predicted_temp_max)""")
    samples_by_lead = {}
    for name, day, origin, prediction in forecasts.fetchall():
        if {day, origin} <= highs.get(name, {}).keys():
            samples_by_lead.setdefault((day - origin).days, []).append(
                (prediction, highs[name][origin], highs[name][day])
            )
    expected = []
    for lead_days, samples in samples_by_lead.items():
        if len(samples) >= 30:
            samples = np.array(samples)
            *coefficients, corrected_rmse = reference_ridge_fit(
                samples[:, :2], samples[:, 2], 1
            )
            expected.append(
                (
                    lead_days,
                    len(samples),
                    *coefficients,
                    rms(samples[:, 0] - samples[:, 2]),
                    corrected_rmse,
                )
            )
    assert_rows(
        models.learn_forecast_correction(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_next_high_model_outperforms_both_baselines(spark, store, awkward_dir, highs):
    samples = [
        (name, *sample)
        for name, daily_highs in highs.items()
        for sample in build_lag_samples(daily_highs)
        if sample[0] >= HOLDOUT_START
    ]
    predictions_df = next_day.learn_next_high(
        store, read_input(spark, awkward_dir, "raw_daily"), HOLDOUT_START
    )
    assert_rows(
        predictions_df.drop("prediction"),
        [(name, day, high, sum(lags) / 7) for name, day, high, lags in samples],
    )
    mae_scores = {
        "model": np.mean(
            [abs(row.prediction - row.high) for row in predictions_df.collect()]
        ),
        "rolling_mean": np.mean(
            [abs(sum(lags) / 7 - high) for *_, high, lags in samples]
        ),
        "previous_day": np.mean([abs(lags[0] - high) for *_, high, lags in samples]),
    }
    assert min(mae_scores, key=mae_scores.get) == "model"
    assert_rows(
        store[next_day.HIGH_SCORES].read().select("predictor", "score"),
        mae_scores.items(),
    )


def test_rain_model_outperforms_base_rate(spark, store, awkward_dir, awkward_db):
    rain = {
        (name, day): mm
        for name, day, mm in awkward_db.sql(load_sql("shared/daily_rain")).fetchall()
    }
    samples = [
        (name, day, mm >= 1)
        for (name, day), mm in rain.items()
        if (name, day - timedelta(days=1)) in rain
    ]
    base_rate = np.mean([is_wet for _, day, is_wet in samples if day < HOLDOUT_START])
    predictions_df = next_day.learn_wet_day(
        store, read_input(spark, awkward_dir, "raw_daily"), HOLDOUT_START
    )
    assert_rows(
        predictions_df.drop("wet_probability"),
        [sample for sample in samples if sample[1] >= HOLDOUT_START],
    )
    labels, probabilities = np.array(
        collect_rows(predictions_df.select("is_wet", "wet_probability"))
    ).T
    brier_scores = {
        "model": np.mean((probabilities - labels) ** 2),
        "wet_share": np.mean((base_rate - labels) ** 2),
    }
    assert brier_scores["model"] <= 0.95 * brier_scores["wet_share"]
    assert_rows(
        store[next_day.RAIN_SCORES].read().select("predictor", "score"),
        brier_scores.items(),
    )


@pytest.mark.parametrize("learn", [next_day.learn_next_high, next_day.learn_wet_day])
def test_predictions_have_no_same_day_or_future_leakage(spark, store, learn):
    readings = generate_correlated_readings(3, 200, seed=1)
    perturbed = readings.copy()
    perturbed[:, :, 160:] += 5

    def fit_and_predict(values):
        predictions_df = learn(
            store, make_observations_df(spark, values), FIRST_DAY + timedelta(days=150)
        )
        through_cutoff_df = predictions_df.filter(
            col("weather_date") <= FIRST_DAY + timedelta(days=160)
        )
        return through_cutoff_df.select(
            "location_name", "weather_date", predictions_df.columns[-1]
        )

    assert_rows(
        fit_and_predict(perturbed),
        collect_rows(fit_and_predict(readings)),
        tolerance=1e-6,
    )


def test_falls_back_to_default_models_without_training_data(spark, store):
    rows = [row | {"precip_mm": 0.0} for row in make_series("A", 1, range(8))]
    observations_df = make_df(spark, schemas.OBSERVATIONS, rows)
    assert_rows(
        next_day.learn_next_high(store, observations_df, HOLDOUT_START).select(
            "prediction"
        ),
        [(3.0,)],
    )
    probabilities_df = next_day.learn_wet_day(
        store, observations_df, HOLDOUT_START
    ).filter("wet_probability BETWEEN 0.1 AND 0.3")
    assert probabilities_df.count() == 7
    for scores_spec in (next_day.HIGH_SCORES, next_day.RAIN_SCORES):
        assert_rows(
            store[scores_spec].read().select("training_cases").distinct(), [(0,)]
        )


def test_unconverged_zones_are_rejected(spark, store, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        zones,
        "_cluster",
        lambda df, *_: df.withColumn("cluster", F.hash("location_name") % 2),
    )
    with pytest.raises(RuntimeError, match="no good zones"):
        zones.fit_climate_zones(
            store,
            read_input(spark, awkward_dir, "raw_daily"),
            zone_count=3,
            max_variance_share=1.0,
        )
    assert store[zones.ZONE_CENTRES].version() == 0


def test_climate_zones_converge_with_low_within_cluster_variance(
    spark, store, awkward_dir, highs
):
    rows = zones.fit_climate_zones(
        store, read_input(spark, awkward_dir, "raw_daily")
    ).collect()
    full_year_locations = {
        name
        for name, daily_highs in highs.items()
        if len({day.month for day in daily_highs}) == 12
    }
    assert sorted(row.location_name for row in rows) == sorted(full_year_locations)
    for row in rows:
        daily_highs = highs[row.location_name]
        means = [
            np.mean([high for day, high in daily_highs.items() if day.month == month])
            for month in range(1, 13)
        ]
        assert row.monthly_highs == pytest.approx(means)

    profiles = np.array([row.monthly_highs for row in rows])
    labels = np.array([row.zone_no - 1 for row in rows])
    assert set(labels) == set(range(8))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.centre_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 5
    assert_rows(
        store[zones.ZONE_CENTRES].read().select("zone_no", "centre"),
        enumerate(centroids.tolist(), start=1),
    )


def test_empty_clusters_are_reseeded(spark):
    clustered_df = make_df(
        spark,
        "monthly_highs array<double>, cluster int",
        [([high] * 12, 4) for high in (0, 0, 1, 9)],
    )
    zoned_df = zones.assign_zone_numbers(clustered_df, 3).select(
        get("monthly_highs", 0), "zone_no"
    )
    assert_rows(zoned_df, [(0.0, 1), (0.0, 1), (9.0, 2), (1.0, 3)])


def test_detects_injected_faults_with_few_false_positives(spark, store):
    readings = generate_correlated_readings(8, 730, seed=2)
    high, low, _, rain = readings
    high[0, 100] = -99.9
    high[1, 200] = high[1, 200] * 1.8 + 32
    high[2, 90] /= 10
    high[3, 400], low[3, 400] = low[3, 400], high[3, 400]
    rain[4, 500] = -99.9
    readings[:3, 5, 600] += 12
    readings[:3, 6, 300:308] = readings[:3, 6, 300:301]
    injected = {
        (0, 100),
        (1, 200),
        (2, 90),
        (3, 400),
        (4, 500),
        (5, 600),
        *((6, day) for day in range(300, 308)),
    }

    scored_df = faults.score_readings(store, make_observations_df(spark, readings))
    flagged = {
        (
            int(row.location_name[-1]),
            (row.weather_date - FIRST_DAY).days,
        ): row.main_signal
        for row in scored_df.filter("is_suspect").collect()
    }
    assert scored_df.count() == 8 * 730
    assert injected <= flagged.keys()
    assert len(flagged) <= len(injected) + 3
    assert (flagged[5, 600], flagged[6, 300]) == ("neighbours", "stuck")


def test_every_row_of_dirty_data_gets_a_fault_score(spark, awkward_dir):
    observations_df = read_input(spark, awkward_dir, "raw_daily")
    scored_df = models.learn_faulty_readings(spark, awkward_dir)
    assert_rows(
        scored_df.select(*observations_df.columns), collect_rows(observations_df)
    )
    assert scored_df.filter(
        "fault_score IS NULL OR isnan(fault_score) OR (temp_max = -99.9 AND NOT is_suspect)"
    ).isEmpty()


def test_homogenize_removes_injected_shifts_and_preserves_regional_changes(
    spark, store
):
    ground_truth = generate_correlated_readings(9, 1461, seed=3)
    ground_truth[0, :, 900:] += 2
    readings = ground_truth.copy()
    readings[0, 0, :608] -= 2.5
    readings[0, 1, 365:943] += 3
    readings[0, 2, 50] = ground_truth[0, 2, 50] = -99.9

    result_df = homogenize.homogenize(
        store, make_observations_df(spark, readings)
    ).orderBy("location_name", "weather_date")
    measured, adjusted = np.array(
        collect_rows(result_df.select("high", "adjusted_high"))
    ).T.reshape(2, 9, 1461)
    assert (measured == readings[0]).all()
    assert (adjusted[2:] == ground_truth[0, 2:]).all()
    assert np.abs(adjusted[:2] - ground_truth[0, :2]).mean(axis=1).max() < 0.3
    first_breakpoint = (
        store[homogenize.BREAKPOINTS].read().filter("location_name = 'site 0'").first()
    )
    assert first_breakpoint.jump_date == FIRST_DAY + timedelta(days=608)


def test_homogenize_removes_most_error_from_series_with_eleven_breakpoints(
    spark, store
):
    ground_truth = generate_correlated_readings(6, 2922, seed=4)
    readings = ground_truth.copy()
    for i, shift in enumerate([2, -3, 2.5, 2, -2, -2.5, 3, -2, 2, -3, 2], start=1):
        readings[
            0, 0, : (date(2022 + 8 * i // 12, 8 * i % 12 + 1, 1) - FIRST_DAY).days
        ] -= shift

    short_series_df = make_df(
        spark, schemas.OBSERVATIONS, make_series("too short", 1, [1.0])
    )
    result_df = homogenize.homogenize(
        store, make_observations_df(spark, readings).unionByName(short_series_df)
    )
    adjusted_df = (
        result_df.filter("status = 'checked'")
        .orderBy("location_name", "weather_date")
        .select("adjusted_high")
    )
    mae_by_site = np.abs(
        np.reshape(collect_rows(adjusted_df), (6, 2922)) - ground_truth[0]
    ).mean(axis=1)
    assert mae_by_site[0] < np.abs(readings[0, 0] - ground_truth[0, 0]).mean() / 8
    assert not mae_by_site[1:].any()
    assert store[homogenize.BREAKPOINTS].read().count() == 11
    assert_rows(
        result_df.filter("status != 'checked'").select("adjustment", "status"),
        [(0.0, "short")],
    )


def test_homogenize_preserves_every_daily_high_in_dirty_data(
    spark, awkward_dir, awkward_db
):
    adjusted_df = models.series_homogenize(spark, awkward_dir).filter(
        "adjusted_high = high + adjustment"
    )
    expected = awkward_db.sql(load_sql("shared/daily_highs")).fetchall()
    assert_rows(adjusted_df.select("location_name", "weather_date", "high"), expected)
