"""Next-day models shared by all locations, trained on earlier dates and evaluated on a later holdout.

Each model is saved as a one-row table of coefficients, which is read back for prediction. If there is
no training data, a default model is saved instead and its scores report 0 ``training_cases``.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    exp,
    floor,
    lit,
    log,
    sin,
    sort_array,
    when,
    zeroifnull,
)

from gaugebook.functions.geo import MAX_LATITUDE, has_coordinates
from gaugebook.functions.numbers import clamp, is_finite
from gaugebook.functions.windows import preceding_frame
from gaugebook.learning.regression import (
    DAYS_PER_YEAR,
    HIGH_LAG_COLUMNS,
    with_lagged_highs,
)
from gaugebook.operators.series import (
    WET_DAY_MM,
    daily_window,
    daily_rain,
    lag_calendar_days,
)
from gaugebook.schemas import OBSERVATION_KEY
from gaugebook.sources.scratch import cached
from gaugebook.sources.store import Store, TableSpec

# Larger departures from the weekly median are treated as faults and clamped to this value.
MAX_DEPARTURE = 10.0

# Just enough to keep the fit well defined when a feature is constant.
REGULARISATION = 1e-4

# Prior pseudo-counts that smooth the wet-day frequency of a new location.
PRIOR_WET_DAYS = 3
PRIOR_DAYS = 10

_MODEL_SCHEMA = "intercept double, weights array<double>, training_cases bigint"
_SCORES_SCHEMA = (
    "training_cases bigint, case_count bigint, predictor string, score double"
)

HIGH_MODEL = TableSpec("next_day_high_model", _MODEL_SCHEMA)
RAIN_MODEL = TableSpec("next_day_rain_model", _MODEL_SCHEMA)
HIGH_PREDICTIONS = TableSpec(
    "next_day_highs",
    "location_name string, weather_date date, high double, baseline double, prediction double",
)
HIGH_SCORES = TableSpec("next_day_high_scores", _SCORES_SCHEMA)
RAIN_PREDICTIONS = TableSpec(
    "next_day_rain",
    "location_name string, weather_date date, is_wet boolean, wet_probability double",
)
RAIN_SCORES = TableSpec("next_day_rain_scores", _SCORES_SCHEMA)


def learn_next_high(
    store: Store, observations: DataFrame, holdout_start: date
) -> DataFrame:
    """Train and save a linear model of the next day's high, and return its predictions from ``holdout_start`` on.

    It uses departures from the previous week's median, so one model fits all climates and is robust to
    faulty readings. ``next_day_high_scores`` compares its mean absolute error with two baselines:
    the rolling mean and the previous day's high. The default model is the rolling mean.
    """
    is_holdout = col("weather_date") >= holdout_start
    with cached(_build_high_examples(observations)) as examples:
        features = _high_features()
        training = examples.filter(~is_holdout).withColumns(
            {"label": _clamped_departure("high"), "count": lit(1)}
        )
        regression = LinearRegression(solver="normal", regParam=REGULARISATION)
        equal_weights = [1 / len(HIGH_LAG_COLUMNS)] * len(HIGH_LAG_COLUMNS)
        departure, training_count = _fit_and_save(
            store, HIGH_MODEL, regression, training, features, equal_weights
        )
        holdout = examples.filter(is_holdout).withColumn(
            "prediction", col("level") + departure
        )

        predictors = {
            "model": "prediction",
            "rolling_mean": "baseline",
            "previous_day": HIGH_LAG_COLUMNS[0],
        }
        errors = {
            name: F.abs(col(column) - col("high"))
            for name, column in predictors.items()
        }
        store[HIGH_SCORES].replace(_mean_scores(holdout, errors, training_count))
        return store[HIGH_PREDICTIONS].replace(holdout)


def learn_wet_day(
    store: Store, observations: DataFrame, holdout_start: date
) -> DataFrame:
    """Train and save a logistic wet-day model, and return its probabilities from ``holdout_start`` on.

    The features have low cardinality, so the training examples are pre-aggregated and the solver
    iterates over weighted rows instead of the full table. ``next_day_rain_scores`` compares the model's
    Brier score with that of always predicting the training set's wet-day frequency. The default model
    predicts each location's wet-day frequency to date.
    """
    feature_cols = ["wet_yesterday", "wet_day_before", "wet_share"]
    wet_rate = col("wet_share")
    features = [
        log(wet_rate / (1 - wet_rate)),
        *(col(name).cast("double") for name in feature_cols[:2]),
    ]
    label = col("is_wet").cast("double")
    is_holdout = col("weather_date") >= holdout_start

    with cached(_build_rain_examples(observations)) as examples:
        with cached(
            examples.filter(~is_holdout)
            .groupBy(*feature_cols, label.alias("label"))
            .count()
        ) as training:
            regression = LogisticRegression(
                family="binomial", weightCol="count", regParam=REGULARISATION, tol=1e-4
            )
            log_odds, training_count = _fit_and_save(
                store, RAIN_MODEL, regression, training, features, [1.0]
            )
            wet_count = training.agg(F.sum(col("label") * col("count"))).first()[0]
        holdout = examples.filter(is_holdout).withColumn(
            "wet_probability", 1 / (1 + exp(-log_odds))
        )
        predictions = store[RAIN_PREDICTIONS].replace(holdout)

    base_rate = (
        wet_count / training_count if training_count else PRIOR_WET_DAYS / PRIOR_DAYS
    )
    errors = {
        "model": (col("wet_probability") - label) ** 2,
        "wet_share": (base_rate - label) ** 2,
    }
    store[RAIN_SCORES].replace(_mean_scores(predictions, errors, training_count))
    return predictions


def _build_high_examples(observations: DataFrame) -> DataFrame:
    latitude = coalesce(F.max(when(has_coordinates(), col("latitude"))), lit(0.0))
    highs = (
        observations.filter(is_finite("temp_max"))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("temp_max").alias("high"), latitude.alias("latitude"))
        .withColumn("month_mean", avg("high").over(daily_window().rowsBetween(-28, -1)))
    )
    return with_lagged_highs(highs).withColumn(
        "level", sort_array(array(*HIGH_LAG_COLUMNS))[len(HIGH_LAG_COLUMNS) // 2]
    )


def _high_features() -> list[Column]:
    """Return recent departures and seasonal terms, which scale with latitude and change sign at the equator."""
    angle = 2 * math.pi * dayofyear("weather_date") / DAYS_PER_YEAR
    lat_scale = col("latitude") / MAX_LATITUDE
    return [
        *map(_clamped_departure, [*HIGH_LAG_COLUMNS, "month_mean"]),
        lat_scale * sin(angle),
        lat_scale * cos(angle),
    ]


def _clamped_departure(name: str) -> Column:
    return clamp(col(name) - col("level"), MAX_DEPARTURE)


def _build_rain_examples(observations: DataFrame) -> DataFrame:
    """Build examples for days whose previous day has a rain value, with the wet-day frequency to date in 1% bins."""
    past_window = preceding_frame(daily_window())
    wet_rate = (count_if("is_wet").over(past_window) + PRIOR_WET_DAYS) / (
        count("*").over(past_window) + PRIOR_DAYS
    )
    return (
        daily_rain(observations)
        .withColumn("is_wet", col("rain") >= WET_DAY_MM)
        .select(
            *OBSERVATION_KEY,
            "is_wet",
            lag_calendar_days("is_wet", 1, daily_window()).alias("wet_yesterday"),
            coalesce(lag_calendar_days("is_wet", 2, daily_window()), lit(False)).alias(
                "wet_day_before"
            ),
            ((floor(wet_rate * 100) + 0.5) / 100).alias("wet_share"),
        )
        .dropna(subset="wet_yesterday")
    )


def _fit_and_save(
    store: Store,
    spec: TableSpec,
    estimator: Estimator,
    training: DataFrame,
    features: Sequence[Column],
    default_weights: Sequence[float],
) -> tuple[Column, int]:
    """Fit and save a model, and return the saved model's linear predictor and training example count.

    Without training data, ``default_weights`` apply to the leading features and the rest get zero weight.
    """
    training_count = training.agg(zeroifnull(F.sum("count"))).first()[0]
    intercept = 0.0
    weights = [*default_weights, *[0.0] * (len(features) - len(default_weights))]
    if training_count:
        model = estimator.fit(
            training.withColumn("features", array_to_vector(array(*features)))
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    values = {
        "intercept": intercept,
        "weights": weights,
        "training_cases": training_count,
    }
    row = store.spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in values.items()}
    )
    saved = store[spec].replace(row).first()
    terms = (
        weight * feature
        for weight, feature in zip(saved.weights, features, strict=True)
    )
    return saved.intercept + sum(terms), saved.training_cases


def _mean_scores(
    holdout: DataFrame, errors: dict[str, Column], training_count: int
) -> DataFrame:
    return (
        holdout.agg(
            count("*").alias("case_count"),
            *[avg(error).alias(name) for name, error in errors.items()],
        )
        .unpivot("case_count", list(errors), "predictor", "score")
        .withColumn("training_cases", lit(training_count))
    )
