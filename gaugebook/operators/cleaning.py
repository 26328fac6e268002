"""Repair errors in a reading whose cause can be identified from the row alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    rint,
    struct,
    when,
)

from gaugebook.functions.numbers import nan_as_null
from gaugebook.schemas import METRICS

# Sentinel that data loggers write for a missing value.
MISSING_SENTINEL = -99.9

# A valid daily mean is within this many degrees of the midpoint of the high and low.
MIDPOINT_TOLERANCE = 1.5


def repair_values(observations: DataFrame) -> DataFrame:
    """Return all observations with known errors corrected, listing the applied corrections in ``repairs``.

    The missing-value sentinel becomes null. A swapped high and low, a high in Fahrenheit and a misplaced
    decimal point are corrected only if that makes an inconsistent high, low and mean agree. Less certain
    cases are left unchanged for the plausibility audit to report.
    """
    has_sentinel = greatest(*[col(metric) == MISSING_SENTINEL for metric in METRICS])
    without_sentinels = observations.withColumn("had_mark", has_sentinel).withColumns(
        {
            metric: nullif(nan_as_null(metric), lit(MISSING_SENTINEL))
            for metric in METRICS
        }
    )

    high, low = col("temp_max"), col("temp_min")
    candidates = [
        (None, high, low),
        ("swapped_extremes", low, high),
        ("fahrenheit_high", _round_to_tenths((high - 32) / 1.8), low),
        ("slipped_decimal", _round_to_tenths(high * 10), low),
        ("slipped_decimal", _round_to_tenths(high / 10), low),
    ]
    first_valid = coalesce(
        *[
            when(_is_consistent(*reading[1:]), _repair_candidate(*reading))
            for reading in candidates
        ]
    )
    with_repair = without_sentinels.withColumn(
        "chosen", coalesce(first_valid, _repair_candidate(None, high, low))
    )
    repairs = array_compact(
        array(when(col("had_mark"), "missing_mark"), col("chosen.repair"))
    )
    return with_repair.withColumns(
        {
            "temp_max": col("chosen.high"),
            "temp_min": col("chosen.low"),
            "repairs": repairs,
        }
    ).drop("had_mark", "chosen")


def _is_consistent(high: Column, low: Column) -> Column:
    return (high >= low) & (
        F.abs(col("temp_mean") - (high + low) / 2) <= MIDPOINT_TOLERANCE
    )


def _repair_candidate(repair: str | None, high: Column, low: Column) -> Column:
    return struct(
        lit(repair).cast("string").alias("repair"), high.alias("high"), low.alias("low")
    )


def _round_to_tenths(value: Column) -> Column:
    return rint(value * 10) / 10
