"""Numeric expressions for missing values, percent changes and basic statistics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    get,
    greatest,
    lit,
    nanvl,
    shiftright,
    sqrt,
    when,
)

# Magnitudes up to this tolerance are treated as zero: they are never used as divisors or to break ties.
EPSILON = 1e-9


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return nanvl(col_name, lit(None).cast("double")).alias(col_name)


def is_finite(col_name: str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so two pushdown-friendly comparisons suffice."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from the signed previous value (-4 to -2 gives -50), or null if that value is zero."""
    return when(F.abs(previous) > EPSILON, (value - previous) / previous * 100.0)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column, default: float) -> Column:
    """Return the mean of an array of doubles, or ``default`` if it is empty."""
    return when(F.size(values) > 0, array_sum(values) / F.size(values)).otherwise(
        float(default)
    )


def array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = middle_elements(sorted_values)
    return (lower + upper) / 2


def middle_elements(values: Column) -> tuple[Column, Column]:
    """Return the two middle elements of an array, or the same element twice if its length is odd."""
    size = F.size(values)
    return get(values, shiftright(size - 1, 1)), get(values, shiftright(size, 1))


def array_tail(values: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, greatest(F.size(values) - count + 1, lit(1)), count)


def root_mean_square(values: Column) -> Column:
    """Aggregate a group's values into their root mean square."""
    return sqrt(avg(values * values))


def percentile_rank(count: Column, percentile: int) -> Column:
    """Return the 1-based rank of the nearest-rank percentile among ``count`` ascending values."""
    return ceil(count * percentile / 100).cast("int")
