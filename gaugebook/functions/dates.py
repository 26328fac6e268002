"""Date and time expressions, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    extract,
    inline,
    lit,
    make_dt_interval,
    struct,
    timestamp_diff,
    trunc,
    when,
)

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if invalid. A plain cast would also accept ``2026-3``."""
    return when(text.rlike(_ISO_DAY), text.try_cast("date"))


def explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one (``grain``, ``period_start``) row per grain. Weeks start on Monday."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(date_col, grain).alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute."""
    return timestamp - make_dt_interval(secs=extract(lit("second"), timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return timestamp_diff("MICROSECOND", start, end) / 1e6
