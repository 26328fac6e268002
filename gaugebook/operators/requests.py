"""Request builders for the weather service. This module makes no network calls."""

from datetime import date, timedelta
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    format_string,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    trim,
    url_encode,
    year,
)

from gaugebook.operators.locations import get_valid_entries
from gaugebook.schemas import SERVICE_FIELDS
from gaugebook.settings import LOOKBACK_DAYS


def build_daily_requests(
    locations: DataFrame, base_url: str, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build one request per valid entry for the four daily metrics over the lookback window ending on ``as_of``."""
    date_range = {
        "start_date": lit(as_of - timedelta(days=lookback_days)),
        "end_date": lit(as_of),
    }
    return _with_url(get_valid_entries(locations).withColumns(date_range), base_url)


def build_backfill_requests(
    gaps: DataFrame,
    locations: DataFrame,
    base_url: str,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build requests to backfill all missing days before the lookback window, at most one per entry and year.

    ``gaps`` is the output of ``find_missing_ranges``. Each request spans the year's first to last
    missing day, and ``missing_days`` counts the days in that range that are actually missing.
    """
    backfill_end = least("gap_end", lit(as_of - timedelta(days=lookback_days + 1)))
    range_start = greatest("gap_start", make_date("year_no", lit(1), lit(1)))
    range_end = least(backfill_end, make_date("year_no", lit(12), lit(31)))
    yearly_ranges = (
        gaps.filter("needs_backfill")
        .withColumn("year_no", explode(sequence(year("gap_start"), year(backfill_end))))
        .groupBy("location_name", "year_no")
        .agg(
            F.min(range_start).alias("start_date"),
            F.max(range_end).alias("end_date"),
            F.sum(datediff(range_end, range_start) + 1).alias("missing_days"),
        )
    )
    # Rebalance so the ranges are no longer partitioned by name, which lets Spark split the join for a skewed key.
    requests = get_valid_entries(locations).join(
        yearly_ranges.hint("rebalance"), "location_name"
    )
    return _with_url(requests, base_url, "missing_days")


def _with_url(requests: DataFrame, base_url: str, *extra_columns: str) -> DataFrame:
    """Add the request URL, using the original coordinate strings rather than the parsed values."""
    url = format_string(
        "%s/v1/forecast?latitude=%s&longitude=%s&start_date=%s&end_date=%s&%s",
        lit(base_url.rstrip("/")),
        url_encode(trim("lat")),
        url_encode(trim("lon")),
        col("start_date").cast("string"),
        col("end_date").cast("string"),
        lit(
            urlencode(
                {"daily": list(SERVICE_FIELDS.values()), "timezone": "UTC"}, doseq=True
            )
        ),
    )
    return requests.select(
        "location_id",
        "location_name",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
        *extra_columns,
        url.alias("url")
    )
