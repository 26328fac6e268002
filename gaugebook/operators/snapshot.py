"""Forecast version history, stored as a type 2 slowly changing dimension (SCD).

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive) and is open while
``valid_to`` is null. Duplicates are aggregated before any window function, so a window partition
holds one row per issue timestamp, however many rows share the key.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    extract,
    format_string,
    get,
    greatest,
    hour,
    lead,
    lit,
    md5,
    minute,
    posexplode,
    second,
    sort_array,
    struct,
    when,
)

from gaugebook.functions.dates import timestamp_ntz_literal
from gaugebook.functions.windows import preceding_frame
from gaugebook.operators.reach import split_by_batch_overlap
from gaugebook.operators.skew import build_lookup_table, reduce_series
from gaugebook.schemas import FORECAST_KEY, FORECAST_VALUES


def build_new_versions(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build an open version for each key whose latest forecast is newer than all its open versions.

    Changes are detected by timestamp only, so a forecast reissued with the same values also opens a version.
    """
    candidates = forecasts.select(
        *FORECAST_KEY, struct("created_at", *FORECAST_VALUES).alias("forecast")
    )
    combined = candidates.unionByName(
        _open_version_starts(history), allowMissingColumns=True
    )
    latest_per_key = reduce_series(
        combined, FORECAST_KEY, forecast=F.max, valid_from=F.max
    )
    return _as_versions(
        latest_per_key.filter(_is_newer(col("forecast"), col("valid_from"))), lit(None)
    )


def build_new_versions_by_day(
    history: DataFrame, forecasts: DataFrame, incoming: DataFrame, first_ts: datetime
) -> DataFrame:
    """Build the versions that merging ``incoming`` into ``forecasts`` and snapshotting day by day would create.

    ``incoming`` has one ``created_at`` per day, starting at ``first_ts``. The first day's snapshot also
    captures stored forecasts not overwritten that day; later snapshots can only capture incoming ones.
    """
    forecast_struct = struct("created_at", *FORECAST_VALUES)
    combined = (
        forecasts.select(*FORECAST_KEY, forecast_struct.alias("stored"))
        .unionByName(
            incoming.select(*FORECAST_KEY, forecast_struct.alias("issue")),
            allowMissingColumns=True,
        )
        .unionByName(_open_version_starts(history), allowMissingColumns=True)
    )
    not_in_first_batch = (
        count_if(col("issue.created_at") == timestamp_ntz_literal(first_ts)) == 0
    )
    grouped = combined.groupBy(*FORECAST_KEY).agg(
        when(not_in_first_batch, F.max("stored")).alias("stored"),
        sort_array(collect_list("issue")).alias("issues"),
        F.max("valid_from").alias("open_since"),
    )
    new_forecasts = concat(
        F.filter(array("stored"), lambda stored: _is_newer(stored, col("open_since"))),
        F.filter(
            "issues",
            lambda forecast: _is_newer(
                forecast, greatest("open_since", "stored.created_at")
            ),
        ),
    )
    exploded = grouped.withColumn("chain", new_forecasts).select(
        "*", posexplode("chain").alias("place", "forecast")
    )
    return _as_versions(exploded, get("chain", col("place") + 1)["created_at"])


def add_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Append new versions, closing each key's open versions at its earliest new ``valid_from``.

    Closed versions, and open versions that don't overlap the new batch, are not shuffled.
    """
    is_open = col("valid_to").isNull()
    end_timestamps = build_lookup_table(
        versions, FORECAST_KEY, F.min("valid_from").alias("valid_to")
    )
    overlapping, unaffected = split_by_batch_overlap(
        history.filter(is_open), versions, "forecast_date"
    )
    updated = overlapping.drop("valid_to").join(end_timestamps, FORECAST_KEY, "left")
    return (
        history.filter(~is_open)
        .unionByName(unaffected)
        .unionByName(updated)
        .unionByName(versions)
    )


def rebuild_validity_intervals(versions: DataFrame) -> DataFrame:
    """Deduplicate by key and ``valid_from``, ending each version where the next starts and leaving the last open.

    Ties on ``valid_from`` are resolved by keeping the version with the greatest values.
    """
    version_key = [*FORECAST_KEY, "valid_from"]
    value_cols = [
        *FORECAST_VALUES,
        *versions.drop(*version_key, *FORECAST_VALUES, "valid_to").columns,
    ]
    return (
        versions.groupBy(*version_key)
        .agg(F.max(struct(*value_cols)).alias("content"))
        .select(*version_key, "content.*")
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*FORECAST_KEY).orderBy("valid_from")
            ),
        )
        .select(*versions.columns)
    )


def find_unrecorded_changes(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Find keys that changed without a newer timestamp, which snapshots cannot detect.

    ``drift`` is ``deleted`` if the forecast is missing, ``restored`` if it is older than its latest open
    version, and ``edited`` if it has that version's timestamp but different values.
    """
    forecast_struct = struct("created_at", *FORECAST_VALUES)
    stored = forecasts.select(*FORECAST_KEY, forecast_struct.alias("stored"))
    recorded = history.filter(col("valid_to").isNull()).select(
        *FORECAST_KEY, forecast_struct.alias("recorded")
    )
    stored_at = col("stored.created_at")
    recorded_at = col("recorded.created_at")
    drift = (
        when(col("stored").isNull(), "deleted")
        .when(stored_at < recorded_at, "restored")
        .when((stored_at == recorded_at) & (col("stored") != col("recorded")), "edited")
    )
    return (
        stored.unionByName(recorded, allowMissingColumns=True)
        .groupBy(*FORECAST_KEY)
        .agg(F.max("stored").alias("stored"), F.max("recorded").alias("recorded"))
        .select(
            *FORECAST_KEY,
            drift.alias("drift"),
            recorded_at.alias("recorded_at"),
            col("recorded.predicted_temp_max").alias("recorded_prediction"),
            stored_at.alias("stored_at"),
            col("stored.predicted_temp_max").alias("stored_prediction"),
        )
        .dropna(subset="drift")
    )


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version was valid at the given timestamp."""
    return (col("valid_from") <= timestamp) & (
        col("valid_to").isNull() | (col("valid_to") > timestamp)
    )


def forecasts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the forecast table at a point in time, using the latest version where several overlap."""
    return (
        history.filter(is_valid_at(timestamp_ntz_literal(as_of)))
        .groupBy(*FORECAST_KEY)
        .agg(
            F.max(struct("valid_from", *FORECAST_VALUES, "created_at")).alias("version")
        )
        .select(*FORECAST_KEY, "version.*")
        .drop("valid_from")
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions of a key that have the same prediction and model."""
    group_cols = [*FORECAST_KEY, "predicted_temp_max", "model_name"]
    # Wrap valid_to in a struct so that open intervals sort after all closed ones.
    end = struct(col("valid_to").isNull().alias("is_open"), "valid_to")
    intervals = (
        history.filter(col("valid_to").isNull() | (col("valid_to") > col("valid_from")))
        .groupBy(*group_cols, "valid_from")
        .agg(F.max(end).alias("end"), count("*").alias("versions"))
    )
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    max_previous_end = F.max("end").over(preceding_frame(window))
    follows_gap = ~col("covered.is_open") & (
        col("covered.valid_to") < col("valid_from")
    )
    return (
        intervals.withColumn("covered", max_previous_end)
        .withColumn("stretch", count_if(follows_gap).over(window))
        .groupBy(*group_cols, "stretch")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("end")["valid_to"].alias("valid_to"),
            F.sum("versions").alias("version_count"),
        )
        .drop("stretch")
    )


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Find keys that don't have exactly one open version, or that have overlaps, gaps or empty intervals."""
    intervals = history.groupBy(*FORECAST_KEY, "valid_from", "valid_to").agg(
        count("*").alias("copies")
    )
    window = Window.partitionBy(*FORECAST_KEY).orderBy(
        "valid_from", asc_nulls_last("valid_to")
    )
    start, end, next_start, copies = (
        col(name) for name in ("valid_from", "valid_to", "next_start", "copies")
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    # Each duplicate of an interval counts as one more overlap, unless the interval is empty.
    overlaps = count_if(next_start.isNotNull() & (end.isNull() | (end > next_start)))
    duplicate_overlaps = sum_if(end.isNull() | (end > start), copies - 1)
    return (
        intervals.withColumn("next_start", lead(start).over(window))
        .groupBy(*FORECAST_KEY)
        .agg(
            F.sum(copies).alias("version_count"),
            sum_if(end.isNull(), copies).alias("open_versions"),
            sum_if(end <= start, copies).alias("empty_versions"),
            (overlaps + duplicate_overlaps).alias("overlap_count"),
            (count_if(end < next_start) + sum_if(end < start, copies - 1)).alias(
                "hole_count"
            ),
        )
        .filter(
            (col("open_versions") != 1)
            | (greatest("empty_versions", "overlap_count", "hole_count") > 0)
        )
    )


def _open_version_starts(history: DataFrame) -> DataFrame:
    return history.filter(col("valid_to").isNull()).select(*FORECAST_KEY, "valid_from")


def _is_newer(forecast: Column, cutoff_ts: Column) -> Column:
    return forecast["created_at"].isNotNull() & (
        cutoff_ts.isNull() | (forecast["created_at"] > cutoff_ts)
    )


def _as_versions(df: DataFrame, valid_to: Column) -> DataFrame:
    created_at = col("forecast.created_at")
    return df.select(
        _version_id(created_at).alias("scd_id"),
        *FORECAST_KEY,
        *[col("forecast")[name].alias(name) for name in FORECAST_VALUES],
        *[
            created_at.alias(name)
            for name in ("created_at", "updated_at", "valid_from")
        ],
        valid_to.cast("timestamp_ntz").alias("valid_to"),
    )


def _version_id(ts: Column) -> Column:
    date_str = col("forecast_date").cast("string")
    # Format the timestamp field by field so the ID doesn't depend on the session time zone.
    microseconds = (extract(lit("second"), ts) % 1 * 1_000_000).cast("int")
    time_str = format_string(
        "%02d:%02d:%02d.%06d", hour(ts), minute(ts), second(ts), microseconds
    )
    return md5(
        concat_ws(
            "|",
            "location_name",
            date_str,
            concat_ws(" ", ts.cast("date").cast("string"), time_str),
        )
    )
