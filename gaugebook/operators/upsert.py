"""Upserts and merges, implemented as joins.

Applying runs in order is last-write-wins per key, so any number of runs can be applied in a single
pass, and replaying them is idempotent. Stored rows that don't overlap the incoming batch bypass
the joins and are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, struct, when

from gaugebook.functions.numbers import nan_as_null
from gaugebook.operators.reach import prefilter_by_keys, split_by_batch_overlap
from gaugebook.operators.skew import (
    get_hot_key_threshold,
    build_lookup_table,
    reduce_series,
    split_hot_keys,
)
from gaugebook.schemas import FORECAST_KEY, FORECAST_VALUES, METRICS, OBSERVATION_KEY

# Deduplication keeps the observation that sorts highest by these columns.
_PRECEDENCE = ["ingested_at", *METRICS, "latitude", "longitude"]


def upsert_observations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace all stored rows for each incoming key with all rows from that key's latest run.

    Whole rows are replaced, so a null overwrites a value. ``run_ts`` becomes ``ingested_at``.
    """
    overlapping, unaffected = split_by_batch_overlap(stored, incoming, "weather_date")
    return unaffected.unionByName(
        replace_keys(
            overlapping,
            incoming.withColumn("ingested_at", col("run_ts")),
            OBSERVATION_KEY,
        )
    )


def replace_keys(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Delete and insert by key. ``incoming`` must have the stored columns plus ``run_ts``."""
    combined = stored.unionByName(
        incoming.select(*stored.columns, "run_ts"), allowMissingColumns=True
    )
    return keep_latest_daily_runs(combined, key).select(*stored.columns)


def keep_latest_daily_runs(
    df: DataFrame, key: list[str], dedup_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`keep_latest_runs` to a (name, date) key, deduplicating each key by ``dedup_cols`` if given.

    Non-hot names are shuffled once by name, so their rows are co-located and compress well. Only hot names
    use the join. If the runs contain few of their dates, the lookup is broadcast to avoid shuffling the rows.
    """
    name_col = key[0]
    non_hot_df, hot_df, num_partitions = split_hot_keys(df, name_col)
    latest_run = F.max("run_ts").over(Window.partitionBy(*key))
    flagged = non_hot_df.repartition(num_partitions, name_col).withColumn(
        "is_latest", col("run_ts").eqNullSafe(latest_run)
    )
    lookup_row_count = (
        hot_df.filter(col("run_ts").isNotNull()).select(*key).distinct().count()
    )
    join_hint = (
        "broadcast"
        if lookup_row_count <= get_hot_key_threshold(df.sparkSession)
        else "shuffle_hash"
    )
    latest_dfs = [
        flagged.filter("is_latest").drop("is_latest"),
        keep_latest_runs(hot_df, key, join_hint),
    ]
    non_hot_latest, hot_latest = (
        part.dropDuplicates([*key, *dedup_cols]) if dedup_cols else part
        for part in latest_dfs
    )
    return non_hot_latest.unionByName(hot_latest)


def keep_latest_runs(
    df: DataFrame, key: list[str], join_hint: str = "shuffle_hash"
) -> DataFrame:
    """Keep the rows with each key's latest ``run_ts``. Rows without one are kept only if no run has their key.

    Args:
        join_hint: ``shuffle_hash`` or ``broadcast``. Either way, a task holds one hash table entry
            per key and avoids sorting, however many rows share the keys.
    """
    joined = df.join(_get_latest_runs(df, key).hint(join_hint), key, "left")
    return joined.filter(col("run_ts").eqNullSafe(col("latest_run"))).drop("latest_run")


def preview_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report how many rows an upsert would delete and insert per incoming key, and whether any value changes."""
    overlapping, _ = split_by_batch_overlap(stored, incoming, "weather_date")
    combined = overlapping.unionByName(incoming, allowMissingColumns=True)
    joined = combined.join(
        _get_latest_runs(combined, OBSERVATION_KEY), OBSERVATION_KEY, "left"
    )
    is_deleted = col("run_ts").isNull()
    is_inserted = col("run_ts") == col("latest_run")
    change_counts = (
        joined.filter(col("latest_run").isNotNull() & (is_deleted | is_inserted))
        .groupBy(
            *OBSERVATION_KEY, "latest_run", *[nan_as_null(metric) for metric in METRICS]
        )
        .agg(
            count_if(is_deleted).alias("deleted"),
            count_if(is_inserted).alias("inserted"),
        )
    )
    is_unchanged = (col("deleted") > 0) & (col("inserted") > 0)
    change_type = (
        when(F.sum("deleted") == 0, "new")
        .when(every(is_unchanged), "same")
        .otherwise("revised")
    )
    return change_counts.groupBy(
        *OBSERVATION_KEY, col("latest_run").alias("run_ts")
    ).agg(
        F.sum("deleted").alias("rows_deleted"),
        F.sum("inserted").alias("rows_inserted"),
        change_type.alias("change_type"),
    )


def merge_forecasts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Update all stored rows that match an incoming key and insert new keys. No rows are deleted.

    Values come from the latest run, including nulls, and its ``run_ts`` becomes ``created_at``.
    """
    latest_values = F.max(
        struct(col("run_ts").alias("created_at"), *FORECAST_VALUES)
    ).alias("update")
    updates = build_lookup_table(incoming, FORECAST_KEY, latest_values)

    def merge_column(name: str) -> Column:
        return when(col("update").isNull(), col(name)).otherwise(col("update")[name])

    overlapping, unaffected = split_by_batch_overlap(stored, incoming, "forecast_date")
    updated = (
        overlapping.join(updates, FORECAST_KEY, "left")
        .withColumns(
            {name: merge_column(name) for name in [*FORECAST_VALUES, "created_at"]}
        )
        .select(*stored.columns)
    )
    inserted = updates.join(
        overlapping.select(*FORECAST_KEY).distinct(), FORECAST_KEY, "left_anti"
    )
    return unaffected.unionByName(updated).unionByName(
        inserted.select(*FORECAST_KEY, "update.*")
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row per key, with NaN replaced by null and a count of the duplicates removed."""
    candidates = _replace_nan_with_null(observations).withColumns(
        {"newest": struct(*_PRECEDENCE), "size": lit(1)}
    )
    return (
        reduce_series(candidates, OBSERVATION_KEY, newest=F.max, size=F.sum)
        .select(*OBSERVATION_KEY, "newest.*", (col("size") - 1).alias("rows_removed"))
        .select(*observations.columns, "rows_removed")
    )


def get_superseded_observations(
    observations: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return each distinct row dropped by deduplicating to ``latest_df``, with the number of ``copies`` removed."""
    retained = latest_df.filter(col("rows_removed") > 0).drop("rows_removed")
    candidates = prefilter_by_keys(observations, retained, OBSERVATION_KEY)
    duplicates = _replace_nan_with_null(candidates).join(
        build_lookup_table(retained, OBSERVATION_KEY), OBSERVATION_KEY, "left_semi"
    )
    return (
        duplicates.withColumn("copies", lit(1))
        .unionByName(retained.withColumn("copies", lit(-1)))
        .groupBy(*observations.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )


def _get_latest_runs(df: DataFrame, key: list[str]) -> DataFrame:
    return build_lookup_table(
        df.filter(col("run_ts").isNotNull()), key, F.max("run_ts").alias("latest_run")
    )


def _replace_nan_with_null(observations: DataFrame) -> DataFrame:
    return observations.withColumns(
        {name: nan_as_null(name) for name in ["latitude", "longitude", *METRICS]}
    )
