"""Skew handling for joins: avoid sending a hot key, which may cover a third of the table, to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, zeroifnull

MAX_HOT_KEYS = 4096

# A key with at most this many rows can't cause task skew, however small the table is.
MIN_HOT_KEY_THRESHOLD = 64


def hot_key_threshold(row_count: int) -> int:
    """Return the number of rows above which a key is hot, chosen so that fewer than ``MAX_HOT_KEYS`` keys exceed it."""
    return max(row_count // MAX_HOT_KEYS, MIN_HOT_KEY_THRESHOLD)


def skew_aware_join(
    df: DataFrame, groups: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Inner-join ``df`` to a materialized table with one row per ``join_key`` and its row count in ``count_col``.

    The few hot keys use a broadcast join, so only the rows of the remaining keys are shuffled.
    """
    row_count, max_group_size = groups.agg(
        zeroifnull(F.sum(count_col)), zeroifnull(F.max(count_col))
    ).first()
    if max_group_size <= hot_key_threshold(row_count):
        return df.join(groups, join_key)
    hot_groups = groups.filter(col(count_col) > hot_key_threshold(row_count))
    non_skewed_rows = df.join(
        broadcast(hot_groups.select(join_key)), join_key, "left_anti"
    )
    return df.join(broadcast(hot_groups), join_key).unionByName(
        non_skewed_rows.join(groups, join_key)
    )
