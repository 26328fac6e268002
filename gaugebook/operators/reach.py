"""Prefilters that find the stored rows a batch can affect, without shuffling the stored table.

The batch is summarized in a fixed number of hash buckets by location name, each with the dates it covers.
That summary is safe to broadcast at any batch size. There are no false negatives, but nearby dates and
hash collisions can produce false positives, so downstream steps must still compare keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

NAME_BUCKETS = 1 << 20


def split_by_batch_overlap(
    stored: DataFrame, batch: DataFrame, date_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches and definite non-matches with the batch on location name and date."""
    may_overlap = col(date_column).between(col("reach_from"), col("reach_to"))
    may_overlap = (
        may_overlap
        & (col("reach_blocks").bitwiseAND(_date_block_bit(date_column)) != 0)
    ).eqNullSafe(True)
    with_bounds = with_batch_date_bounds(stored, batch, date_column)
    return with_bounds.filter(may_overlap).select(stored.columns), with_bounds.filter(
        ~may_overlap
    ).select(stored.columns)


def split_by_name(stored: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches and definite non-matches for the given location names."""
    buckets = broadcast(names.select(_name_bucket().alias("name_bucket")).distinct())
    join_condition = _name_bucket() == col("name_bucket")
    return stored.join(buckets, join_condition, "left_semi"), stored.join(
        buckets, join_condition, "left_anti"
    )


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return stored rows that may match a batch key. Each key sets one bit in a bitmask, which suits sparse dates."""
    bucket = pmod(xxhash64(*key_columns), lit(NAME_BUCKETS))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(*key_columns), lit(64))
    )
    summary = broadcast(
        batch.groupBy(bucket.alias("key_bucket")).agg(bit_or(bit).alias("key_bits"))
    )
    return stored.join(
        summary,
        (bucket == col("key_bucket")) & (col("key_bits").bitwiseAND(bit) != 0),
        "left_semi",
    )


def with_batch_date_bounds(
    stored: DataFrame, batch: DataFrame, date_column: str
) -> DataFrame:
    """Add the batch's date bounds for each row's name bucket, or nulls if the batch has no dates in that bucket.

    ``reach_from`` and ``reach_to`` are the min and max dates, and ``reach_blocks`` is a bitmask of 32-day blocks.
    """
    summary = batch.groupBy(_name_bucket().alias("name_bucket")).agg(
        F.min(date_column).alias("reach_from"),
        F.max(date_column).alias("reach_to"),
        bit_or(_date_block_bit(date_column)).alias("reach_blocks"),
    )
    return stored.join(
        broadcast(summary), _name_bucket() == col("name_bucket"), "left"
    ).drop("name_bucket")


def _name_bucket() -> Column:
    return pmod(xxhash64("location_name"), lit(NAME_BUCKETS))


def _date_block_bit(date_column: str) -> Column:
    return expr(f"shiftleft(1L, shiftright(unix_date({date_column}), 5) & 63)")
