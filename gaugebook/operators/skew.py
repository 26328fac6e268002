"""Skew-aware per-key operations that stay distributed when a hot key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gaugebook.sources.scratch import materialize

# Config key and default for the row count above which a key is treated as hot. A single site's daily
# series is far shorter; only a location name shared by many sites gets this large.
HOT_KEY_THRESHOLD_CONF = "spark.gaugebook.heavyKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 200_000

# Blocks are hash partitioned, so each task needs several small ones to balance the load.
BLOCKS_PER_TASK = 4

# Target partition size for non-hot keys, as a multiple of the hot key threshold.
KEYS_PER_TASK = 3


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which this session treats a key as hot."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds rows per task. By default, Spark sizes by compressed bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-rows // (KEYS_PER_TASK * get_hot_key_threshold(spark))),
    )


def split_hot_keys(
    rows: DataFrame, key: str, weight: Column | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows of non-hot keys, the rows of hot keys, and a partition count for the non-hot rows.

    Args:
        weight: For wide rows, the size of each row as a multiple of a normal row.
    """
    key_hash = xxhash64(key)
    is_hot = col("count") > get_hot_key_threshold(rows.sparkSession)
    row_count = F.count("*") if weight is None else F.sum(weight)
    key_counts = rows.groupBy(key_hash.alias("heavy_key")).agg(row_count.alias("count"))
    # Hot keys are large, so there are few of them. Collect them once to avoid a full count on every later action.
    hot_hashes_agg = collect_list(when(is_hot, col("heavy_key")))
    hot_hashes, non_hot_row_count = key_counts.agg(
        hot_hashes_agg, F.sum(when(~is_hot, col("count")))
    ).first()
    num_partitions = estimate_num_partitions(rows.sparkSession, non_hot_row_count or 0)
    if not hot_hashes:
        return rows, rows.limit(0), num_partitions
    has_hot_key = key_hash.isin(hot_hashes)
    return rows.filter(~has_hot_key), rows.filter(has_hot_key), num_partitions


def reduce_series(
    rows: DataFrame, key: Sequence[str], **reducers: Callable[[str], Column]
) -> DataFrame:
    """Aggregate to one row per (name, date) ``key``, partitioned by name with bounded partition sizes.

    Non-hot names rarely repeat a date, so map-side aggregation would hold a whole input split in
    memory for little gain. Hot names are aggregated both before and after the shuffle.

    Args:
        reducers: An aggregate function per column. Each must be safe to reapply to its own results, like ``max``.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        aggregates = [reducer(name).alias(name) for name, reducer in reducers.items()]
        return df.groupBy(*key).agg(*aggregates) if aggregates else df.distinct()

    non_hot_df, hot_df, num_partitions = split_hot_keys(
        rows.select(*key, *reducers), key[0]
    )
    return aggregate_by_key(
        non_hot_df.unionByName(aggregate_by_key(hot_df)).repartition(
            num_partitions, key[0]
        )
    )


def deduplicate_wide_rows(rows: DataFrame, key: str, weight: Column) -> DataFrame:
    """Deduplicate wide rows by ``key``, counting each as ``weight`` normal rows when sizing partitions.

    By default, Spark sorts each whole input split before the shuffle. Repartitioning moves the sort after
    the shuffle, into partitions of bounded size; only hot keys are deduplicated beforehand. Small inputs
    skip this step so that Spark keeps them in few partitions.
    """
    if (rows.agg(F.sum(weight)).first()[0] or 0) > get_hot_key_threshold(
        rows.sparkSession
    ):
        non_hot_df, hot_df, num_partitions = split_hot_keys(rows, key, weight)
        rows = non_hot_df.unionByName(hot_df.dropDuplicates([key])).repartition(
            num_partitions, key
        )
    return rows.dropDuplicates([key])


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the lookup side of a potentially skewed join.

    AQE splits a skewed join partition only if both sides come directly from a shuffle, and a
    plain aggregate on the join keys sits between its shuffle and the join. Grouping by a struct of
    the keys forces the join to add its own shuffle of the lookup side.
    """
    keyed = rows.withColumn("lookup_key", struct(*keys))
    lookup_df = (
        keyed.groupBy("lookup_key").agg(*aggregates)
        if aggregates
        else keyed.select("lookup_key").distinct()
    )
    return lookup_df.select("lookup_key.*", *lookup_df.columns[1:])


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], max_key_rows: int
) -> DataFrame:
    """Left join ``rows``, with at most ``max_key_rows`` rows per key, to a lookup table with unique keys.

    If ``max_key_rows`` exceeds the hot key threshold, keys are salted by row hash. Lookup rows are
    replicated only for the salts their key actually has, so the replicas never outnumber the input rows.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    if max_key_rows <= threshold:
        return rows.join(lookup_df, list(keys), "left")
    salted = rows.withColumn(
        "lot",
        pmod(
            xxhash64(*rows.columns),
            lit(-(-max_key_rows // threshold) * BLOCKS_PER_TASK),
        ),
    )
    salted_lookup = salted.select(*keys, "lot").distinct().join(lookup_df, list(keys))
    return salted.join(salted_lookup, [*keys, "lot"], "left").drop("lot")


def with_trailing_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    depth: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``depth`` rows within each ordered series.

    Equivalent to a window partitioned by ``keys``, but each hot series is split into consecutive
    blocks that are computed in parallel, each prefixed with a copy of the preceding ``depth`` rows.
    Series and blocks are sorted in partitions of bounded size.

    Args:
        sizing_df: A cheaper DataFrame to count instead, containing a subset of the key columns. A series
            is split if its values for those columns form a hot key in this DataFrame.
    """
    keys_df = rows.select(*keys) if sizing_df is None else sizing_df
    key_hash = xxhash64(*keys_df.columns)
    conf = rows.sparkSession.conf
    threshold = get_hot_key_threshold(rows.sparkSession)
    key_counts = keys_df.groupBy(key_hash.alias("heavy_key")).count()
    is_hot = col("count") > threshold
    total_row_count, hot_row_count = key_counts.agg(
        F.sum("count"), F.sum(when(is_hot, col("count")))
    ).first()
    num_sort_partitions = estimate_num_partitions(
        rows.sparkSession, total_row_count or 0
    )
    if not hot_row_count:
        return rows.repartition(num_sort_partitions, *keys).withColumns(
            columns(Window.partitionBy(*keys).orderBy(*order))
        )

    hot_keys = broadcast(
        materialize(key_counts.filter(is_hot).select("heavy_key"), "heavy-keys")
    )
    has_hot_key = key_hash == col("heavy_key")
    num_hot_partitions = min(
        hot_row_count // threshold, int(conf.get("spark.sql.shuffle.partitions"))
    )
    blocks = _cut_into_blocks(
        rows.join(hot_keys, has_hot_key, "left_semi"),
        [*keys, *order],
        num_hot_partitions * BLOCKS_PER_TASK,
    )
    original_rows = (
        rows.join(hot_keys, has_hot_key, "left_anti")
        .withColumn("block", lit(0))
        .unionByName(blocks)
    )
    return (
        original_rows.withColumn("is_own", lit(True))
        .unionByName(
            _get_lookback_rows(blocks, keys, order, depth).withColumn(
                "is_own", lit(False)
            )
        )
        .repartition(max(num_hot_partitions, num_sort_partitions), *keys, "block")
        .withColumns(
            columns(Window.partitionBy(*keys, "block").orderBy("is_own", *order))
        )
        .filter("is_own")
        .drop("block", "is_own")
    )


def _cut_into_blocks(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Range partition rows into numbered blocks of similar size, breaking ties by input partition ID."""
    partitioned = rows.withColumn("block", spark_partition_id()).repartitionByRange(
        count, *order, "block"
    )
    # Range boundaries are nondeterministic across evaluations, so the blocks must be materialized.
    return materialize(partitioned.withColumn("block", spark_partition_id()), "blocks")


def _get_lookback_rows(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[str], depth: int
) -> DataFrame:
    """Return the ``depth`` rows immediately preceding each block in its series."""
    block_tails = top_n_per_key(
        blocks, [*keys, "block"], [desc(name) for name in order], depth
    )
    tail_window = Window.partitionBy(*keys).orderBy("block", desc("rank_no"))
    last_rows = collect_list(struct(*blocks.drop("block").columns))
    return (
        block_tails.select(
            "rank_no",
            lead("block").over(tail_window).alias("block"),
            last_rows.over(tail_window.rowsBetween(1 - depth, 0)).alias("last_rows"),
        )
        .filter((col("rank_no") == 1) & col("block").isNotNull())
        .select(inline("last_rows"), "block")
    )
