"""Detect spelling variants of location names and resolve them to a canonical name."""

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)

from gaugebook.operators.skew import build_lookup_table


def count_spellings(
    locations: DataFrame,
    observations: DataFrame,
    other_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return each distinct name with its ``folded_name`` and counts of location ``entries`` and observation ``rows``."""
    tables = enumerate([locations, observations, *other_tables])
    all_names = reduce(
        DataFrame.union,
        (df.select("location_name", lit(i).alias("table")) for i, df in tables),
    )
    return (
        all_names.dropna()
        .groupBy("location_name")
        .agg(
            count_if(col("table") == 0).alias("entries"),
            count_if(col("table") == 1).alias("rows"),
        )
        .withColumn("folded_name", _normalize_name(col("location_name")))
    )


def with_canonical_names(spellings: DataFrame) -> DataFrame:
    """Add the top-ranked spelling (``kept_name``) and the ``spelling_count`` for each normalized name."""
    canonical_name = F.min(spelling_rank())["location_name"].alias("kept_name")
    lookup_df = build_lookup_table(
        spellings, ["folded_name"], canonical_name, count("*").alias("spelling_count")
    )
    return spellings.join(lookup_df, "folded_name")


def spelling_rank() -> Column:
    """Return an ascending sort key: configured spellings first, then most observations, then code point order."""
    return struct(
        (col("entries") == 0).alias("is_unconfigured"),
        (-col("rows")).alias("rarity"),
        "location_name",
    )


def resolve_spelling_conflicts(
    df: DataFrame, spellings: DataFrame, date_col: str
) -> DataFrame:
    """Return rows matching ``spellings`` with their ``kept_name``, flagging the top-ranked spelling per date."""
    # Use a numeric rank, since Spark would sort each whole input split to compute the minimum of a struct.
    rank = F.rank().over(Window.partitionBy("kept_name").orderBy(spelling_rank()))
    ranked = df.join(
        spellings.select("location_name", "kept_name", rank.alias("rank")),
        "location_name",
    )
    best_ranks = build_lookup_table(
        ranked, ["kept_name", date_col], F.min("rank").alias("best")
    )
    is_kept = col("rank") == col("best")
    return ranked.join(best_ranks, ["kept_name", date_col]).select(
        *df.columns, "kept_name", is_kept.alias("is_kept")
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name's Unicode form, case and whitespace. Uses a UDF because Spark has no built-in NFC."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(name)), r"[ \t\r\n]+", " "))
