"""Merge series that are split across spelling variants of the same location name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gaugebook.jobs.forecast import refresh_final
from gaugebook.jobs.quarantine import append_to_quarantine
from gaugebook.operators.reach import split_by_name
from gaugebook.operators.spellings import (
    count_spellings,
    resolve_spelling_conflicts,
    with_canonical_names,
)
from gaugebook.sources import tables
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Store, TableSpec


def merge_spellings(store: Store, locations: DataFrame) -> DataFrame:
    """Canonicalize location names and return the rebuilt final table with ``former_name``.

    Names are variants if they differ only in case, Unicode form or extra whitespace. When several
    variants have rows on the same date, the top-ranked variant's rows are kept and the rest are quarantined.
    The mapping is written to ``spelling_map`` and the renamed locations to ``merged_locations``.
    Rows whose name has a single spelling are copied without a shuffle.
    """
    spelling_counts = count_spellings(
        locations, store[tables.OBSERVATIONS].read(), [store[tables.FORECASTS].read()]
    )
    spelling_map = store[tables.SPELLING_MAP].replace(
        with_canonical_names(materialize(spelling_counts, "spellings"))
    )
    variants = spelling_map.filter(col("spelling_count") > 1)
    joined = locations.join(variants, "location_name", "left")
    canonical_name = coalesce("kept_name", "location_name")
    store[tables.MERGED_LOCATIONS].replace(
        joined.withColumn("location_name", canonical_name)
    )

    # Ranks are derived from the observations. Rewrite those last so a rerun after a crash gets the same ranks.
    predicted = _merge_table(
        store, tables.FORECASTS, tables.SUPERSEDED_FORECASTS, variants, "forecast_date"
    )
    observed = _merge_table(
        store,
        tables.OBSERVATIONS,
        tables.SUPERSEDED_OBSERVATIONS,
        variants,
        "weather_date",
    )
    renames = observed.withColumn("is_forecast", lit(False)).union(
        predicted.withColumn("is_forecast", lit(True))
    )

    candidates, unaffected = split_by_name(refresh_final(store), variants)
    with_former_names = candidates.join(
        renames, ["location_name", "weather_date", "is_forecast"], "left"
    )
    final = unaffected.unionByName(with_former_names, allowMissingColumns=True)
    return final.withColumn("former_name", coalesce("former_name", "location_name"))


def _merge_table(
    store: Store,
    spec: TableSpec,
    quarantine: TableSpec,
    variants: DataFrame,
    date_col: str,
) -> DataFrame:
    """Rewrite a table with canonical names and return ``former_name`` for each renamed location and date."""
    candidates, unaffected = split_by_name(store[spec].read(), variants)
    resolved = materialize(
        resolve_spelling_conflicts(candidates, variants, date_col), "rival-rows"
    )
    append_to_quarantine(store, quarantine, resolved.filter(~col("is_kept")))
    kept = resolved.filter("is_kept").withColumnsRenamed(
        {"location_name": "former_name", "kept_name": "location_name"}
    )
    unmatched = candidates.join(variants, "location_name", "left_anti")
    store[spec].replace(
        unaffected.unionByName(unmatched).unionByName(kept.select(unaffected.columns))
    )
    renamed = kept.filter(col("former_name") != col("location_name"))
    return renamed.select(
        "location_name", col(date_col).alias("weather_date"), "former_name"
    ).distinct()
