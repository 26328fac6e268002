"""Reports for maintaining the location configuration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    every,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from gaugebook.functions import geo
from gaugebook.functions.windows import preceding_frame
from gaugebook.operators.locations import parse_location_lists, get_valid_entries
from gaugebook.operators.neighbours import materialize_points, find_k_nearest
from gaugebook.operators.proximity import cluster_by_distance
from gaugebook.operators.spellings import count_spellings


def diff_location_config(locations: DataFrame, proposed_lists: DataFrame) -> DataFrame:
    """Classify each location name as added, removed, moved or unchanged in the proposed lists."""
    site_key = ["location_name", "latitude", "longitude"]
    current = (
        get_valid_entries(locations)
        .dropna(subset="location_name")
        .select(*site_key, lit(False).alias("is_proposed"))
    )
    proposed = parse_location_lists(proposed_lists).filter(col("problem").isNull())
    site_counts = (
        current.unionByName(proposed.select(*site_key, lit(True).alias("is_proposed")))
        .groupBy(*site_key)
        .agg(
            count_if(~col("is_proposed")).alias("current"),
            count_if("is_proposed").alias("proposed"),
        )
    )
    change_type = (
        when(F.sum("current") == 0, "added")
        .when(F.sum("proposed") == 0, "removed")
        .when(every((col("current") > 0) & (col("proposed") > 0)), "same")
        .otherwise("moved")
    )
    return site_counts.groupBy("location_name").agg(
        F.sum("current").alias("current_entries"),
        F.sum("proposed").alias("proposed_entries"),
        change_type.alias("change_type"),
    )


def find_name_conflicts(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Find names with duplicate config entries (which merge series) or spelling variants (which split a series)."""
    return (
        count_spellings(locations, observations)
        .groupBy("folded_name")
        .agg(
            sort_array(collect_list("location_name")).alias("spellings"),
            F.sum("entries").alias("entry_count"),
            F.sum("rows").alias("observation_rows"),
        )
        .filter((size("spellings") > 1) | (col("entry_count") > 1))
    )


def find_nearest_locations(
    locations: DataFrame, k: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each valid location entry within ``radius_km``."""
    points = materialize_points(get_valid_entries(locations), "location_id")
    return find_k_nearest(points, k, radius_km).withColumnRenamed("id", "location_id")


def cluster_locations(locations: DataFrame, max_distance_km: float = 10.0) -> DataFrame:
    """Cluster valid location entries into connected components, linking pairs at most ``max_distance_km`` apart."""
    points = materialize_points(get_valid_entries(locations), "location_id")
    return cluster_by_distance(points, max_distance_km).withColumnRenamed(
        "id", "location_id"
    )


def detect_relocations(
    observations: DataFrame, min_distance_km: float = 0.1
) -> DataFrame:
    """Find the dates on which a location's coordinates changed by at least ``min_distance_km``.

    A coordinate pair is active from its first to its last observation. A relocation occurs when exactly
    one new pair starts after all earlier pairs have ended; its origin is the pair that ended last. This
    excludes concurrent sites that share a name, regardless of data gaps, and temporary moves that return.
    Coordinates averaging less than one row per ten days are treated as data errors and ignored.
    """
    weather_date = col("weather_date")
    period_end = struct("last_date", struct("latitude", "longitude").alias("place"))
    period_starts = (
        observations.filter(geo.has_coordinates())
        .groupBy("location_name", "latitude", "longitude")
        .agg(
            F.min(weather_date).alias("move_date"),
            F.max(weather_date).alias("last_date"),
            count("*").alias("rows"),
        )
        .filter(10 * col("rows") > datediff("last_date", "move_date"))
        # One row per start date bounds the window partition size, however many sites share the name.
        .groupBy("location_name", "move_date")
        .agg(count("*").alias("places"), F.max(period_end).alias("end"))
    )
    latest_end = F.max("end").over(
        preceding_frame(Window.partitionBy("location_name").orderBy("move_date"))
    )
    old_point, new_point = (
        geo.to_cartesian(col(name)["latitude"], col(name)["longitude"])
        for name in ("before", "place")
    )
    return (
        period_starts.withColumn("latest_end", latest_end)
        .filter((col("places") == 1) & (col("latest_end.last_date") < col("move_date")))
        .withColumns({"before": col("latest_end.place"), "place": col("end.place")})
        .select(
            "location_name",
            "move_date",
            col("before.latitude").alias("old_latitude"),
            col("before.longitude").alias("old_longitude"),
            "place.*",
            geo.chord_to_arc(geo.chord_distance(old_point, new_point)).alias(
                "distance_km"
            ),
        )
        .filter(col("distance_km") >= min_distance_km)
    )
