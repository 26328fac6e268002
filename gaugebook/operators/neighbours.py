"""Exact nearest-neighbour search on the sphere.

Points are joined on the cells of a 3D grid. A dense cell is never joined point by point: it is subdivided,
and each query point probes only the subcells that can still contain one of its nearest neighbours. This
bounds the comparisons per query point even under heavy skew, such as a third of all sites in one town.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from gaugebook.functions import geo
from gaugebook.operators.skew import top_n_per_key, build_lookup_table
from gaugebook.sources.scratch import materialize

# Distances that differ by less than this tolerance are treated as tied.
TIE_DECIMALS = 6
TIE_KM = 10.0**-TIE_DECIMALS

MAX_POINTS_PER_CELL = 128

# A power of two, so that subcells nest exactly in their parent cells.
SPLITS_PER_AXIS = 4


def materialize_points(df: DataFrame, id_column: str, *extra_columns: str) -> DataFrame:
    """Return each row's ``id`` and Cartesian ``position``, computed from ``latitude`` and ``longitude``.

    The result is materialized so that Spark doesn't recompute the position in every distance expression.
    """
    position = geo.to_cartesian(col("latitude"), col("longitude"))
    return materialize(
        df.select(
            col(id_column).alias("id"), position.alias("position"), *extra_columns
        ),
        "points",
    )


def find_k_nearest(
    points: DataFrame,
    k: int,
    radius_km: float,
    cell_capacity: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each point's ``k`` nearest other points within the radius, breaking ties by lowest id."""
    pairs = find_candidate_pairs(points, points, k + 1, radius_km, cell_capacity)
    non_self_pairs = pairs.filter(col("id") != col("neighbour_id"))
    ranked = top_n_per_key(
        non_self_pairs,
        ["id"],
        [F.round("distance_km", TIE_DECIMALS), "neighbour_id"],
        k,
    )
    return ranked.select("id", "rank_no", "neighbour_id", "distance_km")


def find_nearest_candidate(
    query_points: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    cell_capacity: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each query point's nearest candidate within the radius, if any, breaking ties by lowest id."""
    min_distance = F.min("distance_km").over(Window.partitionBy("id"))
    return (
        find_candidate_pairs(query_points, candidates, 1, radius_km, cell_capacity)
        .withColumn("excess", col("distance_km") - min_distance)
        .filter(col("excess") <= TIE_KM)
        .groupBy("id")
        .agg(
            F.min("neighbour_id").alias("neighbour_id"),
            min_by("distance_km", "neighbour_id").alias("distance_km"),
        )
    )


def explode_nearby_cells(
    df: DataFrame, box: Column, max_distance: float, cell_size: float
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within ``max_distance`` of its bounding box.

    Spark's size estimate ignores the rows added by the explode, so a merge hint prevents a broadcast of the result.
    """
    for axis in geo.AXES:
        cell_indices = sequence(
            floor((box["low"][axis] - max_distance) / cell_size),
            floor((box["high"][axis] + max_distance) / cell_size),
        )
        df = df.withColumn(axis, explode(cell_indices))
    cell_box = struct(
        geo.build_xyz_struct(lambda axis: col(axis) * cell_size).alias("low"),
        geo.build_xyz_struct(lambda axis: (col(axis) + 1) * cell_size).alias("high"),
    )
    nearby_cells = df.filter(
        geo.min_box_distance(box, cell_box) <= max_distance
    ).withColumn("cell", geo.build_xyz_struct(col))
    return nearby_cells.drop(*geo.AXES).hint("merge")


def find_candidate_pairs(
    query_points: DataFrame,
    candidates: DataFrame,
    k: int,
    radius_km: float,
    cell_capacity: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return pairs within the radius, covering at least each query point's ``k`` nearest candidates and ties."""
    search_radius = geo.arc_to_chord(radius_km) + TIE_KM
    cell_size = search_radius
    # Among candidates with an identical position, only the k lowest ids can ever be selected.
    candidate_pool = top_n_per_key(candidates, ["position"], ["id"], k).select(
        col("id").alias("neighbour_id"), col("position").alias("neighbour")
    )
    probes = explode_nearby_cells(
        query_points.select("id", "position", lit(search_radius).alias("reach")),
        _position_box(),
        search_radius,
        cell_size,
    )
    pairs_by_level = []
    while True:
        candidate_pool = _assign_cells(candidate_pool, cell_size, cell_capacity)
        pairs_by_level.append(
            probes.join(candidate_pool.filter(~col("is_crowded")), "cell")
        )
        candidate_pool = candidate_pool.filter("is_crowded")
        if candidate_pool.isEmpty():
            break
        cell_size /= SPLITS_PER_AXIS
        probes = materialize(
            _refine_cell_probes(probes, candidate_pool, cell_size, k), "visits"
        )

    distance = geo.chord_to_arc(geo.chord_distance(col("position"), col("neighbour")))
    pairs = reduce(DataFrame.unionByName, pairs_by_level).select(
        "id", "neighbour_id", distance.alias("distance_km")
    )
    return pairs.filter(col("distance_km") <= radius_km)


def _assign_cells(
    candidates: DataFrame, cell_size: float, cell_capacity: int
) -> DataFrame:
    """Assign each candidate to a grid cell, and flag cells that exceed capacity and can still be subdivided."""
    assigned = candidates.select(
        "neighbour_id",
        "neighbour",
        geo.to_grid_cell(col("neighbour"), cell_size).alias("cell"),
    )
    is_dense = (count("*") > cell_capacity) & lit(cell_size > TIE_KM)
    return materialize(
        assigned.join(
            build_lookup_table(assigned, ["cell"], is_dense.alias("is_crowded")), "cell"
        ),
        "pool",
    )


def _refine_cell_probes(
    probes: DataFrame, dense_candidates: DataFrame, cell_size: float, k: int
) -> DataFrame:
    """Replace each probe of a dense cell with probes of the subcells that can contain a nearest candidate.

    A subcell with at least ``k`` candidates bounds the search radius at the farthest corner of its bounding box.
    """
    subcells = dense_candidates.groupBy(
        "cell", geo.to_grid_cell(col("neighbour"), cell_size).alias("part")
    ).agg(count("*").alias("size"), geo.bounding_box(col("neighbour")).alias("box"))
    is_within_radius = geo.min_box_distance(_position_box(), col("box")) <= col("reach")
    radius_bound = when(
        col("size") >= k, geo.max_box_distance(_position_box(), col("box")) + 2 * TIE_KM
    )
    return (
        probes.join(subcells, "cell")
        .filter(is_within_radius)
        .withColumn(
            "reach", least("reach", F.min(radius_bound).over(Window.partitionBy("id")))
        )
        .filter(is_within_radius)
        .select("id", "position", "reach", col("part").alias("cell"))
    )


def _position_box() -> Column:
    return geo.point_box(col("position"))
