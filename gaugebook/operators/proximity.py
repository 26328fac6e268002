"""Single-linkage clustering of points with a distance threshold.

Grid cells are small enough that all points in a cell are linked, so each cell is a single graph node
and no pairs are generated within it. Two nearby cells share an edge if a point in one is linked to a
point in the other. Bounding boxes or one sample point per cell resolve most cell pairs; only unresolved
pairs are subdivided, until they are small enough to compare point by point.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    min_by,
    struct,
    xxhash64,
)

from gaugebook.functions import geo
from gaugebook.operators.components import connected_components
from gaugebook.operators.neighbours import SPLITS_PER_AXIS, TIE_KM, explode_nearby_cells
from gaugebook.operators.skew import build_lookup_table, estimate_num_partitions
from gaugebook.sources.scratch import materialize

MAX_PAIR_COMPARISONS = 1024

# A cell's search range spans at most three cells of the next coarser grid along each axis.
MAX_NEARBY_CELLS = 27


def cluster_by_distance(
    points: DataFrame, max_distance_km: float, pair_capacity: int = MAX_PAIR_COMPARISONS
) -> DataFrame:
    """Label each point with its cluster's lowest id and size, linking points at most ``max_distance_km`` apart."""
    max_chord = geo.arc_to_chord(max_distance_km)
    cell_size = 0.999 * max_chord / math.sqrt(3)
    cells = materialize(_summarize_cells(points, cell_size), "cubes")
    roots = connected_components(
        _find_cell_edges(points, cells, cell_size, max_chord, pair_capacity)
    )

    labelled = (
        cells.withColumnRenamed("first_id", "node")
        .join(roots, "node", "left")
        .select("cell", "size", coalesce("root", "node").alias("group_id"))
    )
    cell_clusters = labelled.join(
        build_lookup_table(labelled, ["group_id"], F.sum("size").alias("group_size")),
        "group_id",
    )
    return (
        _assign_cells(points, cell_size)
        .join(cell_clusters, "cell")
        .select("id", "group_id", "group_size")
    )


def _assign_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return points.withColumn("cell", geo.to_grid_cell(col("position"), cell_size))


def _summarize_cells(points: DataFrame, cell_size: float) -> DataFrame:
    return (
        _assign_cells(points, cell_size)
        .groupBy("cell")
        .agg(
            F.min("id").alias("first_id"),
            count("*").alias("size"),
            geo.bounding_box(col("position")).alias("box"),
            geo.build_xyz_struct(
                lambda axis: min_by(col("position")[axis], "id")
            ).alias("sample"),
        )
    )


def _find_cell_edges(
    points: DataFrame,
    cells: DataFrame,
    cell_size: float,
    max_chord: float,
    pair_capacity: int,
) -> DataFrame:
    """Return edges ``(a, b)`` between cells with a linked pair of points, identifying each cell by its ``first_id``."""
    is_linked = geo.chord_distance(col("left.sample"), col("right.sample")) <= max_chord
    pairs = _find_adjacent_cell_pairs(cells, cell_size, max_chord)
    edges = []
    while True:
        pairs = materialize(pairs, "pairs")
        linked = pairs.filter(is_linked).select("a", "b")
        unresolved = pairs.join(linked, ["a", "b"], "left_anti")
        is_small = (col("left.size") <= pair_capacity / col("right.size")) | lit(
            cell_size < TIE_KM
        )
        edges += [
            linked,
            _compare_points(unresolved.filter(is_small), points, cell_size, max_chord),
        ]
        large_pairs = unresolved.filter(~is_small)
        if large_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        cell_size /= SPLITS_PER_AXIS
        pairs = _subdivide_pairs(
            large_pairs, _summarize_cells(points, cell_size), max_chord
        )


def _find_adjacent_cell_pairs(
    cells: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Find unordered cell pairs (``left``, ``right``) whose bounding boxes are at most ``max_chord`` apart.

    The join uses a coarser grid, so each cell probes a handful of cells instead of dozens of mostly empty ones.
    """
    cell_struct = struct(*cells.columns)
    left_df = explode_nearby_cells(
        cells.select(cell_struct.alias("left")),
        col("left.box"),
        max_chord,
        cell_size * SPLITS_PER_AXIS,
    )
    right_df = cells.select(_parent_cell().alias("cell"), cell_struct.alias("right"))
    num_partitions = estimate_num_partitions(
        cells.sparkSession, cells.count() * MAX_NEARBY_CELLS
    )
    left_df, right_df = (
        df.withColumn("cell", xxhash64("cell")).repartition(num_partitions, "cell")
        for df in (left_df, right_df)
    )
    pairs = left_df.join(right_df, "cell").filter(col("right.cell") > col("left.cell"))
    return _filter_by_box_distance(pairs, max_chord).select(
        col("left.first_id").alias("a"),
        col("right.first_id").alias("b"),
        "left",
        "right",
    )


def _subdivide_pairs(
    pairs: DataFrame, subcells: DataFrame, max_chord: float
) -> DataFrame:
    """Replace both cells of each pair with their subcells, keeping the pairs still within ``max_chord``."""
    for side in ("left", "right"):
        children = subcells.select(
            _parent_cell().alias("parent"), struct(*subcells.columns).alias(side)
        )
        subdivided = (
            pairs.withColumn("parent", col(side)["cell"])
            .drop(side)
            .join(children, "parent")
        )
        pairs = _filter_by_box_distance(subdivided.drop("parent"), max_chord)
    return pairs


def _compare_points(
    pairs: DataFrame, points: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    for side in ("left", "right"):
        cell_points = _assign_cells(points, cell_size).select(
            "cell", col("position").alias(side)
        )
        pairs = (
            pairs.withColumn("cell", col(side)["cell"])
            .drop(side)
            .join(cell_points, "cell")
            .drop("cell")
        )
    return pairs.filter(
        geo.chord_distance(col("left"), col("right")) <= max_chord
    ).select("a", "b")


def _parent_cell() -> Column:
    return geo.build_xyz_struct(lambda axis: floor(col("cell")[axis] / SPLITS_PER_AXIS))


def _filter_by_box_distance(pairs: DataFrame, max_chord: float) -> DataFrame:
    return pairs.filter(
        geo.min_box_distance(col("left.box"), col("right.box")) <= max_chord
    )
