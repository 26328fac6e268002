"""Near-duplicate embeddings: find candidate pairs with a random-projection forest, verify them and merge components.

Each distinct vector is shuffled to its leaves together with the list of all its leaves, so a task can
tell whether a pair also shares an earlier leaf. Every pair is thus counted exactly once without ever
being emitted. Skew is handled in three ways: identical vectors are deduplicated, the members of a
cluster so dense that all pairs must link (a ``crowd``) are counted rather than compared, and any leaf
that is still oversized is split into tiles that cover its remaining pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gaugebook.llm.columns import hash_sample, with_struct_fields
from gaugebook.llm.hot_keys import skew_aware_join
from gaugebook.llm.links import (
    NODE_TYPE,
    get_row_id,
    merge_groups,
    build_node,
    with_component_roots,
)
from gaugebook.llm.projection_forest import Forest, ForestSettings, fit_forest
from gaugebook.sources.scratch import materialize

_ROWS_PER_BATCH = 256


def group_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: ForestSettings = ForestSettings(),
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the forest makes them a candidate pair and their cosine similarity, in
    double precision, is at least ``threshold``. Identical vectors are always linked. ``n_links``
    counts a row's direct links, ``component_id`` is the smallest id in its connected component, and
    the rows with that id are marked as kept.

    A vector that is null, empty, zero, or contains a null or non-finite value has no links, and
    vectors of different dimensions are never linked. Rows that share an id are compared like any
    others. ``component_id`` is null only if all ids in the component are null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vectors = embeddings.select(
        col(id_col).alias("vec_id"), col(vector_col).alias("vector")
    )
    is_valid = _is_valid_vector(col("vector"))
    # Join results back to the input rows on a 128-bit hash to avoid shuffling the vectors again.
    digest = struct(
        xxhash64(lit(0), "vector").alias("high"),
        xxhash64(lit(1), "vector").alias("low"),
    )
    row_digests = materialize(
        vectors.select("vec_id", when(is_valid, digest).alias("digest")), "members"
    )
    (n_vectors,) = row_digests.agg(count_distinct("digest")).first()
    forest = _fit_forest_for_vectors(
        vectors.filter(is_valid), n_vectors, threshold, settings
    )

    vector_counts = (
        vectors.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    )
    distinct_vectors = vector_counts.select(
        build_node("first", "vector").alias("node"),
        digest.alias("digest"),
        "vector",
        "copies",
    )
    # Materialize so that every task sees the same leaves for a vector, regardless of floating-point rounding.
    leaf_assignments = materialize(_with_leaves(distinct_vectors, forest), "leaves")
    local_links = materialize(
        _link_within_leaves(leaf_assignments, threshold, settings).unionByName(
            _link_dense_clusters(leaf_assignments)
        ),
        "neighbours",
    )

    link_counts = local_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = leaf_assignments.select("node", "digest", "copies").join(
        link_counts, "node", "left"
    )
    components = materialize(
        with_component_roots(nodes, local_links).drop("node"), "groups"
    )
    joined = skew_aware_join(
        row_digests.filter(col("digest").isNotNull()), components, "digest", "copies"
    )
    component_id = coalesce(get_row_id(col("root")), col("vec_id").cast("bigint"))
    return joined.unionByName(
        row_digests.filter(col("digest").isNull()), allowMissingColumns=True
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return vector.isNotNull() & is_finite & exists(vector, lambda value: value != 0)


def _fit_forest_for_vectors(
    valid_vectors: DataFrame, n_vectors: int, threshold: float, settings: ForestSettings
) -> Forest:
    """Fit a forest on a sample of the input, which contains ``n_vectors`` distinct vectors."""
    sample_size = min(n_vectors // 2, settings.max_sample)
    sample = hash_sample(
        valid_vectors.select("vector"), sample_size, "vector", n_vectors
    ).toArrow()
    return fit_forest(
        [
            unit_vectors
            for _, unit_vectors in _normalize_by_dimension(sample[0].combine_chunks())
        ],
        n_vectors,
        threshold,
        settings,
    )


def _with_leaves(distinct_vectors: DataFrame, forest: Forest) -> DataFrame:
    """Add each vector's ``leaves`` across all trees, and its dense cluster id (``crowd``, or -1 for none)."""

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        cluster_ids = np.empty(len(vectors), np.int32)
        assignments = []
        for positions, unit_vectors in _normalize_by_dimension(vectors):
            row_indices, leaves = forest.leaves_of(unit_vectors)
            assignments.append([positions[row_indices], leaves])
            cluster_ids[positions] = forest.crowds_of(unit_vectors)
        row_indices, leaves = np.hstack(assignments)
        leaf_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(np.bincount(row_indices))),
            leaves[np.argsort(row_indices)],
        )
        return pa.StructArray.from_arrays(
            [leaf_lists, cluster_ids], ["leaves", "crowd"]
        )

    assignment_struct = arrow_udf(assign_leaves, "leaves array<bigint>, crowd int")(
        "vector"
    )
    return with_struct_fields(distinct_vectors, assignment_struct).withColumn(
        "length", F.size("vector")
    )


def _link_dense_clusters(leaf_assignments: DataFrame) -> DataFrame:
    """Link all members of each dense cluster. There are fewer clusters than sampled vectors, so broadcast is safe."""
    members = leaf_assignments.filter(col("crowd") >= 0)
    clusters = members.groupBy("length", "crowd").agg(
        F.min("node").alias("local_root"), F.sum("copies").alias("rows")
    )
    link_count = col("rows") - col("copies")
    return members.join(broadcast(clusters), ["length", "crowd"]).select(
        "node", "local_root", link_count.alias("links")
    )


def _link_within_leaves(
    leaf_assignments: DataFrame, threshold: float, settings: ForestSettings
) -> DataFrame:
    """Return one row per tile and linked vector: ``node``, its ``local_root`` and its ``links`` count in that tile."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tiles = _split_into_tiles(
        leaf_assignments.drop("digest").withColumn("leaf", explode("leaves")),
        settings.leaf_size,
    )
    schema_ddl = f"node {NODE_TYPE}, local_root {NODE_TYPE}, links bigint"
    return tiles.groupBy("leaf", "length", "low", "high").applyInArrow(
        compare, schema_ddl
    )


def _split_into_tiles(members: DataFrame, leaf_size: int) -> DataFrame:
    """Hash each oversized leaf into buckets, and replicate them to one tile (``low``, ``high``) per bucket pair.

    The leaf's largest dense cluster gets its own buckets, which need not be compared with each other.
    """
    cluster_id, size = col("crowd"), col("count")
    main_cluster = F.max(when(cluster_id >= 0, struct(size, cluster_id)))
    main_cluster_size = zeroifnull(main_cluster["count"])
    cluster_sizes = members.groupBy("leaf", "crowd").count()
    leaf_stats = cluster_sizes.groupBy("leaf").agg(
        F.sum(size).alias("size"),
        main_cluster["crowd"].alias("main_crowd"),
        ceil(main_cluster_size / leaf_size).alias("crowd_parts"),
        greatest(ceil((F.sum(size) - main_cluster_size) / leaf_size), lit(1)).alias(
            "plain_parts"
        ),
    )
    oversized_leaves = materialize(
        leaf_stats.filter(col("size") > 2 * leaf_size), "overfull-leaves"
    )

    n_regular_buckets = coalesce("plain_parts", lit(1))
    n_cluster_buckets = zeroifnull("crowd_parts")
    in_main_cluster = cluster_id == col("main_crowd")
    node_hash = xxhash64("node")
    bucket = when(
        in_main_cluster, n_regular_buckets + pmod(node_hash, n_cluster_buckets)
    ).otherwise(pmod(node_hash, n_regular_buckets))
    n_replicas = when(in_main_cluster, n_regular_buckets).otherwise(
        n_regular_buckets + n_cluster_buckets
    )
    return (
        members.join(oversized_leaves, "leaf", "left")
        .select(
            *members.columns,
            bucket.alias("part"),
            explode(sequence(lit(0), n_replicas - 1)).alias("partner"),
        )
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("partner")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ((_, unit_vectors),) = _normalize_by_dimension(tile["vector"].combine_chunks())
    copy_counts, buckets, cluster_ids = (
        tile[name].to_numpy() for name in ("copies", "part", "crowd")
    )
    is_cross_bucket = tile["low"][0] != tile["high"][0]
    clique_ids = np.where(
        cluster_ids >= 0, cluster_ids, -1 - np.arange(len(unit_vectors))
    )
    leaves = tile["leaves"].combine_chunks()
    is_earlier_leaf = leaves.flatten().to_numpy() < tile["leaf"][0].as_py()
    row_indices = leaves.value_parent_indices().to_numpy()[is_earlier_leaf]
    visited_leaves = leaves.flatten().to_numpy()[is_earlier_leaf]

    roots = np.arange(len(unit_vectors))
    link_counts = np.zeros(len(unit_vectors), np.int64)
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        is_match = (unit_vectors[batch] @ unit_vectors[start:].T >= threshold) & (
            clique_ids[batch, None] != clique_ids[start:]
        )
        left, right = start + np.array(np.nonzero(is_match))
        belongs_to_tile = (left < right) & (
            (buckets[left] != buckets[right]) == is_cross_bucket
        )
        if not belongs_to_tile.any():
            continue
        left = left[belongs_to_tile]
        right = right[belongs_to_tile]
        is_new_pair = ~_shares_visited_leaf(
            left, right, row_indices, visited_leaves, len(unit_vectors)
        )
        left = left[is_new_pair]
        right = right[is_new_pair]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        merge_groups(roots, left, right)
    linked_rows = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {
            "node": nodes.take(linked_rows),
            "local_root": nodes.take(roots[linked_rows]),
            "links": link_counts[linked_rows],
        }
    )


def _shares_visited_leaf(
    left: np.ndarray,
    right: np.ndarray,
    row_indices: np.ndarray,
    visited_leaves: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Return whether each pair shares a visited leaf. Assumes ``left`` is sorted and spans few rows."""
    is_relevant = np.isin(visited_leaves, visited_leaves[np.isin(row_indices, left)])
    leaves, column_indices = np.unique(visited_leaves[is_relevant], return_inverse=True)
    membership = np.zeros((n_rows, len(leaves)), np.float32)
    membership[row_indices[is_relevant], column_indices] = 1
    return (membership[left[0] : left[-1] + 1] @ membership.T)[
        left - left[0], right
    ] > 0


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield their positions and L2-normalised float64 values, avoiding overflow."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        positions = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(positions)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield positions, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
