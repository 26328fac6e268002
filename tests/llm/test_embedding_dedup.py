"""Tests for embedding near-duplicate detection, checked against a brute-force all-pairs comparison."""

import math

import numpy as np
from pyspark.sql.functions import lit

from gaugebook.llm import queries
from gaugebook.llm.embedding_dedup import group_near_duplicates
from gaugebook.llm.projection_forest import ForestSettings, fit_forest
from tests.compare import assert_rows
from tests.llm.corpus import collect_sorted_by_id, reference_component_labels
from tests.rows import make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_deep_forest_maintains_recall_at_similarity_threshold():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(1000, 64)))
    forest = fit_forest([vectors], 10**9, 0.95, ForestSettings())
    base_leaves, neighbour_leaves = (
        set(zip(*forest.leaves_of(batch)))
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in base_leaves & neighbour_leaves}) >= 990


def test_links_and_components_match_brute_force_with_dense_clusters_and_tiling(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(400, 32)))
    pairs = [
        make_vectors_at_cosine(base[:100], 0.952, rng),
        make_vectors_at_cosine(base[100:200], 0.948, rng),
    ]
    tight_cluster = make_vectors_at_cosine(base[[300] * 300], 0.995, rng)
    loose_cluster = make_vectors_at_cosine(base[[301] * 150], 0.974, rng)
    boundary_vectors = make_vectors_at_cosine(base[[300] * 30], 0.955, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                *pairs,
                tight_cluster,
                loose_cluster,
                boundary_vectors,
                base[[0] * 40],
                3 * base[:5],
            ]
        )
    )
    vectors = vectors.astype(np.float32).astype(float)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_labels = reference_component_labels(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )

    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    rows = collect_sorted_by_id(
        group_near_duplicates(embeddings_df, settings=ForestSettings(leaf_size=48)),
        "vec_id",
    )
    link_counts = np.array([row["n_links"] for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert np.mean(link_counts == adjacency.sum(axis=1)) >= 0.98
    assert (
        np.mean(
            [
                row["component_id"] == label
                for row, label in zip(rows, expected_labels, strict=True)
            ]
        )
        >= 0.995
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_invalid_vectors_have_no_links(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e30, 0.0]),
        (21, [1e-30, 0.0]),
        (21, [1e-30, 0.0]),
        (None, [2.0, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, (20, [0.0, 1.0])],
    ).withColumn("links", lit(1))
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 20, 22]
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows(queries.near_duplicate_vectors(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
