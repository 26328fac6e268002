"""Tests for nearest-neighbour search and clustering, checked against brute force on dense and edge-case points."""

import random

import numpy as np
import pytest

from gaugebook.operators.components import connected_components
from gaugebook.operators.neighbours import (
    materialize_points,
    find_nearest_candidate,
    find_candidate_pairs,
    find_k_nearest,
)
from gaugebook.operators.proximity import cluster_by_distance
from tests.compare import assert_rows
from tests.rows import make_df


def random_coordinates(rng, count, latitude, longitude, spread):
    return [
        (
            min(latitude + rng.uniform(-spread, spread), 90.0),
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def places():
    """Return points covering dense and sparse areas, the antimeridian, a pole, duplicates and clusters about 10 km apart."""
    rng = random.Random(3)
    points = [
        *random_coordinates(rng, 300, 48.0, 11.0, 0.01),
        *random_coordinates(rng, 150, 48.0, 11.0, 0.9),
        *random_coordinates(rng, 60, -17.0, 180.0, 0.3),
        *random_coordinates(rng, 30, 89.95, 0.0, 0.1),
        *[(89.97, 180.0), (0.0, 180.0), (0.0, -180.0), (-60.0, 60.0)],
        *[(48.3, 11.3)] * 40,
        *random_coordinates(rng, 60, 10.0, 20.0, 0.005),
        *random_coordinates(rng, 60, 10.0993, 20.0, 0.005),
        *random_coordinates(rng, 60, 9.8995, 20.0, 0.005),
    ]
    rng.shuffle(points)
    return points


def make_points(spark, coordinates):
    rows = [(point_id, *lat_lon) for point_id, lat_lon in enumerate(coordinates)]
    return materialize_points(
        make_df(spark, "number bigint, latitude double, longitude double", rows),
        "number",
    )


def haversine_matrix(coordinates):
    lat, lon = np.radians(coordinates).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term).clip(max=1)
        )
    )


def test_k_nearest_matches_brute_force(spark, places):
    expected = []
    for point_id, distances in enumerate(haversine_matrix(places).tolist()):
        neighbours = sorted(
            (round(km, 6), neighbour_id, km)
            for neighbour_id, km in enumerate(distances)
            if neighbour_id != point_id and km <= 50
        )
        expected += [
            (point_id, rank, neighbour_id, km)
            for rank, (_, neighbour_id, km) in enumerate(neighbours[:3], start=1)
        ]
    assert_rows(
        find_k_nearest(make_points(spark, places), 3, 50.0, cell_capacity=12),
        expected,
        tolerance=1e-7,
    )


def test_nearest_candidate_matches_brute_force(spark, places):
    expected = []
    for point_id, distances in enumerate(haversine_matrix(places)[:, :200].tolist()):
        if point_id >= 200 and min(distances) <= 100:
            nearest_id = next(
                candidate_id
                for candidate_id, km in enumerate(distances)
                if km <= min(distances) + 1e-6
            )
            expected.append((point_id, nearest_id, distances[nearest_id]))
    points = make_points(spark, places)
    actual = find_nearest_candidate(
        points.filter("id >= 200"), points.filter("id < 200"), 100.0, cell_capacity=12
    )
    assert_rows(actual, expected, tolerance=1e-7)


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    dense_points = make_points(
        spark, random_coordinates(random.Random(1), 5000, 48.0, 11.0, 0.05)
    )
    assert (
        find_candidate_pairs(dense_points, dense_points, 4, 50.0).count() < 5000 * 500
    )


def test_clusters_match_brute_force(spark, places):
    adjacency = haversine_matrix(places) <= 10
    labels = np.arange(len(places))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(places)).min(axis=1))
    ).any():
        labels = min_labels
    expected = zip(
        range(len(places)),
        labels.tolist(),
        np.bincount(labels)[labels].tolist(),
        strict=True,
    )
    assert_rows(
        cluster_by_distance(make_points(spark, places), 10.0, pair_capacity=30),
        expected,
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(5).sample(range(1000), 200)
    chains = [nodes[:150], nodes[150:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    roots = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, edges[0], (2000, 2000)])
    )
    assert_rows(
        roots,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )
