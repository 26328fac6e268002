"""A forest of random-projection spill trees (Dasgupta and Sinha, 2013) for unit vectors.

Each tree level projects onto a random direction, and each node splits at its own median. Vectors
near a split are routed to both children. A tree is fully defined by its seed and split points, so any
task can assign a vector to its leaves.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

MIN_TREES = 6
MIN_DEPTH = 2

# Approximate sample size a node needs to estimate its own median; deeper nodes share an ancestor's sample.
SAMPLE_PER_NODE = 32

# Minimum number of sampled vectors close to one leader vector that form a dense cluster.
MIN_DENSE_CLUSTER_SIZE = 8


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random-projection forest.

    Attributes:
        leaf_size: Target number of vectors per leaf. Leaves over twice this size are compared in tiles.
        spill: Distance from a split within which a vector goes to both children, in projection standard deviations.
        recall: Minimum probability of finding a pair exactly at the similarity threshold. Determines the
            number of trees, which grows with their depth; more similar pairs have higher recall.
        max_sample: Maximum number of vectors used to fit the splits. All vectors are indexed.
    """

    leaf_size: int = 2048
    spill: float = 0.05
    recall: float = 0.999
    max_sample: int = 4096
    seed: int = 7

    def __post_init__(self) -> None:
        if (
            self.leaf_size < 1
            or self.max_sample < 1
            or not 0 <= self.spill <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "sizes must be positive, spill from 0 to 1, and recall between 0 and 1"
            )

    def shape(self, n_vectors: int, threshold: float) -> tuple[int, int]:
        """Return the number of trees and the depth needed for the target recall and leaf size."""
        normal = NormalDist()
        levels = math.log(max(n_vectors / self.leaf_size, 1)) / -math.log(
            normal.cdf(self.spill)
        )
        depth = max(math.ceil(levels), MIN_DEPTH)
        # A split separates a pair if their projections fall on opposite sides of the spill region.
        conditional_std = math.sqrt(max(1 - threshold**2, 1e-12))
        grid = self.spill + conditional_std * np.linspace(0, 8, 400)
        density = [
            normal.pdf(x) * normal.cdf((-self.spill - threshold * x) / conditional_std)
            for x in grid
        ]
        miss_probability = max(
            1 - (1 - 2 * np.trapezoid(density, grid)) ** depth, 1e-12
        )
        return (
            max(
                math.ceil(math.log(1 - self.recall) / math.log(miss_probability)),
                MIN_TREES,
            ),
            depth,
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest: split points by tree, level and sampled ancestor, and dense cluster centroids by dimension.

    A dense cluster holds the vectors within half the threshold angle of a centroid, so all its pairs match.
    """

    settings: ForestSettings
    splits: np.ndarray
    centres: dict[int, np.ndarray]
    threshold: float

    def leaves_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign unit vectors to leaves, returning parallel arrays of row indices and forest-wide leaf ids.

        The trees inevitably miss a few of the many pairs in a large cluster, so vectors that meet the
        similarity threshold with a dense cluster's centroid also share an extra leaf.
        """
        n_trees, depth, n_ancestors = self.splits.shape
        projections = _project(vectors, n_trees, depth, self.settings.seed)
        rows, tree_ids = np.divmod(np.arange(len(vectors) * n_trees), n_trees)
        nodes = np.zeros(len(rows), np.int64)
        for level in range(depth):
            ancestors = nodes >> max(level + 1 - n_ancestors.bit_length(), 0)
            offsets = (
                projections[rows, tree_ids, level]
                - self.splits[tree_ids, level, ancestors]
            )
            spill_mask = np.abs(offsets) <= self.settings.spill
            nodes = np.concatenate(
                [2 * nodes + (offsets > self.settings.spill), 2 * nodes[spill_mask] + 1]
            )
            rows = np.concatenate([rows, rows[spill_mask]])
            tree_ids = np.concatenate([tree_ids, tree_ids[spill_mask]])
        cluster_rows, cluster_ids = np.nonzero(
            self._cosines_to_centres(vectors) >= self.threshold
        )
        return np.concatenate([rows, cluster_rows]), np.concatenate(
            [(tree_ids << depth) + nodes, (n_trees << depth) + cluster_ids]
        )

    def crowds_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's dense cluster id among the clusters of its dimension, or -1 if it has none."""
        rows, cluster_ids = np.nonzero(
            self._cosines_to_centres(vectors)
            > math.sqrt((1 + self.threshold) / 2) + 1e-9
        )
        assignments = np.full(len(vectors), -1)
        np.maximum.at(assignments, rows, cluster_ids)
        return assignments

    def _cosines_to_centres(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.centres.get(vectors.shape[1], vectors[:0]).T


def fit_forest(
    samples: Sequence[np.ndarray],
    n_vectors: int,
    threshold: float,
    settings: ForestSettings,
) -> Forest:
    """Fit a forest sized for ``n_vectors`` to sampled unit vectors, given as one matrix per vector dimension.

    The sample is deduplicated first. Otherwise a large near-duplicate group would skew the medians and be split up.
    """
    n_trees, depth = settings.shape(n_vectors, threshold)
    projections = [np.zeros((0, n_trees, depth))]
    centroids = {}
    for vectors in samples:
        groups = _group_near_duplicates(vectors, threshold)
        projections.append(
            _project(
                vectors[[group[0] for group in groups]], n_trees, depth, settings.seed
            )
        )
        if means := [
            vectors[group].mean(axis=0)
            for group in groups
            if len(group) >= MIN_DENSE_CLUSTER_SIZE
        ]:
            centroids[vectors.shape[1]] = means / np.linalg.norm(
                means, axis=1, keepdims=True
            )
    return Forest(
        settings, _median_splits(np.concatenate(projections)), centroids, threshold
    )


def _project(vectors: np.ndarray, n_trees: int, depth: int, seed: int) -> np.ndarray:
    """Return random projections indexed by vector, tree and level. For unit vectors, each is standard normal."""
    directions = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], n_trees * depth)
    )
    return (vectors @ directions).reshape(len(vectors), n_trees, depth)


def _group_near_duplicates(vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Group row indices by leader clustering: each member meets the similarity threshold with its group's first."""
    groups = []
    is_unassigned = np.ones(len(vectors), bool)
    for block in np.array_split(np.arange(len(vectors)), len(vectors) // 256 + 1):
        for leader, is_similar in zip(block, vectors[block] @ vectors.T >= threshold):
            if is_unassigned[leader]:
                is_similar[leader] = True
                groups.append(np.flatnonzero(is_similar & is_unassigned))
                is_unassigned &= ~is_similar
    return groups


def _median_splits(projections: np.ndarray) -> np.ndarray:
    """Compute median split points. If the sample is too small, use 0, the median for uniformly distributed vectors."""
    sample_size, n_trees, depth = projections.shape
    if sample_size < SAMPLE_PER_NODE:
        return np.zeros((n_trees, depth, 1))
    fitted_levels = min(depth, (sample_size // SAMPLE_PER_NODE).bit_length() - 1)
    splits = np.zeros((n_trees, depth, 1 << fitted_levels))
    for tree in range(n_trees):
        nodes = np.zeros(sample_size, np.int64)
        for level in range(depth):
            values = projections[:, tree, level]
            node_ids, start_indices, counts = np.unique(
                np.sort(nodes), return_index=True, return_counts=True
            )
            splits[tree, level, node_ids] = values[np.lexsort((values, nodes))][
                start_indices + counts // 2
            ]
            if level < fitted_levels:
                nodes = 2 * nodes + (values > splits[tree, level, nodes])
    return splits
