"""Vantage-point trees (Yianilos, 1993) that find all pairs of 64-bit fingerprints within a Hamming distance.

A node partitions fingerprints by their distance to a vantage point. By the triangle inequality, close
fingerprints lie at similar distances from it. So if the inner branch overlaps the boundary by the
search radius, every close pair shares a branch, and the branches can be searched independently.

Over all 64 bits, a radius of 3 would replicate a quarter of a node into that overlap. But fingerprints
within ``d`` bits are within ``d // 2`` bits on one of their halves. One tree per half therefore finds
the same pairs with an overlap of an eighth, and its cost scales roughly as n^1.2 instead of n^1.5.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
ALL_BITS = 0xFFFFFFFFFFFFFFFF

LEAF_SIZE = 256
VANTAGE_CANDIDATES = 4

# A split that leaves more than this fraction in one branch replicates more than it prunes.
MAX_BRANCH_SHARE = 0.75

_BLOCK_CELLS = 1 << 20


class Split(NamedTuple):
    """A boundary around a vantage point, in Hamming distance over the bits of ``mask``."""

    vantage: int
    mask: int
    boundary: int
    overlap: int

    def sides(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the fingerprints in the inner and outer branches."""
        distances = np.bitwise_count(
            (fingerprints ^ np.uint64(self.vantage)) & np.uint64(self.mask)
        )
        return distances <= self.boundary + self.overlap, distances > self.boundary


@dataclass
class Branch:
    """An internal node of the upper tree, which routes fingerprints to shards."""

    split: Split
    children: tuple["Branch | Shard", "Branch | Shard"]


@dataclass
class Shard:
    """A leaf of the upper tree. If too dense to split, it is partitioned into ``parts`` that are compared pairwise."""

    number: int
    parts: int


def find_best_split(
    fingerprints: np.ndarray, half_mask: int, max_distance: int
) -> Split | None:
    """Return the most balanced split among a few candidate vantage points, or None if all are too skewed."""
    candidates = fingerprints[
        np.linspace(0, len(fingerprints) - 1, VANTAGE_CANDIDATES).astype(int)
    ]
    # Fall back to all 64 bits, which can still separate fingerprints that match on this half.
    for mask, overlap in ((half_mask, max_distance // 2), (ALL_BITS, max_distance)):
        distances = np.bitwise_count(
            (candidates[:, None] ^ fingerprints) & np.uint64(mask)
        )
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65 + overlap) for row in distances], axis=1
        )
        larger_branch_size = np.maximum(
            cumulative_counts[:, overlap:],
            len(fingerprints) - cumulative_counts[:, :65],
        )
        best_index, boundary = divmod(int(larger_branch_size.argmin()), 65)
        if larger_branch_size[best_index, boundary] <= MAX_BRANCH_SHARE * len(
            fingerprints
        ):
            return Split(int(candidates[best_index]), mask, boundary, overlap)
    return None


def fit_upper_tree(
    sample: np.ndarray, half_mask: int, max_distance: int, samples_per_shard: int
) -> Branch | Shard:
    """Split recursively until shards hold at most ``samples_per_shard`` samples. The sample only affects load balance."""
    shard_ids = count()

    def build_subtree(fingerprints: np.ndarray) -> Branch | Shard:
        split = (
            find_best_split(fingerprints, half_mask, max_distance)
            if len(fingerprints) > samples_per_shard
            else None
        )
        if split is None:
            return Shard(
                next(shard_ids), max(1, -(-len(fingerprints) // samples_per_shard))
            )
        return Branch(
            split,
            tuple(
                build_subtree(fingerprints[side]) for side in split.sides(fingerprints)
            ),
        )

    return build_subtree(sample)


def route_to_shards(
    tree: Branch | Shard, fingerprints: np.ndarray
) -> Iterator[tuple[Shard, np.ndarray]]:
    """Yield each shard that receives fingerprints, with the indices of those fingerprints."""
    stack = [(tree, np.arange(len(fingerprints)))]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, Shard):
            yield node, indices
        else:
            sides = node.split.sides(fingerprints[indices])
            stack += [
                (child, indices[side])
                for child, side in zip(node.children, sides)
                if side.any()
            ]


def find_close_pairs(
    fingerprints: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance`` bits, including all such pairs close on ``half_mask``."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        indices = stack.pop()
        subset = fingerprints[indices]
        split = (
            find_best_split(subset, half_mask, max_distance)
            if len(subset) > LEAF_SIZE
            else None
        )
        if split is not None:
            stack += [indices[side] for side in split.sides(subset)]
            continue
        step = max(1, _BLOCK_CELLS // len(subset))
        for start in range(0, len(subset), step):
            left, right = np.nonzero(
                np.bitwise_count(subset[start : start + step, None] ^ subset[start:])
                <= max_distance
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]
