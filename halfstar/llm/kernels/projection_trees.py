"""Random-projection spill trees and pairwise comparison of the vectors within a leaf.

Each node splits on its own random hyperplane. All hyperplanes pass through one centre, which lies
between the origin and the data mean. Vectors close to a hyperplane spill to both children.
Hyperplanes are derived from node ids, so trees need no storage and all tasks route identically.
"""

from dataclasses import dataclass
from math import ceil, log, sqrt
from statistics import NormalDist

import numpy as np

from halfstar.llm.kernels.arrays import rescale_by_power_of_two, mix64

# Spill margin around a hyperplane, in standard deviations of a random projection.
SPILL = 0.1

# A leaf id packs the tree index, a sentinel 1 bit, and one bit per branch taken from the root.
TREE_SHIFT = 48

# If a split separates a matching pair with higher probability than this, the extra trees cost more
# than the comparisons they save.
_MAX_SPLIT_PROBABILITY = 0.4

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Forest:
    """Random-projection trees of equal depth over unit vectors."""

    centre: np.ndarray
    n_trees: int
    depth: int
    seed: int

    @classmethod
    def design(
        cls,
        n_vectors: int,
        mean: np.ndarray,
        threshold: float,
        recall: float,
        leaf_rows: int,
        seed: int,
    ) -> "Forest":
        """Choose the depth for about ``leaf_rows`` rows per leaf and the tree count for ``recall``.

        The recall target applies to pairs exactly at the threshold; closer pairs have higher
        recall. Pairs near the centre are separated most often, and a large cluster pulls the mean
        towards itself. The centre is therefore shrunk towards the origin, so that no unit vector
        is closer to it than the distance assumed when computing the tree count.
        """
        child_fraction = NormalDist().cdf(SPILL)
        depth = ceil(log(max(n_vectors / leaf_rows, 1)) / -log(child_fraction))
        variance = max(1 - mean @ mean, 0)
        # The norm of the centre is 1 - sqrt(variance).
        centre = mean * np.linalg.norm(mean) / (1 + sqrt(variance))
        split_prob = _split_probability(threshold, variance)
        if split_prob > _MAX_SPLIT_PROBABILITY:
            depth = 0
        miss_prob = 1 - (1 - split_prob) ** depth
        return cls(
            centre,
            ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1,
            depth,
            seed,
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's sorted leaf ids across all trees, and the leaf count per vector."""
        centred = l2_normalize(vectors) - self.centre
        margins = SPILL * np.linalg.norm(centred, axis=1)
        assignments = [
            self._route(centred, margins, tree_id) for tree_id in range(self.n_trees)
        ]
        rows, leaf_ids = map(np.concatenate, zip(*assignments))
        return leaf_ids[np.lexsort((leaf_ids, rows))], np.bincount(
            rows, minlength=len(vectors)
        )

    def _route(
        self, centred: np.ndarray, margins: np.ndarray, tree_id: int
    ) -> tuple[np.ndarray, ...]:
        rows = np.arange(len(centred))
        paths = np.ones(len(centred), np.int64)
        for _ in range(self.depth):
            node_ids, inverse = np.unique(
                tree_id << TREE_SHIFT | paths, return_inverse=True
            )
            projections = np.einsum(
                "ij,ij->i", centred[rows], self._directions(node_ids)[inverse]
            )
            left = projections <= margins[rows]
            right = projections > -margins[rows]
            rows = np.concatenate([rows[left], rows[right]])
            paths = np.concatenate([2 * paths[left], 2 * paths[right] + 1])
        return rows, tree_id << TREE_SHIFT | paths

    def _directions(self, node_ids: np.ndarray) -> np.ndarray:
        """Return each node's projection direction, determined only by the seed and the node id.

        Components have mean 0 and variance 1.
        """
        keys = mix64(mix64(node_ids) + np.uint64(self.seed))[:, None]
        bits = mix64(keys + np.arange(len(self.centre), dtype=np.uint64))
        return bits.view(np.int64) * (sqrt(3) / 2**63)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_by_power_of_two(vectors, axis=1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_close_pairs(
    vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate row indices and a mask of their pairs that meet the cosine threshold."""
    approx = l2_normalize(vectors).astype(np.float32)
    is_candidate = approx @ approx.T >= threshold - 1e-3
    np.fill_diagonal(is_candidate, False)
    rows = np.flatnonzero(is_candidate.any(axis=0))
    exact = rescale_by_power_of_two(vectors[rows], axis=1)
    dot_products = exact @ exact.T
    cosines = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    return rows, np.triu(cosines >= threshold, 1)


def shared_leaf_mask(n_rows: int, rows: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs that share a leaf, given (row, leaf id) assignments."""
    unique_leaves, columns = np.unique(leaf_ids, return_inverse=True)
    shares_leaf = np.zeros((n_rows, n_rows), bool)
    for offset in range(0, len(unique_leaves), _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (n_rows, min(len(unique_leaves) - offset, _COLUMN_BATCH_SIZE)), np.float32
        )
        in_batch = (columns >= offset) & (columns < offset + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - offset] = 1
        shares_leaf |= incidence @ incidence.T > 0
    return shares_leaf


def _split_probability(threshold: float, variance: float) -> float:
    """Return the probability that a single split separates a pair at the threshold.

    ``variance`` is the squared norm of the centred vectors.
    """
    if variance <= 1 - threshold:
        return 1.0
    correlation = 1 - (1 - threshold) / variance
    normal = NormalDist()
    step = 0.005
    conditional = NormalDist(sigma=sqrt(1 - correlation**2) + 1e-9)
    tail_grid = np.arange(SPILL + step / 2, 6, step)
    return (
        2
        * step
        * sum(
            normal.pdf(x) * conditional.cdf(-SPILL - correlation * x) for x in tail_grid
        )
    )
