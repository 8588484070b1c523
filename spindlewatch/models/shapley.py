"""Exact Shapley values for a tree ensemble's summed leaf values, marginalising unknown features by node cover.

Each leaf's weight in the prediction is a product with one factor per feature: the cover fraction along its path
if the feature is unknown, otherwise a 0/1 indicator of whether the row follows the path. The Shapley value of this
product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly. It
depends only on the row's left/right decision at each split, so it is precomputed for every decision pattern.
"""

from collections.abc import Iterator

import numpy as np

from spindlewatch.models.boxes import take_unchecked
from spindlewatch.models.trees import BatchFunction, count_trees, is_leaf
from spindlewatch.schema import FEATURES

# Lookup tables double in size with each split, so adjacent leaves share a table only up to this many splits.
_SPLITS_PER_TABLE = 7
_MAX_DEPTH = 12

_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(len(FEATURES) // 2)

# Node indices along a root-to-leaf path.
Path = tuple[int, ...]


def expected_sum(nodes: np.ndarray) -> float:
    """Return the expected sum of leaf values with no features known."""
    leaves = nodes[is_leaf(nodes)]
    return float(
        np.sum(leaves["value"] * leaves["cover"] / nodes["cover"][leaves["tree"]])
    )


def _path_groups(nodes: np.ndarray) -> Iterator[tuple[list[int], list[Path]]]:
    """Group adjacent leaves and yield each group's split nodes and root-to-leaf paths."""
    left_children = nodes["left"].tolist()
    for root in range(count_trees(nodes)):
        stack, splits, paths = [(root,)], set(), []
        while stack:
            *ancestors, node = path = stack.pop()
            if left_children[node] != node:
                stack += [
                    (*path, left_children[node]),
                    (*path, left_children[node] + 1),
                ]
                continue
            if paths and len(splits.union(ancestors)) > max(
                len(splits), _SPLITS_PER_TABLE
            ):
                yield sorted(splits), paths
                splits, paths = set(), []
            splits.update(ancestors)
            paths.append(path)
        yield sorted(splits), paths


def _contribution_table(
    nodes: np.ndarray, splits: list[int], paths: list[Path]
) -> np.ndarray:
    """Build a lookup table of the given leaves' contributions, indexed by decision pattern and feature.

    Bit k of a pattern is set if the row takes the right branch at ``splits[k]``.
    """
    patterns = np.arange(1 << len(splits))
    used_features = sorted(set(nodes["feature"][splits].tolist()))
    on_path = np.ones((len(used_features), len(paths), len(patterns)))
    cover_fractions = np.ones((len(used_features), len(paths), 1))
    for leaf_idx, path in enumerate(paths):
        for parent, child in zip(path, path[1:]):
            split = nodes[parent]
            feature_idx = used_features.index(split["feature"])
            on_path[feature_idx, leaf_idx] *= (
                patterns >> splits.index(parent)
            ) & 1 == child - split["left"]
            cover_fractions[feature_idx, leaf_idx] *= (
                nodes[child]["cover"] / split["cover"]
            )

    integrals = np.zeros(on_path.shape)
    for point, weight in zip((_POINTS + 1) / 2, _WEIGHTS / 2):
        factors = cover_fractions + point * (on_path - cover_fractions)
        integrals += weight * factors.prod(axis=0) / factors
    leaf_values = nodes["value"][[path[-1] for path in paths], None]
    table = np.zeros((len(patterns), len(FEATURES)))
    table[:, used_features] = (
        (leaf_values * (on_path - cover_fractions) * integrals).sum(axis=1).T
    )
    return table


def shapley_sums(nodes: np.ndarray) -> BatchFunction:
    """Return a batch function that computes Shapley values with shape (rows, features).

    A row's Shapley values plus ``expected_sum`` add up to the sum of its leaf values.
    """
    if nodes["level"].max() > _MAX_DEPTH:
        raise ValueError(f"Only trees of at most {_MAX_DEPTH} levels can be explained.")
    tables = [
        (
            nodes["feature"][splits],
            nodes["threshold"][splits, None],
            _contribution_table(nodes, splits, paths),
        )
        for splits, paths in _path_groups(nodes)
    ]
    bitmasks = (1 << np.arange(_MAX_DEPTH, dtype=np.int16))[:, None]

    def compute_contributions(matrix: np.ndarray) -> np.ndarray:
        contributions = np.zeros(matrix.shape[::-1])
        for features, thresholds, table in tables:
            goes_right = matrix[features] > thresholds
            contributions += take_unchecked(
                table,
                (goes_right * bitmasks[: len(features)]).sum(axis=0, dtype=np.int16),
            )
        return contributions

    return compute_contributions
