"""Pivot-based Jaccard similarity join (Jacox and Samet, "Metric space similarity joins", 2008).

A region is a unit of work: join its ``homes`` (assigned sets) with its ``guests`` (replicated sets) and, if ``inner``
is set, self-join its homes. Pivots partition a region into Voronoi cells. A home is assigned to the cell of its
nearest pivot, and sets are replicated to other cells where the triangle inequality cannot rule out a match. Each cell
is itself a region, and every candidate pair belongs to exactly one cell. This module runs within a single task;
``region_join`` uses the same partitioning to split regions that are too large for one task.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

MAX_PIVOTS = 16

_LEAF_PAIRS = 64
# Maximum number of elements in any matrix that a task builds.
_MATRIX_CELLS = 500_000
# Tolerance added to each window, so that floating-point error can add a guest but never drop one.
_ROUNDING = 1e-9


class Region(NamedTuple):
    """A partition of the join. ``homes`` and ``guests`` are indices into a list of sets."""

    homes: np.ndarray
    guests: np.ndarray
    inner: bool

    @property
    def members(self) -> np.ndarray:
        """The home indices followed by the guest indices."""
        return np.concatenate([self.homes, self.guests])

    @property
    def pairs(self) -> int:
        """The number of candidate pairs in the region."""
        return len(self.homes) * len(self.guests) + self.inner * math.comb(
            len(self.homes), 2
        )

    def around(self, core: np.ndarray) -> tuple["Region", "Region", "Region"]:
        """Split into one region for the pairs within ``core`` and two for the remaining pairs."""
        core_homes = np.intersect1d(self.homes, core)
        core_guests = np.intersect1d(self.guests, core)
        remainder_guests = (
            np.concatenate([self.guests, core_homes]) if self.inner else self.guests
        )
        return (
            Region(core_homes, core_guests, self.inner),
            Region(np.setdiff1d(self.homes, core), remainder_guests, self.inner),
            Region(np.setdiff1d(self.guests, core), core_homes, False),
        )


class SetSpace:
    """A collection of non-empty sets, where two sets match if their Jaccard similarity is >= ``percent`` / 100."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self._sets, self._percent = sets, percent
        self._sizes = np.array(list(map(len, sets)), np.int64)
        self._reach = 1 - percent / 100

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying incidence matrices of the shared elements."""
        members, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
        sides = inverse[: len(left)], inverse[len(left) :]
        rows = np.repeat(np.arange(len(members)), self._sizes[members])
        elements, distinct = pd.factorize(
            np.concatenate([self._sets[member] for member in members])
        )
        is_shared = np.bincount(elements) > 1
        for side in sides:
            is_shared &= (
                np.bincount(elements[np.isin(rows, side)], minlength=len(distinct)) > 0
            )
        rows = rows[is_shared[elements]]
        columns = (is_shared.cumsum() - 1)[elements[is_shared[elements]]]

        intersection = np.zeros((len(left), len(right)), np.int64)
        n_shared = is_shared.sum()
        block_size = max(1, _MATRIX_CELLS // len(members))
        for start in range(0, n_shared, block_size):
            incidence = np.zeros(
                (len(members), min(block_size, n_shared - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + block_size)
            incidence[rows[in_block], columns[in_block] - start] = 1
            intersection += (incidence[sides[0]] @ incidence[sides[1]].T).astype(
                np.int32
            )
        np.copyto(intersection, self._sizes[right], where=left[:, None] == right)
        return intersection, self._sizes[left, None] + self._sizes[right] - intersection

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection, union = self.overlaps(left, right)
        return 1 - intersection / union

    def near(self, pivot: int, members: np.ndarray, percent: float) -> np.ndarray:
        """Return the members whose Jaccard similarity to the pivot is at least ``percent`` / 100."""
        intersection, union = self.overlaps(members, np.array([pivot]))
        return members[(100 * intersection >= percent * union)[:, 0]]

    def choose_pivots(self, candidates: np.ndarray) -> np.ndarray:
        """Select pivots greedily, most central candidate first.

        Candidates within twice the distance threshold of a selected pivot are skipped, because each pivot's
        window would cover both cells.
        """
        distances = self._distances(candidates, candidates)
        selected = []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[candidate, selected] > 2 * self._reach).all():
                selected.append(candidate)
        return candidates[selected]

    def cells(self, region: Region, pivots: np.ndarray) -> list[Region]:
        """Partition a region into one cell per pivot, plus a final outlier cell for sets far from every pivot.

        If x has a match in the cell of p, then d(x, p) <= d(x, nearest pivot) + 2 * reach, where reach is the
        distance threshold. Unrelated texts are at distance 1 from every pivot and would fall in every window, so
        the outlier cell acts as a virtual pivot at a fixed distance from every set. To avoid duplicate pairs,
        homes are only replicated to lower-numbered cells.
        """
        members = region.members
        distances = np.column_stack(
            [
                self._distances(members, pivots),
                np.full(len(members), (1 - self._reach) / 2),
            ]
        )
        nearest = distances.argmin(axis=1)
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True) + 2 * self._reach + _ROUNDING
        )
        is_home = np.arange(len(members)) < len(region.homes)
        cells = []
        for cell, in_cell_window in enumerate(in_window.T):
            is_guest = in_cell_window & (~is_home | (nearest > cell) & region.inner)
            cells.append(
                Region(
                    members[is_home & (nearest == cell)],
                    members[is_guest],
                    region.inner,
                )
            )
        return cells

    def links(self, region: Region) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every matching pair in a region exactly once, as batches of left and right indices."""
        if not region.pairs:
            return
        stride = math.ceil(
            len(region.homes) / min(MAX_PIVOTS, math.isqrt(len(region.homes)))
        )
        for cell in self.cells(region, self.choose_pivots(region.homes[::stride])):
            if _LEAF_PAIRS < cell.pairs <= region.pairs * 3 / 4:
                yield from self.links(cell)
            elif cell.pairs:
                yield from self._compare(cell)

    def _compare(self, region: Region) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        block_size = max(1, _MATRIX_CELLS // len(region.members))
        for start in range(0, len(region.homes), block_size):
            homes = region.homes[start : start + block_size]
            candidates = region.members[start:] if region.inner else region.guests
            intersection, union = self.overlaps(homes, candidates)
            is_match = 100 * intersection >= self._percent * union
            left, right = np.nonzero(np.triu(is_match, 1) if region.inner else is_match)
            yield homes[left], candidates[right]


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update connected component ``labels`` in place with new edges. Each label is its component's smallest index."""
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
