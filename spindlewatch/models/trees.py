"""Tree ensembles as NumPy arrays, for use on Arrow batches inside tasks.

An ensemble is one array of nodes, its roots first and children after their parents. A row goes to ``left`` if its
feature is at most the threshold, else to ``left + 1``. A leaf points to itself and has an infinite threshold.
A batch of rows is a matrix with one line per feature.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from spindlewatch.models.boxes import (
    WORD_BITS,
    BoxIndex,
    take_unchecked,
    rank_within_groups,
    split_boxes,
    make_root_boxes,
)
from spindlewatch.schema import FEATURES

NODE = np.dtype(
    [
        ("tree", "i4"),
        ("level", "i2"),
        ("feature", "i2"),
        ("threshold", "f8"),
        ("left", "i8"),
        ("cover", "i8"),
        ("value", "f8"),
    ]
)

# A node as the model_trees table stores it. Leaves have feature -1.
STORED_NODE = pa.struct(
    {
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "cover": pa.int64(),
        "leaf_value": pa.float64(),
    }
)

# Rows walk down a few trees at a time, so that the nodes stay in the processor's cache.
_TRAVERSAL_ROWS = 10_000
_TRAVERSAL_BATCH_SIZE = 20_000
_STEPS_PER_CHECK = 3
# A walk reads one number per node. From the lowest bit up it holds the feature, a counter that overflows when a
# bin above the threshold is added, and the left child, which the overflow turns into the right one.
_FEATURE_BITS = 4
_CHILD_SHIFT = 32

BatchFunction = Callable[[np.ndarray], np.ndarray]


def is_leaf(nodes: np.ndarray) -> np.ndarray:
    """Per node, whether it is a leaf."""
    return nodes["left"] == np.arange(len(nodes))


def count_trees(nodes: np.ndarray) -> int:
    """The number of roots."""
    return int(np.count_nonzero(nodes["level"] == 0))


def select_nodes(nodes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The ensemble of the nodes at ascending positions. A node whose children are left out becomes a leaf."""
    chosen = nodes.take(positions)
    renumbered = np.full(len(nodes), -1, np.int32)
    renumbered[positions] = np.arange(len(positions))
    left = renumbered[chosen["left"]]
    chosen["left"], chosen["threshold"][left < 0] = (
        np.where(left < 0, np.arange(len(positions)), left),
        np.inf,
    )
    return chosen


def build_node_array(roots: np.ndarray, linked: Mapping[str, np.ndarray]) -> np.ndarray:
    """The ensemble below ``roots``, from the fields of ``STORED_NODE`` for nodes in any order."""
    levels, trees = [roots], [np.arange(len(roots))]
    while (inner := linked["feature"][levels[-1]] >= 0).any():
        parents = levels[-1][inner]
        levels.append(
            np.column_stack(
                [linked["left_child"][parents], linked["right_child"][parents]]
            ).ravel()
        )
        trees.append(trees[-1][inner].repeat(2))
        if sum(map(len, levels)) > len(linked["feature"]):
            raise ValueError("A tree reaches one of its nodes twice.")
    order = np.concatenate(levels)
    inner = linked["feature"][order] >= 0

    nodes = np.zeros(len(order), NODE)
    nodes["tree"] = np.concatenate(trees)
    nodes["level"] = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    nodes["feature"] = np.where(inner, linked["feature"][order], 0)
    nodes["threshold"] = np.where(inner, linked["threshold"][order], np.inf)
    nodes["left"] = np.where(
        inner, len(roots) + 2 * (np.cumsum(inner) - 1), np.arange(len(order))
    )
    nodes["cover"], nodes["value"] = linked["cover"][order], linked["leaf_value"][order]
    return nodes


def deserialize_trees(trees: pa.ListArray) -> np.ndarray:
    """Read stored trees: each a list of nodes that starts with its root."""
    flat = trees.flatten()
    sizes = trees.value_lengths().to_numpy()
    roots = np.cumsum(sizes) - sizes
    linked = {field.name: flat.field(field.name).to_numpy() for field in STORED_NODE}
    for side in ("left_child", "right_child"):
        linked[side] = linked[side] + roots.repeat(sizes)
    return build_node_array(roots, linked)


def serialize_trees(nodes: np.ndarray) -> pa.ListArray:
    """The inverse of ``from_stored``."""
    order = np.argsort(nodes["tree"], kind="stable")
    position = np.empty(len(nodes), int)
    position[order] = rank_within_groups(nodes["tree"][order])
    leaf = is_leaf(nodes)
    left = position[nodes["left"]]
    columns = {
        "feature": np.where(leaf, -1, nodes["feature"]),
        "threshold": np.where(leaf, 0.0, nodes["threshold"]),
        "left_child": np.where(leaf, -1, left),
        "right_child": np.where(leaf, -1, left + 1),
        "cover": nodes["cover"],
        "leaf_value": np.where(leaf, nodes["value"], 0.0),
    }
    arrays = [pa.array(columns[field.name][order], field.type) for field in STORED_NODE]
    offsets = np.cumsum([0, *np.bincount(nodes["tree"])], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(arrays, fields=list(STORED_NODE))
    )


def features_to_matrix(features: pa.StructArray) -> np.ndarray:
    """A batch of feature structs as a matrix; nulls become NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in features.flatten()]
    )


def _split_bins(
    nodes: np.ndarray, splits: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Each feature's distinct thresholds among some splits, and per node the place of its own there, or -1."""
    edges, bins = [], np.full(len(nodes), -1)
    features = nodes["feature"][splits]
    thresholds = nodes["threshold"][splits]
    for feature in range(len(FEATURES)):
        own = np.flatnonzero(features == feature)
        edges.append(np.unique(thresholds[own]))
        bins[splits[own]] = np.searchsorted(edges[-1], thresholds[own])
    return edges, bins


class _TreeTraverser:
    """Walks rows from some ``starts`` down to the leaves. It numbers the nodes anew, tree after tree."""

    def __init__(self, nodes: np.ndarray, starts: np.ndarray):
        self._edges, bins = _split_bins(nodes, np.flatnonzero(~is_leaf(nodes)))
        self._positions = np.argsort(nodes["tree"], kind="stable")
        numbers = np.empty(len(nodes), np.int64)
        numbers[self._positions] = np.arange(len(nodes))
        counters = np.where(
            bins < 0, 0, (1 << _CHILD_SHIFT) - ((bins + 1) << _FEATURE_BITS)
        )
        self._steps = (
            (numbers[nodes["left"]] << _CHILD_SHIFT) + counters + nodes["feature"]
        )[self._positions]
        self._starts = numbers[starts]

    def leaves(self, matrix: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """By row and tree, the leaf below the start with the given number."""
        bins = (
            np.column_stack(list(map(np.searchsorted, self._edges, matrix))).ravel()
            << _FEATURE_BITS
        )
        bins = bins.astype(np.min_scalar_type(bins.max()))
        at_once = max(1, _TRAVERSAL_BATCH_SIZE // len(starts))
        first_bins = np.tile(np.arange(len(starts)) * len(matrix), at_once)
        reached = take_unchecked(self._starts, starts.T)
        for first in range(0, len(reached), at_once):
            ends = reached[first : first + at_once].ravel()
            at = ends
            walking = np.arange(len(ends))
            first_bin = first_bins[: len(ends)]
            while len(at):
                for _ in range(_STEPS_PER_CHECK):
                    before, at = at, take_unchecked(self._steps, at)
                    at += take_unchecked(
                        bins, first_bin + (at & ((1 << _FEATURE_BITS) - 1))
                    )
                    at >>= _CHILD_SHIFT
                moved = np.flatnonzero(at != before)
                ends[walking] = at
                at = take_unchecked(at, moved)
                walking = take_unchecked(walking, moved)
                first_bin = take_unchecked(first_bin, moved)
            ends[:] = take_unchecked(self._positions, ends)
        return reached.T


class LeafFinder:
    """Finds the leaves that rows reach.

    The 63 splits of each tree that most training rows passed are decided at once by a ``BoxIndex``. The
    rows that are not in a leaf by then walk the rest of the way.
    """

    def __init__(self, nodes: np.ndarray):
        self._left = nodes["left"].copy()
        self._feature = nodes["feature"].astype(np.intp)
        is_inner = ~is_leaf(nodes)

        inner = np.flatnonzero(is_inner)
        inner = inner[np.lexsort((-nodes["cover"][inner], nodes["tree"][inner]))]
        self._edges, split_bins = _split_bins(
            nodes, inner[rank_within_groups(nodes["tree"][inner]) < WORD_BITS - 1]
        )

        bin_counts = [len(edges) + 1 for edges in self._edges]
        exits, boxes = self._below(
            make_root_boxes(count_trees(nodes), bin_counts), split_bins
        )
        by_tree = np.argsort(nodes["tree"][exits], kind="stable")
        self._exits = exits[by_tree]
        self._index = BoxIndex(boxes[by_tree], nodes["tree"][self._exits], bin_counts)
        self._walker = (
            _TreeTraverser(nodes, self._exits) if is_inner[self._exits].any() else None
        )

    def _below(
        self, root_boxes: np.ndarray, split_bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The nodes right below the splits that have a bin, and their boxes."""
        at = np.arange(len(root_boxes))
        boxes = root_boxes
        exits = []
        exit_boxes = []
        while len(at):
            indexed = split_bins[at] >= 0
            exits.append(at[~indexed])
            exit_boxes.append(boxes[~indexed])
            at = at[indexed]
            boxes = split_boxes(boxes[indexed], self._feature[at], split_bins[at])
            at = (self._left[at, None] + (0, 1)).ravel()
        return np.concatenate(exits), np.concatenate(exit_boxes)

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For one chunk of the batch after the other, the leaves by row and tree."""
        for start in range(0, matrix.shape[1], _TRAVERSAL_ROWS):
            lines = matrix[:, start : start + _TRAVERSAL_ROWS]
            placed = (
                boxes
                for _, boxes in self._index.place(
                    np.stack(list(map(np.searchsorted, self._edges, lines)))
                )
            )
            if self._walker:
                yield self._walker.leaves(lines, np.concatenate(list(placed)))
            else:
                yield from (take_unchecked(self._exits, boxes) for boxes in placed)


def leaf_sums(nodes: np.ndarray) -> BatchFunction:
    """Sum each row's leaf values, always in the same order, so that equal leaves give equal sums."""
    finder = LeafFinder(nodes)
    values = nodes["value"].copy()

    def of_batch(matrix: np.ndarray) -> np.ndarray:
        by_row = (
            np.ascontiguousarray(values[leaves]) for leaves in finder.leaves(matrix)
        )
        return np.concatenate([[], *(reached.sum(axis=1) for reached in by_row)])

    return of_batch
