"""Bitmask index for assigning rows to tree nodes without traversing the tree.

Each node is a box, defined by one bin range per feature. A tree's nodes are packed into machine words, one bit each.
A lookup table per feature maps each bin to the bitmask of boxes containing it, so twelve lookups and ANDs locate
a row among 64 nodes (based on Lucchese et al., 2015).
"""

from collections.abc import Iterator, Sequence

import numpy as np

WORD_BITS = 64

# Process rows in chunks small enough for their bitmasks to fit in the CPU cache.
_WORDS_PER_CHUNK = 30_000


def take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without NumPy's slow bounds check. The indices must be valid."""
    return table.take(indices, axis=0, mode="wrap")


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def make_root_boxes(count: int, bin_counts: Sequence[int]) -> np.ndarray:
    """Create boxes spanning all bins. Each box stores a half-open ``[start, stop)`` bin range per feature."""
    return np.tile([(0, num_bins) for num_bins in bin_counts], (count, 1, 1))


def split_boxes(
    boxes: np.ndarray, features: np.ndarray, last_left_bins: np.ndarray
) -> np.ndarray:
    """Split each box on one feature, returning its left child followed by its right child."""
    children = boxes.repeat(2, axis=0)
    box_idx = np.arange(len(boxes))
    split_bins = np.clip(
        last_left_bins + 1, boxes[box_idx, features, 0], boxes[box_idx, features, 1]
    )
    children[2 * box_idx, features, 1] = children[2 * box_idx + 1, features, 0] = (
        split_bins
    )
    return children


class BoxIndex:
    """Assigns binned rows to ``boxes``, which must be sorted by tree and disjoint within each tree.

    Each bitmask word represents consecutive boxes of one tree, starting at its ``first_box`` entry. Words use
    the smallest integer type needed for the largest tree.
    """

    def __init__(
        self, boxes: np.ndarray, tree_ids: np.ndarray, bin_counts: Sequence[int]
    ):
        bit_idx = rank_within_groups(tree_ids) % WORD_BITS
        word_idx = np.cumsum(bit_idx == 0) - 1
        word_dtype = np.min_scalar_type(1 << int(bit_idx.max()))
        masks = 1 << bit_idx.astype(word_dtype)
        self.first_box = np.flatnonzero(bit_idx == 0)
        self._tables = []
        for bin_ranges, num_bins in zip(
            boxes.astype(np.intp).swapaxes(0, 1), bin_counts
        ):
            table = np.zeros((num_bins + 1, len(self.first_box)), word_dtype)
            np.add.at(
                table.ravel(), bin_ranges[:, 0] * table.shape[1] + word_idx, masks
            )
            np.subtract.at(
                table.ravel(), bin_ranges[:, 1] * table.shape[1] + word_idx, masks
            )
            self._tables.append(table.cumsum(axis=0, dtype=word_dtype))

    def place(self, bins: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and matching box indices, with shape (rows, words)."""
        chunk_size = max(1, _WORDS_PER_CHUNK // len(self.first_box))
        for row_slice in (
            slice(start, start + chunk_size)
            for start in range(0, bins.shape[1], chunk_size)
        ):
            masks = take_unchecked(self._tables[0], bins[0, row_slice])
            for table, feature_bins in zip(self._tables[1:], bins[1:, row_slice]):
                masks &= take_unchecked(table, feature_bins)
            yield row_slice, self.first_box + np.bitwise_count(masks - 1)
