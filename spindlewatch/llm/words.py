"""Task-level text utilities: size-bounded batch slicing and tokenization into ragged arrays.

A ragged array is a flat array plus offsets (``bounds``): its i-th list spans ``bounds[i]`` to ``bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20 times as much memory as the input text.
_SLICE_BYTES = 2 << 20


def slice_by_size(
    batch: pa.RecordBatch, row_bytes: np.ndarray, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``target_bytes``, given each row's size in bytes."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(row_bytes) // target_bytes)) + 1
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *split_indices, len(batch)])
        if stop > start
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in slices sized by their ``text`` column, which must be non-null.

    Unused memory is released after each slice. Arrow would otherwise retain it, on top of the memory needed
    by NumPy and by later tasks on the same worker.
    """
    for batch in batches:
        for batch_slice in slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch_slice
            pa.default_memory_pool().release_unused()


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list in a ragged array of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat UTF-8 bytes of non-null strings and their bounds."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """Tokenized texts, dictionary-encoded as a ragged array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over the words of each text."""
        return list_sums(word_values.take(self.codes), self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )
