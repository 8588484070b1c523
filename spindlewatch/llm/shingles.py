"""Compute word shingle sets for texts, represented as sorted arrays of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spindlewatch.llm.words import lengths_to_bounds, list_parent_indices, split_words

# 2 ** 64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's shingles of ``shingle_size`` words, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    # Zero-pad after each text so that a short text's shingle does not include words from the next one.
    starts = words.bounds + np.arange(len(words.bounds)) * shingle_size
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[
        np.arange(len(words.codes)) + list_parent_indices(words.bounds) * shingle_size
    ] = word_hashes[words.codes]

    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return [
        _distinct(hashes[start : start + count].view(np.int64))
        for start, count in zip(starts, n_shingles)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit hash of each set."""
    return pa.array(map(xxh3_128_digest, sets), pa.binary())


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert the sets to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_bounds(list(map(len, sets))),
        np.concatenate([np.zeros(0, np.int64), *sets]),
    )
