"""Bloom filter cascade for exact set membership tests over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the universe,
the third stores the second level's false positives among the members, and so on until a level has none
(Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of consecutive levels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, explode, expr
from xxhash import xxh3_128_digest

from spindlewatch.llm.words import lengths_to_bounds
from spindlewatch.sources.storage import materialize

# Enough for about 60 million member keys in a universe of one trillion.
MAX_CASCADE_BYTES = 256 << 20

# Each later level costs another pass, so target a false positive rate of 1/16 instead of the space-optimal 1/2.
_LATER_LEVEL_PROBES = 4


def _positions(keys: pa.Array, depth: int, probes: int, n_bits: int) -> np.ndarray:
    """Return each key's bit positions. Each level rehashes the key with its own seed, so collisions do not persist."""
    digests = b"".join(
        xxh3_128_digest(key, depth) for key in keys.cast(pa.large_binary()).to_pylist()
    )
    start, step = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return (
        (start[:, None] + (step[:, None] | 1) * np.arange(probes, dtype=np.uint64))
        % n_bits
    ).astype(np.int64)


def _count_levels_passed(levels: Sequence[Broadcast], keys: pa.Array) -> np.ndarray:
    """Count the consecutive levels each key passes. Each level is a broadcast ``(depth, probes, bitmap)`` tuple."""
    encoded = keys.dictionary_encode()
    pass_counts = np.zeros(len(encoded.dictionary), np.int64)
    active_indices = np.arange(len(encoded.dictionary))
    for depth, probes, bitmap in (level.value for level in levels):
        positions = _positions(
            encoded.dictionary.take(active_indices), depth, probes, 8 * len(bitmap)
        )
        active_indices = active_indices[
            (bitmap[positions >> 3] >> (positions & 7) & 1).all(axis=1)
        ]
        pass_counts[active_indices] += 1
    return pass_counts[encoded.indices.to_numpy()]


def _filter_by_level(keys_df: DataFrame, level: Broadcast) -> DataFrame:
    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(_count_levels_passed([level], keys) == 1)

    return keys_df.filter(might_contain("key"))


def _build_level(
    keys_df: DataFrame, depth: int, probes: int, n_words: int
) -> Broadcast:
    @arrow_udf("array<long>")
    def hash_to_positions(keys: pa.Array) -> pa.Array:
        positions = _positions(keys, depth, probes, 64 * n_words)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * probes, positions.ravel()
        )

    bits_df = keys_df.select(explode(hash_to_positions("key")).alias("bit"))
    words_df = bits_df.groupBy(expr("bit DIV 64 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    words_table = words_df.toArrow()
    bitmap = np.zeros(n_words, "<i8")
    bitmap[words_table["word"].to_numpy()] = words_table["bits"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(
        (depth, probes, bitmap.view(np.uint8))
    )


@dataclass(frozen=True)
class BloomCascade:
    """Membership filter that is exact for its members and universe; other keys may be false positives."""

    levels: tuple[Broadcast, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "BloomCascade":
        """Build a cascade. Both DataFrames need a non-null string ``key`` column, which may contain duplicates.

        The first level is sized to yield about as many false positives as there are members, so the cascade grows
        linearly with the member count and only logarithmically with the universe. Raises ``ValueError`` before
        collecting a level that would push the total size over ``max_bytes``.
        """
        included_df = materialize(members_df.select("key").distinct())
        excluded_df = universe_df.select("key")
        universe_size = excluded_df.agg(approx_count_distinct("key")).first()[0]
        levels, total_bytes = [], 0
        while n_keys := included_df.count():
            probes = (
                _LATER_LEVEL_PROBES
                if levels
                else math.ceil(math.log2(2 + universe_size / n_keys))
            )
            n_words = math.ceil(n_keys * probes / math.log(2) / 64)
            if (total_bytes := total_bytes + 8 * n_words) > max_bytes:
                raise ValueError(
                    f"The cascade needs more than {max_bytes} bytes; raise max_bytes or split the list"
                )
            levels.append(_build_level(included_df, len(levels), probes, n_words))
            positives_df = _filter_by_level(excluded_df, levels[-1])
            included_df, excluded_df = (
                materialize(positives_df.distinct().subtract(included_df)),
                included_df,
            )
        return cls(tuple(levels))

    def listed_among(self, keys: Column) -> Column:
        """Filter a non-null array of keys to the members, preserving order. Requires no join or shuffle."""
        levels = self.levels

        @arrow_udf("array<string>")
        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            is_member = _count_levels_passed(levels, flat_keys) % 2 == 1
            offsets = lengths_to_bounds(is_member)[
                lengths_to_bounds(pc.list_value_length(key_lists).to_numpy())
            ]
            return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_member))

        return filter_members(keys)
