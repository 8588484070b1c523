"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from spindlewatch.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, shuffle_partitions
from spindlewatch.sources.storage import materialize, stored_bytes

# Keys ranked below this cutoff are too infrequent to dominate a task. They are still joined, just not salted.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 50


class Lookup:
    """A typically small lookup table, such as per-group statistics, to join to a large DataFrame.

    The table is materialized once and its size measured. If small enough, it is broadcast to avoid a shuffle;
    otherwise the join falls back to ``join_skewed``.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        self.rows = materialize(rows)
        self.keys = list(join_keys)
        self.is_small = stored_bytes(self.rows) <= MAX_BROADCAST_BYTES.of(
            rows.sparkSession
        )

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to this table with an inner, left or anti join."""
        if self.is_small:
            return rows.join(broadcast(self.rows), self.keys, how)
        return join_skewed(rows, self.rows, self.keys, how)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a large lookup with few rows per key, using a salted inner, left or anti join.

    Hot keys are detected from a sample of ``rows``, which affects only the partitioning, never the result.
    Their rows are salted and their lookup rows replicated for every salt value. The salt comes from the input
    partition ID, which spreads even identical rows and is deterministic across task retries.
    Adaptive query execution cannot handle the skew when the lookup is itself an aggregate on the join key.
    """
    key_hash = xxhash64(*join_keys)
    hot_key_threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    sample_counts = (
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = sample_counts.filter(
        col("count") >= hot_key_threshold * fraction
    ).orderBy(desc("count"))
    hot_hashes = [row.key_hash for row in hot_keys.take(_MAX_HOT_KEYS)]
    if not hot_hashes:
        return rows.join(lookup, list(join_keys), how)

    num_salts = when(
        key_hash.isin(hot_hashes), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
