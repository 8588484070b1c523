"""Plan shuffle partitioning from a small sample of keys. Sampling affects only load balancing, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spindlewatch.session import HOT_KEY_ROWS, MAX_TASK_ROWS
from spindlewatch.sources.storage import materialize

# A key ranked below this cutoff holds at most 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Enough to estimate the row count of a hot key or a task to within about 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Salt buckets are much smaller than a task, since several may hash to the same partition.
_SAMPLED_ROWS_PER_PART = _SAMPLED_ROWS_PER_HOT_KEY // 10


class KeySample:
    """An estimate of the row distribution over ``keys``, sampled in one scan."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot_key_rows = min(
            HOT_KEY_ROWS.of(rows.sparkSession), MAX_TASK_ROWS.of(rows.sparkSession)
        )
        self._fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / self._hot_key_rows)
        self._sampled = materialize(rows.select(*keys).sample(self._fraction, seed=0))

    def size(self) -> int:
        """Estimate the total row count."""
        return round(self._sampled.count() / self._fraction)

    def is_hot(self) -> Column:
        """Return whether a row's key is too frequent for a single task; never null."""
        key_hash = xxhash64(*self._keys)
        counts = self._sampled.groupBy(key_hash.alias("key_hash")).count()
        hot_keys = counts.filter(
            col("count") >= self._hot_key_rows * self._fraction
        ).orderBy(desc("count"))
        return key_hash.isin([row.key_hash for row in hot_keys.take(_MAX_HOT_KEYS)])

    def with_part_no(
        self, rows: DataFrame, output_col: str, key: str, salt_source: Column
    ) -> DataFrame:
        """Split each frequent ``key`` value into salt buckets by the numeric ``salt_source``; other rows get null."""
        salt_counts = self._sampled.groupBy(key).agg(
            expr(f"count(*) DIV {_SAMPLED_ROWS_PER_PART} AS _parts")
        )
        top_keys = (
            salt_counts.filter("_parts > 1")
            .orderBy(desc("_parts"), key)
            .limit(_MAX_HOT_KEYS)
        )
        return (
            rows.join(broadcast(top_keys), key, "left")
            .withColumn(output_col, pmod(salt_source, "_parts"))
            .drop("_parts")
        )

    def with_range_no(
        self, rows: DataFrame, output_col: str, num_ranges: int
    ) -> DataFrame:
        """Split the sorted keys into ``num_ranges`` of similar row count and add each row's zero-based range ID.

        Unlike with ``repartitionByRange``, the ID is known before the shuffle, so windows over it do not reshuffle.
        """
        key = struct(*self._keys)
        partitioned = self._sampled.repartitionByRange(
            num_ranges, *self._keys
        ).withColumn(output_col, spark_partition_id())
        max_keys = partitioned.groupBy(output_col).agg(F.max(key).alias("last_key"))
        sorted_bounds = max_keys.agg(sort_array(collect_list("last_key")).alias("ends"))
        # Spark does not guarantee how many partitions the sample fills, so pick evenly spaced bounds among them.
        bounds_expr = f"transform(sequence(1, {num_ranges - 1}), n -> get(ends, int((1L * n * size(ends) - 1) DIV {num_ranges})))"
        bounds = materialize(sorted_bounds.selectExpr(bounds_expr)).scalar()
        # Binary search for the number of upper bounds less than the key.
        rows = rows.withColumn(output_col, lit(0))
        range_id = col(output_col)
        for step in (2**power for power in reversed(range(num_ranges.bit_length()))):
            rows = rows.withColumn(
                output_col,
                when(get(bounds, range_id + step - 1) < key, range_id + step).otherwise(
                    range_id
                ),
            )
        return rows
