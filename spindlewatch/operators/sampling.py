"""Random splits, folds and samples determined by row values and the seed, regardless of storage layout."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from spindlewatch.functions.quality import is_labelled
from spindlewatch.operators.reshape import with_columns
from spindlewatch.schema import LABEL
from spindlewatch.session import shuffle_partitions
from spindlewatch.sources.storage import store

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

DRAW = "draw"
_DRAW_BITS = 62
_BITS_PER_SCAN = 13
_COPIES_PER_TASK = 100_000

# Capped because a sample is numbered in a single task and then broadcast.
MAX_SAMPLE_ROWS = 100_000


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash a row's values. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    return xxhash64(*columns, *map(isnull, columns))


def with_draws(
    df: DataFrame, seed: int = SEED, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Add ``draw``, a uniform 62-bit hash of the seed, the row and its index among its duplicates.

    Duplicate rows are counted and then exploded again, so each copy gets its own draw without a window
    over the group. Very large groups are split across multiple tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    # Re-aliasing the columns keeps the union's own aliases above the shuffle, so both branches can reuse the exchange.
    small_groups = (
        counts_df.filter(f"_copies <= {copies_per_task}")
        .toDF(*counts_df.columns)
        .selectExpr("*", "0L AS _first")
    )
    large_groups = (
        counts_df.filter(f"_copies > {copies_per_task}")
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {copies_per_task})) AS _first"
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_no = expr(
        f"explode(sequence(_first, least(_first + {copies_per_task}, _copies) - 1))"
    )
    draw = shiftrightunsigned(
        xxhash64(lit(seed), _row_hash(df.columns), "_copy"), 64 - _DRAW_BITS
    )
    return (
        small_groups.unionByName(large_groups)
        .withColumn("_copy", copy_no)
        .select(*df.columns, draw.alias(DRAW))
    )


def sample_rows(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows (or all, if there are fewer) without replacement, numbered by ``sample_no``.

    Only the row hashes are shuffled to find the lowest draws. A second scan fetches the matching rows.
    """
    if not 0 <= size <= MAX_SAMPLE_ROWS:
        raise ValueError(
            f"A sample holds 0 to {MAX_SAMPLE_ROWS} rows; use stratify for a larger share."
        )
    hashed_df = df.withColumn("_fingerprint", _row_hash(df.columns))
    lowest_draws = (
        with_draws(hashed_df.select("_fingerprint"), seed).orderBy(DRAW).limit(size)
    )
    sample_keys = lowest_draws.withColumn(
        "sample_no", row_number().over(Window.orderBy(DRAW))
    )
    matched_df = hashed_df.join(
        broadcast(sample_keys), "_fingerprint", "left_semi"
    ).dropDuplicates(["_fingerprint"])
    return matched_df.join(broadcast(sample_keys), "_fingerprint").select(
        "sample_no", *df.columns
    )


@dataclass
class _CutPointSearch:
    """Search state for the draw threshold that has a given number of a class's rows below it."""

    label: int
    rows_to_pass: int
    draw: int = 0

    def advance(self, buckets: list[tuple[int, int]], bits: int) -> None:
        """Skip whole buckets of width ``2**bits``, stopping at the start of the one containing the cut point."""
        for start, row_count in (
            bucket for bucket in buckets if bucket[0] >= self.draw
        ):
            if row_count > self.rows_to_pass:
                self.draw = start
                return
            self.rows_to_pass -= row_count
            self.draw = start + (1 << bits)


def _count_draws(draws_df: DataFrame, bits: int) -> dict[int, list[tuple[int, int]]]:
    """Return each class's histogram of draws as ascending (start, row count) buckets of width ``2**bits``."""
    counts = draws_df.groupBy(LABEL, shiftright(DRAW, bits)).count().toArrow()
    buckets = defaultdict(list)
    for label, bucket, row_count in sorted(zip(*counts.to_pydict().values())):
        buckets[label].append((bucket << bits, row_count))
    return buckets


def _find_cut_points(
    draws_df: DataFrame,
    cuts: Sequence[_CutPointSearch],
    buckets: dict[int, list[tuple[int, int]]],
    bits: int,
) -> None:
    """Advance ``cuts`` in place through ``buckets``, then recurse into finer buckets around each cut point.

    No input rows are shuffled or sorted, at most 8,192 counts per cut point are collected, and a trillion rows take
    about four scans. Only a 62-bit hash collision exactly at a cut point could leave it one row short.
    """
    for cut in cuts:
        cut.advance(buckets[cut.label], bits)
    if bits > 0 and (cuts := [cut for cut in cuts if cut.rows_to_pass > 0]):
        bucket_filter = " OR ".join(
            f"{LABEL} = {cut.label} AND shiftright({DRAW}, {bits}) = {cut.draw >> bits}"
            for cut in cuts
        )
        next_bits = max(0, bits - _BITS_PER_SCAN)
        _find_cut_points(
            draws_df,
            cuts,
            _count_draws(draws_df.filter(bucket_filter), next_bits),
            next_bits,
        )


def holdout_sizes(
    normals: int, failures: int, test_share: float | Fraction = TEST_SHARE
) -> tuple[int, int]:
    """Return the test set's normal and failure counts, rounding the total up and the failures to the nearest row."""
    total = normals + failures
    test_rows = math.ceil(Fraction(str(test_share)) * total)
    test_failures = (2 * test_rows * failures + total) // (2 * total) if total else 0
    return test_rows - test_failures, test_failures


@dataclass(frozen=True)
class Split:
    """A train/test split of labelled rows with ``draw``, ``split_name`` and ``fold_no`` (null for test rows)."""

    rows: DataFrame
    train_normals: int
    train_failures: int
    folds: int
    seed: int
    test_share: float

    @property
    def fold_counts(self) -> list[tuple[int, ...]]:
        """The normal and failure counts of each fold."""
        sizes = (self.train_normals, self.train_failures)
        folds = self.folds
        return [
            tuple(size * (fold + 1) // folds - size * fold // folds for size in sizes)
            for fold in range(folds)
        ]

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(col("split_name") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(col("split_name") == "test")


def stratify(
    df: DataFrame,
    test_share: float | Fraction = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = SEED,
) -> Split:
    """Hold out a test set with exact class counts and assign the remaining rows to equal stratified folds.

    Within each class, rows are assigned in draw order: first to the test set, then to each fold in turn.
    Unlabelled rows are dropped.
    """
    if not 0 <= test_share < 1 or folds < 1:
        raise ValueError("test_share must lie in [0, 1) and folds must be at least 1")
    draws_df = store(with_draws(df.filter(is_labelled()), seed))
    bits = _DRAW_BITS - _BITS_PER_SCAN
    buckets = _count_draws(draws_df, bits)
    class_sizes = [
        sum(row_count for _, row_count in buckets[label]) for label in (0, 1)
    ]
    test_sizes = holdout_sizes(*class_sizes, test_share)
    train_sizes = [
        class_size - test_size for class_size, test_size in zip(class_sizes, test_sizes)
    ]
    cuts = [
        _CutPointSearch(label, test_sizes[label] + train_sizes[label] * fold // folds)
        for label in (0, 1)
        for fold in range(folds)
    ]
    _find_cut_points(draws_df, cuts, buckets, bits)

    cuts_passed = " + ".join(
        f"int({LABEL} = {cut.label} AND {DRAW} >= {cut.draw})" for cut in cuts
    )
    split_df = with_columns(
        draws_df,
        split_name=f"if({cuts_passed} = 0, 'test', 'train')",
        fold_no=f"nullif({cuts_passed}, 0) - 1",
    )
    return Split(split_df, *train_sizes, folds=folds, seed=seed, test_share=test_share)
