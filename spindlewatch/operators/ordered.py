"""Running sums and lead values within groups of any size.

A regular window sorts a whole group in one task, so group sizes are checked first. If any group is too
large, the rows are range-partitioned into slices, the window functions run per slice, and only one
summary row per slice is shared with the rest of its group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from spindlewatch.operators.reshape import SLICE, alias_columns, with_columns
from spindlewatch.session import MAX_WINDOW_ROWS, shuffle_partitions, tasks_for
from spindlewatch.sources.storage import materialize, stored_bytes

# Lower bound on the checkpoint size of a distinct row, even after compression.
_MIN_ROW_BYTES = 4


def _required_slice_count(materialized: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of slices needed, or 0 if every group fits in one task. Tiny tables skip the group count."""
    spark = materialized.sparkSession
    row_limit = MAX_WINDOW_ROWS.of(spark)
    if stored_bytes(materialized) <= row_limit * _MIN_ROW_BYTES:
        return 0
    max_group_size, total = (
        materialized.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return (
        max(shuffle_partitions(spark), tasks_for(spark, total))
        if total and max_group_size > row_limit
        else 0
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, which must be unique within a group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @staticmethod
    def of(
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_input_slices: int = 0,
    ) -> "OrderedGroups":
        """Materialize ``rows`` and range-partition them into slices if any group is too large for one task.

        Rows that ``count_by`` already partitioned into ``num_input_slices`` are ranked in the tasks that count them.
        """
        if num_input_slices:
            return _SlicedGroups(rows, keys, order, num_input_slices, is_dealt=True)
        materialized = materialize(rows)
        if not (num_slices := _required_slice_count(materialized, keys)):
            return OrderedGroups(materialized, keys, order)
        # Range bounds are sampled, so materialize the slices to give all consumers the same partitioning.
        partitioned = materialized.repartitionByRange(
            num_slices, *keys, *order
        ).sortWithinPartitions(*order)
        return _SlicedGroups(
            materialize(partitioned.withColumn(SLICE, spark_partition_id())),
            keys,
            order,
            num_slices,
        )

    def with_running_sums(self, **exprs: str) -> "OrderedGroups":
        """Add each expression's inclusive running sum as NAME and its group total as NAME_total."""
        running_window = self._over("ROWS UNBOUNDED PRECEDING")
        group_window = self._over(
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        sums = {name: f"sum({expr}) {running_window}" for name, expr in exprs.items()}
        totals = {
            f"{name}_total": f"sum({expr}) {group_window}"
            for name, expr in exprs.items()
        }
        return replace(self, rows=with_columns(self.rows, **sums, **totals))

    def with_neighbours(self, *names: str) -> "OrderedGroups":
        """Add ``is_first`` and each named non-null column's lead value as next_NAME (null on the last row)."""
        lead_exprs = {f"next_{name}": f"lead({name}) {self._over()}" for name in names}
        return replace(
            self,
            rows=with_columns(
                self.rows, is_first=f"row_number() {self._over()} = 1", **lead_exprs
            ),
        )

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"


@dataclass(frozen=True)
class _SlicedGroups(OrderedGroups):
    """Runs each window operation per slice, then over the slice summaries to adjust the partial results."""

    slices: int
    is_dealt: bool = False

    def with_running_sums(self, **exprs: str) -> OrderedGroups:
        partial_results, summaries = self._summaries(
            self._within_slices().with_running_sums(**exprs).rows,
            **{f"_own_{name}": f"sum({expr})" for name, expr in exprs.items()},
        )
        return self._corrected(
            partial_results,
            summaries.with_running_sums(
                **{f"_{name}": f"_own_{name}" for name in exprs}
            ).rows,
            **{name: f"{name} + coalesce(_{name} - _own_{name}, 0)" for name in exprs},
            **{
                f"{name}_total": f"coalesce(_{name}_total, {name}_total)"
                for name in exprs
            },
        )

    def with_neighbours(self, *names: str) -> OrderedGroups:
        partial_results, summaries = self._summaries(
            self._within_slices().with_neighbours(*names).rows,
            **{
                f"_{name}": f"min_by({name}, ({', '.join(self.order)}))"
                for name in names
            },
        )
        return self._corrected(
            partial_results,
            summaries.with_neighbours(
                *(f"_{name}" for name in names)
            ).rows.withColumnRenamed("is_first", "_is_first"),
            is_first="is_first AND coalesce(_is_first, true)",
            **{
                f"next_{name}": f"coalesce(next_{name}, next__{name})" for name in names
            },
        )

    def _within_slices(self) -> OrderedGroups:
        partitioned = (
            self.rows
            if self.is_dealt
            else self.rows.repartitionById(self.slices, SLICE)
        )
        return OrderedGroups(partitioned, [SLICE, *self.keys], self.order)

    def _summaries(
        self, partial_results: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, OrderedGroups]:
        """Return the per-slice window results and one summary row per group and slice."""
        materialized = self.rows
        if self.is_dealt:
            # Checkpointing loses partitioning metadata, so materialize only after applying the window functions.
            materialized = partial_results = materialize(partial_results)
        return partial_results, OrderedGroups(
            materialized.groupBy(*self.keys, SLICE).agg(*alias_columns(**aggregates)),
            self.keys,
            [SLICE],
        )

    def _corrected(
        self, partial_results: DataFrame, summaries: DataFrame, **corrections: str
    ) -> OrderedGroups:
        # Only groups spanning a range boundary need adjusting, so at most two rows per slice are broadcast.
        summaries = summaries.withColumn(
            "_slices", count("*").over(Window.partitionBy(*self.keys))
        )
        join_condition = F.expr(
            " AND ".join(
                f"part.{name} <=> summary.{name}" for name in (SLICE, *self.keys)
            )
        )
        boundary_summaries = broadcast(summaries.filter("_slices > 1").alias("summary"))
        joined = partial_results.alias("part").join(
            boundary_summaries, join_condition, "left"
        )
        columns = {
            name: corrections.get(name, f"part.{name}")
            for name in partial_results.columns
        }
        return replace(
            self, rows=joined.select(*alias_columns(**columns)), is_dealt=False
        )
