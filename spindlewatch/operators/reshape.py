"""Helpers for aliasing columns, reshaping between wide and long formats, and repartitioning."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    named_struct,
    rank,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlewatch.functions.numeric import as_column
from spindlewatch.operators.key_sample import KeySample
from spindlewatch.session import shuffle_partitions, tasks_for
from spindlewatch.sources.storage import materialize

# Column holding the index of the key range that a row belongs to.
SLICE = "_slice"


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each Column or SQL expression with its keyword name, for use in ``select`` or ``agg``."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def with_columns(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns like ``withColumns``, accepting Columns or SQL expressions."""
    return rows.withColumns({name: as_column(value) for name, value in columns.items()})


def make_struct(**fields: Column | str | float | None) -> Column:
    """Build a struct from named fields, treating non-Column values as literals."""
    return named_struct(*(lit(part) for field in fields.items() for part in field))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode a fixed list of structs into one row per struct."""
    return inline(array(*structs))


def projection_barrier(columns: Mapping[str, Column]) -> Column:
    """Project expensive columns through a generator so the optimiser cannot inline them into downstream filters."""
    return explode_structs([make_struct(**columns)])


def aggregate_to_rows(
    rows: DataFrame, agg_structs: Iterable[Column], keys: Iterable[str] = ()
) -> DataFrame:
    """Compute structs of aggregates in a single scan, then explode them into one row per struct."""
    return (
        rows.groupBy(*keys)
        .agg(array(*agg_structs).alias("records"))
        .select(*keys, inline("records"))
    )


def unpivot_values(
    rows: DataFrame, columns: Mapping[str, Column], key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null ``value``, with the source column's name in the ``key`` column."""
    wide_df = rows.select(*keep, *alias_columns(**columns))
    return wide_df.unpivot(list(keep), list(columns), key, "value").where(
        "value IS NOT NULL"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def fill_missing_keys(summary: DataFrame, key: str, values: Iterable[str]) -> DataFrame:
    """Add a null-filled row for each expected key missing from a summary that has at most one row per key."""
    all_keys_df = create_small_df(
        summary.sparkSession, zip(values), f"{key} string"
    ).coalesce(1)
    return all_keys_df.join(broadcast(summary), key, "left")


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate the rows of a fixed-size summary into a single map for a nested report."""
    return map_from_entries(sort_array(collect_list(struct(key, value))))


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned_df.agg(
        *alias_columns(
            **{name: f"first(`{name}`, true)" for name in unioned_df.columns}
        )
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.select().rdd.getNumPartitions() < parallelism
        else df
    )


def bounded_partition_count(spark: SparkSession, size: int) -> int:
    """Return the partition count ``repartition_bounded`` uses for ``size`` rows, or 0 if it skips the shuffle."""
    num_tasks = tasks_for(spark, size)
    return (
        0 if num_tasks == 1 else max(num_tasks, spark.sparkContext.defaultParallelism)
    )


def repartition_bounded(
    rows: DataFrame, size: int, keys: Sequence[str] = (), task_no: str | None = None
) -> DataFrame:
    """Repartition ``size`` rows into partitions of bounded size, for work that holds a partition in memory.

    Spark sizes partitions by compressed bytes, so they can grow to many millions of rows. Rows are hash-partitioned
    by ``keys`` (all columns by default), unless ``task_no`` names a column holding the partition ID.
    Small inputs are returned unchanged.
    """
    if not (num_tasks := bounded_partition_count(rows.sparkSession, size)):
        return rows
    return (
        rows.repartitionById(num_tasks, task_no)
        if task_no
        else rows.repartition(num_tasks, *(keys or rows.columns))
    )


def count_by(
    rows: DataFrame, size: int, keys: Sequence[str], **conditions: str
) -> DataFrame:
    """Count the rows matching each condition by ``keys``, in bounded partitions. The last key is high-cardinality.

    ``size`` is the input row count. Large inputs are shuffled once into ``bounded_partition_count`` key ranges,
    indexed by ``SLICE`` in the result. Hot keys are pre-aggregated to avoid partition skew.
    """
    if not (num_ranges := bounded_partition_count(rows.sparkSession, size)):
        return rows.groupBy(*keys).agg(
            *alias_columns(
                **{name: f"count_if({cond})" for name, cond in conditions.items()}
            )
        )
    flags = {name: f"if({cond}, 1L, 0L)" for name, cond in conditions.items()}
    flags_df = materialize(rows.select(*keys, *alias_columns(**flags)))
    sums = {name: F.sum(name) for name in conditions}
    sample = KeySample(flags_df, keys)
    is_hot = sample.is_hot()
    partial_counts = flags_df.where(~is_hot).union(
        flags_df.where(is_hot).groupBy(*keys).agg(*alias_columns(**sums))
    )
    partitioned_df = repartition_bounded(
        sample.with_range_no(partial_counts, SLICE, num_ranges), size, task_no=SLICE
    )

    # Aggregate with a window: it needs no hash table and shares its sort with the windows that rank the counts.
    ordered_window = Window.partitionBy(SLICE, *keys[:-1]).orderBy(keys[-1])
    same_key_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    counts = {name: total.over(same_key_window) for name, total in sums.items()}
    is_first = row_number().over(ordered_window) == rank().over(ordered_window)
    return (
        with_columns(partitioned_df, **counts, _is_first=is_first)
        .where("_is_first")
        .drop("_is_first")
    )


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce a scan so the number of sketches to merge scales with cluster size rather than data size."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )
