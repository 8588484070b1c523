"""Deployed tree ensembles, each stored as one row in ``saved_models`` and one row per tree in ``model_trees``."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.util import MLReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, zip_with

from spindlewatch.functions.numeric import sigmoid
from spindlewatch.models.persistence import PersistableStage
from spindlewatch.models.preprocessing import PreprocessorModel
from spindlewatch.models.shapley import expected_sum, shapley_sums
from spindlewatch.models.trees import (
    BatchFunction,
    features_to_matrix,
    deserialize_trees,
    leaf_sums,
    serialize_trees,
)
from spindlewatch.operators.reshape import create_small_df
from spindlewatch.session import run_concurrently
from spindlewatch.sources.storage import exists, store

# The model name also determines how leaf values are converted to a score.
FAILURE_FOREST = "failure_forest"
FAILURE_BOOSTER = "failure_booster"
OUTLIER_FOREST = "outlier_forest"

# About 170 MB of nodes. Larger ensembles are split into parts, each requiring one pass over the data.
MAX_BROADCAST_NODES = 1 << 22
# Count each tree as at least this many nodes to account for the lookup tables that tasks build from it.
_MIN_TREE_NODES = MAX_BROADCAST_NODES // 256
# Trees are serialized into the tasks that write them, and Spark limits task size.
_TREES_PER_TASK = 16

_CONSTANTS_SCHEMA = "model_name string, intercept double, path_norm double, cutoff double, score_min double, score_max double"
TREES_SCHEMA = (
    "tree_id bigint, nodes array<struct<feature int, threshold double, left_child int, right_child int, "
    "cover bigint, leaf_value double>>"
)

Kernel = Callable[[np.ndarray], BatchFunction]


class ModelNotFoundError(FileNotFoundError):
    """Raised when a saved model cannot be found at the expected path."""


@dataclass(frozen=True)
class ModelConstants:
    """A row of ``saved_models``. Scores strictly above ``cutoff`` are flagged."""

    model_name: str
    intercept: float = 0.0
    path_norm: float = 1.0
    cutoff: float | None = 0.5
    score_min: float | None = 0.0
    score_max: float | None = 1.0


def _part_ranges(
    tree_sizes: Iterable[tuple[int, int]], max_nodes: int
) -> list[list[int]]:
    """Return the inclusive tree ID range of each broadcast part, given (tree ID, node count) pairs sorted by ID."""
    ranges, remaining_capacity = [], 0
    for tree_id, num_nodes in tree_sizes:
        num_nodes = max(num_nodes, _MIN_TREE_NODES)
        if num_nodes > remaining_capacity:
            ranges.append([tree_id, tree_id])
            remaining_capacity = max_nodes
        ranges[-1][1] = tree_id
        remaining_capacity -= num_nodes
    return ranges


def _read_model_table(
    spark: SparkSession, path: str, schema: str, model_name: str | None
) -> DataFrame:
    if not exists(spark, path):
        raise ModelNotFoundError(
            f"Cannot load {model_name or 'a model'}: {path} does not exist"
        )
    df = spark.read.schema(schema).parquet(path)
    return df.filter(col("model_name") == model_name) if model_name else df


def _apply_kernel(kernel: Kernel, part: Broadcast, per_feature: bool) -> Column:
    """Apply a kernel to ``features`` using one broadcast part's trees. Rows with any null feature return null."""

    @arrow_udf("array<double>" if per_feature else "double")
    def evaluate_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evaluate_batch = kernel(part.value)
        for batch in batches:
            matrix = features_to_matrix(batch)
            result = evaluate_batch(matrix)
            null_mask = np.isnan(matrix).any(axis=0)
            if per_feature:
                offsets = np.arange(len(null_mask) + 1, dtype=np.int32) * len(matrix)
                yield pa.ListArray.from_arrays(
                    offsets, result.ravel(), mask=pa.array(null_mask)
                )
            else:
                yield pa.array(result, mask=null_mask)

    return evaluate_trees("features")


@dataclass(frozen=True)
class TreeEnsemble:
    """Computes scores and feature contributions from a ``features`` struct column without a shuffle.

    The trees are broadcast in size-limited ``parts``.
    """

    constants: ModelConstants
    tree_count: int
    parts: tuple[Broadcast, ...]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        constants: ModelConstants,
        trees: pa.ListArray,
        max_nodes: int = MAX_BROADCAST_NODES,
    ) -> "TreeEnsemble":
        """Build an ensemble from newly fitted trees in serialized form."""
        ranges = _part_ranges(enumerate(trees.value_lengths().to_pylist()), max_nodes)
        parts = (
            deserialize_trees(trees[first_id : last_id + 1])
            for first_id, last_id in ranges
        )
        return cls(
            constants, len(trees), tuple(map(spark.sparkContext.broadcast, parts))
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        model_name: str | None = None,
        max_nodes: int = MAX_BROADCAST_NODES,
    ) -> "TreeEnsemble":
        """Load a model from ``saved_models`` and ``model_trees``. The name is optional if only one model is saved."""
        models_df = _read_model_table(
            spark, f"{model_dir}/saved_models.parquet", _CONSTANTS_SCHEMA, model_name
        )
        trees_df = _read_model_table(
            spark,
            f"{model_dir}/model_trees.parquet",
            f"model_name string, {TREES_SCHEMA}",
            model_name,
        )
        constants, tree_sizes = run_concurrently(
            spark,
            models_df.first,
            trees_df.selectExpr("tree_id", "size(nodes)").collect,
        )
        if constants is None or not tree_sizes:
            raise ModelNotFoundError(
                f"Cannot load {model_name or 'a model'}: it is not saved in {model_dir}"
            )

        def broadcast_part(first_id: int, last_id: int) -> Broadcast:
            table = (
                trees_df.filter(f"tree_id BETWEEN {first_id} AND {last_id}")
                .toArrow()
                .sort_by("tree_id")
            )
            return spark.sparkContext.broadcast(
                deserialize_trees(table["nodes"].combine_chunks())
            )

        parts = tuple(
            broadcast_part(first_id, last_id)
            for first_id, last_id in _part_ranges(sorted(tree_sizes), max_nodes)
        )
        return cls(ModelConstants(*constants), len(tree_sizes), parts)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to the ``saved_models`` and ``model_trees`` tables, which must not already exist."""
        constants_df = create_small_df(
            spark, [astuple(self.constants)], _CONSTANTS_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: constants_df.write.parquet(f"{model_dir}/saved_models.parquet"),
            lambda: self._write_trees(spark, f"{model_dir}/model_trees.parquet"),
        )

    def with_constants(self, **changes: float | None) -> "TreeEnsemble":
        """Return a copy with the same trees and the given constants replaced."""
        return replace(self, constants=replace(self.constants, **changes))

    def with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a score column: a failure probability or an outlier score, depending on the model type."""
        leaf_sum = col(output_col)
        constants = self.constants
        num_trees = max(self.tree_count, 1)
        if constants.model_name == FAILURE_BOOSTER:
            score = sigmoid(constants.intercept + leaf_sum)
        elif constants.model_name == OUTLIER_FOREST:
            score = F.pow(2.0, leaf_sum / -num_trees / constants.path_norm)
        else:
            score = leaf_sum / num_trees
        return self._with_sum(df, output_col, leaf_sums).withColumn(output_col, score)

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``contributions``: each feature's exact Shapley value for the sum of leaf values."""
        return self._with_sum(df, "contributions", shapley_sums, per_feature=True)

    def base_value(self) -> float:
        """Return the expected margin with no features known. Adding a row's contributions gives its margin."""
        return self.constants.intercept + sum(
            expected_sum(part.value) for part in self.parts
        )

    def _write_trees(self, spark: SparkSession, path: str) -> None:
        first_id = 1
        model_name_col = lit(self.constants.model_name).alias("model_name")
        for part in self.parts:
            trees = serialize_trees(part.value)
            table = pa.table(
                {"tree_id": np.arange(len(trees)) + first_id, "nodes": trees}
            )
            trees_df = spark.createDataFrame(
                pa.Table.from_batches(table.to_batches(_TREES_PER_TASK)), TREES_SCHEMA
            )
            trees_df.select("tree_id", model_name_col, "nodes").write.parquet(
                path, mode="append"
            )
            first_id += len(trees)

    def _with_sum(
        self, df: DataFrame, output_col: str, kernel: Kernel, per_feature: bool = False
    ) -> DataFrame:
        """Add the kernel's scalar or per-feature output summed over all parts, or null if there are no trees."""
        if not self.parts:
            return df.withColumn(
                output_col, lit(None).cast("array<double>" if per_feature else "double")
            )
        first_sum, *remaining_sums = (
            _apply_kernel(kernel, part, per_feature) for part in self.parts
        )
        df = df.withColumn(output_col, first_sum)
        for partial_sum in remaining_sums:
            df = df if df.isStreaming else store(df)
            total = (
                zip_with(output_col, partial_sum, lambda a, b: a + b)
                if per_feature
                else col(output_col) + partial_sum
            )
            df = df.withColumn(output_col, total)
        return df


class _EnsembleReader(MLReader):
    def __init__(self, stage_class: type["EnsembleStage"]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> "EnsembleStage":
        return self._stage_class(TreeEnsemble.load(self.sparkSession, path))


class EnsembleStage(Model, PersistableStage):
    """Spark ML stage wrapping a ``TreeEnsemble``. Its save path is also a valid deployed model directory."""

    def __init__(self, ensemble: TreeEnsemble):
        super().__init__()
        self.ensemble = ensemble

    def save_tables(self, spark: SparkSession, path: str) -> None:
        self.ensemble.save(spark, path)

    @classmethod
    def read(cls) -> MLReader:
        return _EnsembleReader(cls)


class TreeClassifier(EnsembleStage):
    """Adds the unrounded failure ``probability`` and ``predicted_failure``, computed from the six raw inputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.ensemble.with_score(
            PreprocessorModel().transform(dataset), "probability"
        ).drop("features")
        exceeds_cutoff = col("probability") > self.ensemble.constants.cutoff
        return scored_df.withColumn("predicted_failure", exceeds_cutoff.cast("int"))
