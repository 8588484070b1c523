"""Outlier detection with an isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Outliers take fewer random splits to isolate than normal readings. Each tree needs only a small sample, so trees
are fitted in parallel tasks. Scores and the exact cutoff are then computed over the full dataset.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spindlewatch.functions.physics import numeric_features
from spindlewatch.models.ensemble import (
    OUTLIER_FOREST,
    TREES_SCHEMA,
    EnsembleStage,
    ModelConstants,
    TreeEnsemble,
)
from spindlewatch.models.persistence import PersistableStage
from spindlewatch.models.trees import STORED_NODE
from spindlewatch.operators.anomalies import (
    CONTAMINATION,
    calibrate,
    validate_contamination,
    filter_finite_scores,
    anomaly_columns,
)
from spindlewatch.operators.reshape import make_struct, repartition_small_scan
from spindlewatch.operators.sampling import MAX_SAMPLE_ROWS, SEED, sample_rows
from spindlewatch.schema import (
    ENGINEERED_FEATURES,
    NUMERIC_FEATURES,
    SENSORS,
    TYPE_FEATURES,
    require_columns,
)
from spindlewatch.sources.storage import scratch_scope, store

_CALIBRATION = ("cutoff", "score_min", "score_max")


def expected_path_length(num_rows: int) -> float:
    """Return the average number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def grow_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Grow a tree by randomly splitting ``sample``, with depth limited to log2 of its size, rounded up.

    ``sample`` has one column per numeric feature. The returned nodes follow the ``STORED_NODE`` schema,
    and each leaf's value is its expected path length.
    """
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    nodes, queue = [], [(sample, 0)]
    for subset, depth in queue:
        mins = subset.min(axis=0)
        maxs = subset.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            nodes.append(
                (
                    -1,
                    0.0,
                    -1,
                    -1,
                    len(subset),
                    depth + expected_path_length(len(subset)),
                )
            )
            continue
        feature_idx = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        threshold = (1 - fraction) * mins[feature_idx] + fraction * maxs[feature_idx]
        if not mins[feature_idx] <= threshold < maxs[feature_idx]:
            threshold = mins[feature_idx]
        nodes.append(
            (
                len(TYPE_FEATURES) + feature_idx,
                threshold,
                len(queue),
                len(queue) + 1,
                len(subset),
                0.0,
            )
        )
        goes_left = subset[:, feature_idx] <= threshold
        queue += [(subset[goes_left], depth + 1), (subset[~goes_left], depth + 1)]
    return nodes


def _sample_rows_per_tree(
    df: DataFrame, num_rows: int, tree_ids: range, sample_size: int, seed: int
) -> DataFrame:
    """Assign each ``tree_id`` a slice of ``sample_size`` rows from a shared sample, indexed by ``place``.

    Sampling is hash-based, so the trees do not depend on row order or partitioning.
    """
    if len(tree_ids) > 1 and len(tree_ids) * sample_size > MAX_SAMPLE_ROWS:
        halves = tree_ids[: len(tree_ids) // 2], tree_ids[len(tree_ids) // 2 :]
        return DataFrame.union(
            *(
                _sample_rows_per_tree(df, num_rows, half, sample_size, seed)
                for half in halves
            )
        )
    num_sampled = min(num_rows, len(tree_ids) * sample_size)
    assignments_df = df.sparkSession.range(len(tree_ids) * sample_size).selectExpr(
        f"{tree_ids.start} + id DIV {sample_size} AS tree_id",
        f"id % {sample_size} AS place",
        f"(id DIV {sample_size} * {num_sampled} DIV {len(tree_ids)} + id % {sample_size}) % {num_sampled} + 1 AS sample_no",
    )
    return assignments_df.join(
        sample_rows(df, num_sampled, seed + tree_ids.start), "sample_no"
    )


def _with_numeric_features(df: DataFrame) -> DataFrame:
    """Add ``features`` with the type features zeroed. Engineered features are computed only if not in the input."""
    require_columns(df, SENSORS, "outlier input")
    precomputed = {
        name: col(name).cast("double")
        for name in ENGINEERED_FEATURES
        if name in df.columns
    }
    return df.withColumn(
        "features",
        make_struct(
            **dict.fromkeys(TYPE_FEATURES, 0.0), **numeric_features() | precomputed
        ),
    )


class OutlierDetector(EnsembleStage):
    """Adds ``raw_score``, ``is_anomaly``, ``anomaly_label`` and the unrounded ``anomaly_score``.

    The cutoff and score range are fixed at fit time, so each row is scored independently of the others.
    """

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        """Add only ``raw_score``, which does not depend on the calibration."""
        return self.ensemble.with_score(_with_numeric_features(df), "raw_score").drop(
            "features"
        )

    def calibration(self) -> dict[str, Column]:
        """Return the cutoff and score range as literal columns."""
        return {
            name: lit(getattr(self.ensemble.constants, name)).cast("double")
            for name in _CALIBRATION
        }

    def calibrated(
        self, scored_df: DataFrame, contamination: float
    ) -> "OutlierDetector":
        """Return a detector with the same trees, calibrated to flag a ``contamination`` fraction of the raw scores."""
        finite_scores_df = filter_finite_scores(scored_df).withColumn(
            "detector", lit(OUTLIER_FOREST)
        )
        stats = calibrate(finite_scores_df, contamination).first()
        return OutlierDetector(
            self.ensemble.with_constants(
                **{name: stats and stats[name] for name in _CALIBRATION}
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_raw_score(dataset).withColumns(
            anomaly_columns(**self.calibration())
        )


class IsolationForest(Estimator, PersistableStage):
    """Fits an ``OutlierDetector`` on the nine numeric features. Type, label and failure mode columns are ignored."""

    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    sampleSize = Param(
        Params._dummy(), "sampleSize", "rows per tree", TypeConverters.toInt
    )
    contamination = Param(
        Params._dummy(),
        "contamination",
        "share of rows to flag",
        TypeConverters.toFloat,
    )
    seed = Param(
        Params._dummy(), "seed", "seed of samples and splits", TypeConverters.toInt
    )

    def __init__(
        self,
        *,
        numTrees: int = 150,
        sampleSize: int = 256,
        contamination: float = CONTAMINATION,
        seed: int = SEED,
    ):
        super().__init__()
        self._set(
            numTrees=numTrees,
            sampleSize=sampleSize,
            contamination=validate_contamination(contamination),
            seed=seed,
        )

    def _fit(self, dataset: DataFrame) -> OutlierDetector:
        detector = OutlierDetector(self._grow(dataset))
        with scratch_scope():
            scores_df = store(
                detector.with_raw_score(repartition_small_scan(dataset)).select(
                    "raw_score"
                )
            )
            return detector.calibrated(scores_df, self.getOrDefault("contamination"))

    def _grow(self, df: DataFrame) -> TreeEnsemble:
        num_trees, sample_size, seed = (
            self.getOrDefault(name) for name in ("numTrees", "sampleSize", "seed")
        )
        features_df = (
            _with_numeric_features(df)
            .select("features.*")
            .select(*NUMERIC_FEATURES)
            .dropna()
        )
        num_rows = max(1, features_df.count())
        sample_size = min(sample_size, num_rows)

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree_id"][0].as_py()
            sorted_sample = sample.sort_by("place")
            matrix = np.column_stack(
                [sorted_sample[name].to_numpy() for name in NUMERIC_FEATURES]
            )
            nodes = grow_isolation_tree(matrix, np.random.default_rng([seed, tree_id]))
            return pa.table(
                {
                    "tree_id": [tree_id],
                    "nodes": pa.array([nodes], pa.list_(STORED_NODE)),
                }
            )

        spark = df.sparkSession
        samples_df = _sample_rows_per_tree(
            features_df, num_rows, range(num_trees), sample_size, seed
        )
        by_tree = samples_df.repartition(
            min(num_trees, spark.sparkContext.defaultParallelism), "tree_id"
        ).groupBy("tree_id")
        fitted_trees = (
            by_tree.applyInArrow(fit_tree, TREES_SCHEMA).toArrow().sort_by("tree_id")
        )
        constants = ModelConstants(
            OUTLIER_FOREST, path_norm=max(expected_path_length(sample_size), 1.0)
        )
        return TreeEnsemble.of(spark, constants, fitted_trees["nodes"].combine_chunks())
