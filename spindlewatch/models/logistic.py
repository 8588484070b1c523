"""Logistic regression baselines, fitted with MLlib and scored with a native column expression."""

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from spindlewatch.functions.numeric import sum_columns, sigmoid
from spindlewatch.functions.quality import is_failure
from spindlewatch.models.persistence import PersistableStage
from spindlewatch.models.preprocessing import PreprocessorModel, feature_matrix
from spindlewatch.operators.reshape import (
    projection_barrier,
    repartition_bounded,
    alias_columns,
)
from spindlewatch.schema import FEATURES, INPUTS, LABEL, require_columns
from spindlewatch.session import tasks_for
from spindlewatch.sources.storage import materialize, scratch_scope, store

MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9

# For standardised features, variance below this threshold along an axis is only rounding error.
_MIN_VARIANCE = 1e-9
_PAIRS = np.triu_indices(len(FEATURES))


class LogisticClassifier(Model, PersistableStage):
    """Adds the unrounded failure ``probability`` and ``predicted_failure``, computed from the six raw inputs."""

    scales = Param(
        Params._dummy(), "scales", "mean and deviation of each standardised feature"
    )
    coefficients = Param(
        Params._dummy(), "coefficients", "one per feature", TypeConverters.toListFloat
    )
    intercept = Param(
        Params._dummy(),
        "intercept",
        "the log odds at all zeros",
        TypeConverters.toFloat,
    )
    objective = Param(
        Params._dummy(), "objective", "the minimised sum", TypeConverters.toFloat
    )
    trainingRows = Param(
        Params._dummy(),
        "trainingRows",
        "the number of fitted rows",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def terms(self) -> dict[str, float]:
        """Return the coefficient of each standardised feature, followed by the intercept."""
        return dict(
            zip(FEATURES, self.getOrDefault("coefficients")),
            intercept=self.getOrDefault("intercept"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = PreprocessorModel(scales=self.getOrDefault("scales")).features()
        terms = self.terms()
        margin = terms["intercept"] + sum_columns(
            features[name] * terms[name] for name in FEATURES
        )
        scored_df = require_columns(dataset, INPUTS, "feature input").withColumn(
            "probability", sigmoid(margin)
        )
        return scored_df.withColumn(
            "predicted_failure", (col("probability") > 0.5).cast("int")
        )


def _compute_moments(features_df: DataFrame) -> Row:
    """Compute the row count, failure count, feature sums and sums of pairwise feature products."""
    sums_sql = ", ".join(f"sum({name})" for name in FEATURES)
    products_sql = ", ".join(
        f"sum({FEATURES[i]} * {FEATURES[j]})" for i, j in zip(*_PAIRS)
    )
    agg_exprs = alias_columns(
        rows="count(*)",
        failures=f"sum({LABEL})",
        sums=f"array({sums_sql})",
        products=f"array({products_sql})",
    )
    return features_df.agg(*agg_exprs).first()


def _principal_axes(moments: Row) -> np.ndarray:
    """Return the orthonormal principal axes of the features, one per row."""
    means = np.array(moments.sums) / moments.rows
    covariance = -np.outer(means, means)
    covariance[_PAIRS] += np.array(moments.products) / moments.rows
    variances, axes = np.linalg.eigh(covariance, UPLO="U")
    return axes.T[variances >= min(_MIN_VARIANCE, variances.max())]


def _project_onto_axes(features_df: DataFrame, axes: np.ndarray) -> DataFrame:
    """Project each row onto ``axes`` and assemble the result into a ``features`` vector, keeping the label."""
    projections = {
        f"axis_{axis_idx}": " + ".join(
            f"{name} * {loading}D" for name, loading in zip(FEATURES, axis)
        )
        for axis_idx, axis in enumerate(axes)
    }
    # Separating the rotation from the feature expressions and removing null checks keeps it small enough to JIT-compile.
    non_null_features = projection_barrier(
        {name: coalesce(name, lit(0.0)) for name in FEATURES}
    )
    projected_df = features_df.select(LABEL, non_null_features).select(
        LABEL, *alias_columns(**projections)
    )
    return VectorAssembler(inputCols=list(projections), outputCol="features").transform(
        projected_df
    )


@scratch_scope()
def _repartition_evenly(rows: DataFrame, size: int) -> DataFrame:
    """Materialize rows in partitions of bounded size. Partitioning by row ID avoids skew from duplicate rows.

    The IDs are persisted first so that partition assignment is deterministic across task retries.
    """
    indexed_df = store(rows.withColumn("_row_no", monotonically_increasing_id()))
    return materialize(
        repartition_bounded(indexed_df, size, ["_row_no"]).drop("_row_no")
    )


def fit_logistic(
    rows: DataFrame, scaler: PreprocessorModel, balanced: bool
) -> LogisticClassifier | None:
    """Fit an L2-regularised logistic regression, or return None if either class is missing.

    The objective is the total log loss plus half the sum of squared coefficients. ``rows`` must be labelled
    and have no missing inputs. If ``balanced``, both classes get the same total weight.

    The engineered features are nearly collinear with the sensors, which slows L-BFGS convergence. Fitting on the
    principal components takes about a quarter of the passes, and both loss and penalty are rotation-invariant.
    """
    moments = _compute_moments(feature_matrix(rows, scaler, keep=[LABEL]))
    num_rows = moments.rows
    num_failures = moments.failures
    if not num_failures or num_failures == num_rows:
        return None
    class_size = when(is_failure(), num_failures).otherwise(num_rows - num_failures)
    weight = num_rows / 2 / class_size if balanced else lit(1.0)
    axes = _principal_axes(moments)
    if tasks_for(rows.sparkSession, num_rows) > 1:
        # MLlib caches each partition as dense vectors. It plans its input four times, so materialize to shuffle once.
        rows = _repartition_evenly(rows.select(*INPUTS, LABEL), num_rows)
    train_df = _project_onto_axes(
        feature_matrix(rows, scaler, keep=[LABEL]), axes
    ).withColumn("weight", weight)
    # MLlib divides the loss by the total weight, which equals the row count with or without class balancing.
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(train_df)
    return LogisticClassifier(
        scales=scaler.getOrDefault("scales"),
        coefficients=model.coefficients.toArray() @ axes,
        intercept=model.intercept,
        objective=model.summary.objectiveHistory[-1] * num_rows,
        trainingRows=num_rows,
    )
