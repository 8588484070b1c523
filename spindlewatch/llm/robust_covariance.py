"""Fit minimum covariance determinant (MCD) estimates for many cohorts at once, without sampling.

The estimate is the mean and covariance of the half of a cohort with the smallest covariance determinant. It is
approximated by concentration steps (Rousseeuw and Van Driessen, 1999): refitting on the half closest to the current
estimate never increases the determinant. Each step aggregates moments by cohort and narrow distance bin (``shell``),
so a cohort's rows are never sorted or collected; only its few hundred bins are shuffled to a single task.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, lit, log, median, rint

from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.reshape import alias_columns

_ESTIMATE_SCHEMA = "cohort string, centre array<double>, whitening array<double>, log_det double, gain double"
_SHELLS_PER_E_FOLD = 32
# Iteration stops when no cohort's determinant decreases by more than this fraction.
_TOLERANCE = 0.001


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of the ``vector`` column from the estimate in the same row."""
    terms = [
        " + ".join(
            f"whitening[{row * n_features + col}] * (vector[{col}] - centre[{col}])"
            for col in range(row + 1)
        )
        for row in range(n_features)
    ]
    return F.expr(" + ".join(f"pow({term}, 2)" for term in terms))


def _consistency_factor(n_features: int) -> float:
    """Return the ratio of the covariance of Gaussian data to that of its central half."""
    radius = np.linspace(0, math.sqrt(n_features) + 10, 20_000)
    density = radius ** (n_features - 1) * np.exp(-(radius**2) / 2)
    is_central = np.cumsum(density) <= density.sum() / 2
    return n_features / np.average(radius[is_central] ** 2, weights=density[is_central])


def _concentration_step(
    bins: pa.Table, ridge: np.ndarray, correction: float
) -> pa.Table:
    """Refit one cohort's estimate on its closest half. The distance bin at the cutoff is weighted proportionally."""
    bins = bins.sort_by("shell")
    n_features = len(ridge)
    counts = bins["size"].to_numpy()
    support_size = min(counts.sum(), (counts.sum() + n_features + 1) // 2)
    weights = np.clip((support_size - (counts.cumsum() - counts)) / counts, 0, 1)
    centre, products = np.split(
        weights @ np.array(bins["moments"].to_pylist()) / support_size, [n_features]
    )

    second_moments = np.zeros((n_features, n_features))
    second_moments[np.triu_indices(n_features)] = second_moments.T[
        np.triu_indices(n_features)
    ] = products
    cholesky_factor = np.linalg.cholesky(
        correction * (second_moments - np.outer(centre, centre)) + ridge
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    estimate = {
        "centre": [centre],
        "whitening": [np.linalg.inv(cholesky_factor).ravel()],
        "log_det": [log_det],
    }
    return pa.table(
        {
            "cohort": bins["cohort"][:1],
            **estimate,
            "gain": [bins["log_det"][0].as_py() - log_det],
        }
    )


def _initial_median_estimates(
    samples: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Initialize estimates from medians, rounding to a tenth of ``min_stddevs`` to limit the aggregation state."""
    step_sizes = [stddev / 10 for stddev in min_stddevs]
    medians = [
        median(rint(F.col("vector")[i] / step)) * step
        for i, step in enumerate(step_sizes)
    ]
    whitening = np.diag(1 / np.array(min_stddevs)).ravel().tolist()
    centres = samples.groupBy("cohort").agg(array(*medians).alias("centre"))
    return centres.withColumns(
        {"whitening": lit(whitening), "log_det": lit(math.inf), "gain": lit(math.inf)}
    )


def fit_robust_covariance(
    samples: DataFrame,
    min_stddevs: Sequence[float],
    correlations: Mapping[tuple[int, int], float] | None = None,
) -> Lookup:
    """Estimate each cohort's ``centre``, ``log_det`` and ``whitening`` matrix from (``cohort``, ``vector``) rows.

    The squared ``min_stddevs`` are added to the variances as ridge regularization; otherwise a feature that is
    constant in the central half would make every other value infinitely distant. The ridge is diagonal except for
    the index pairs in ``correlations``. A converged cohort is not updated again, so its estimate does not depend
    on the other cohorts.
    """
    n_features = len(min_stddevs)
    ridge = np.diag(np.square(min_stddevs))
    correction = _consistency_factor(n_features)
    for (i, j), correlation in (correlations or {}).items():
        ridge[i, j] = ridge[j, i] = correlation * min_stddevs[i] * min_stddevs[j]

    def update_estimate(bins: pa.Table) -> pa.Table:
        return _concentration_step(bins, ridge, correction)

    feature_exprs = [f"vector[{index}]" for index in range(n_features)]
    moment_exprs = [
        *feature_exprs,
        *map(" * ".join, combinations_with_replacement(feature_exprs, 2)),
    ]
    moments = alias_columns(
        size="count(*)",
        moments=array(*(F.expr(f"sum({expr})") for expr in moment_exprs)),
    )
    distance_bin = floor(
        log(squared_distance(n_features) + 1e-3) * _SHELLS_PER_E_FOLD
    ).alias("shell")

    estimates = Lookup(_initial_median_estimates(samples, min_stddevs), ["cohort"])
    is_improving = F.col("gain") > _TOLERANCE
    while not estimates.rows.filter(is_improving).isEmpty():
        bins = (
            estimates.attach_to(samples)
            .filter(is_improving)
            .groupBy("cohort", "log_det", distance_bin)
            .agg(*moments)
        )
        updated = bins.groupBy("cohort").applyInArrow(update_estimate, _ESTIMATE_SCHEMA)
        estimates = Lookup(
            updated.unionByName(estimates.rows.filter(~is_improving)).hint("rebalance"),
            ["cohort"],
        )
    return estimates
