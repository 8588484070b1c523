"""Load the models used for scoring from a model directory.

The directory either contains the ``saved_models`` and ``model_trees`` tables, or is the ``models`` directory
published by the training and detection jobs. If both layouts are present, the published models take precedence.
"""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from spindlewatch.models.ensemble import (
    FAILURE_BOOSTER,
    FAILURE_FOREST,
    OUTLIER_FOREST,
    TreeClassifier,
    TreeEnsemble,
)
from spindlewatch.models.isolation import OutlierDetector
from spindlewatch.session import run_concurrently
from spindlewatch.sources.storage import exists

# Subdirectories that jobs publish their models to.
CLASSIFIER = "failure_classifier"
FOREST = "random_forest"
BOOSTER = "boosted_trees"
DETECTOR = "outlier_detector"


def _load_ensemble(
    spark: SparkSession, model_dir: str, published_name: str, model_name: str
) -> TreeEnsemble:
    published_dir = f"{model_dir}/{published_name}"
    return TreeEnsemble.load(
        spark, published_dir if exists(spark, published_dir) else model_dir, model_name
    )


def load_classifier(spark: SparkSession, model_dir: str) -> Transformer:
    """Load the deployed classifier, which adds ``probability`` and ``predicted_failure`` from the six raw inputs."""
    if exists(spark, f"{model_dir}/{CLASSIFIER}"):
        return DefaultParamsReader.loadParamsInstance(
            f"{model_dir}/{CLASSIFIER}", spark
        )
    return TreeClassifier(load_forest(spark, model_dir))


def load_forest(spark: SparkSession, model_dir: str) -> TreeEnsemble:
    """Load the random forest, whether or not it is the deployed classifier."""
    return _load_ensemble(spark, model_dir, FOREST, FAILURE_FOREST)


def load_booster(spark: SparkSession, model_dir: str) -> TreeEnsemble:
    """Load the boosted model, for which prediction explanations are computed."""
    return _load_ensemble(spark, model_dir, BOOSTER, FAILURE_BOOSTER)


def load_detector(spark: SparkSession, model_dir: str) -> OutlierDetector:
    """Load the deployed outlier detector."""
    return OutlierDetector(_load_ensemble(spark, model_dir, DETECTOR, OUTLIER_FOREST))


@dataclass(frozen=True)
class DeployedModels:
    """The classifier and outlier detector used for scoring. Load once and reuse across batches."""

    classifier: Transformer
    detector: OutlierDetector

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeployedModels":
        """Load both models, raising ``ModelNotFoundError`` if either is missing."""
        loaders = (
            lambda: load_classifier(spark, model_dir),
            lambda: load_detector(spark, model_dir),
        )
        return cls(*run_concurrently(spark, *loaders))
