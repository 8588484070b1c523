"""Classifier evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.models.deployed import load_booster, load_forest
from spindlewatch.models.ensemble import FAILURE_BOOSTER, FAILURE_FOREST, TreeClassifier
from spindlewatch.operators import evaluation
from spindlewatch.operators.preparation import trainable_rows
from spindlewatch.operators.reshape import repartition_small_scan, fill_missing_keys
from spindlewatch.operators.scoring import prediction_log
from spindlewatch.plans.steps import publish_comparison
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.tables import read_predictions, read_telemetry


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the logged classifiers by F1 and select the one to deploy.

    Writes ``model_comparison`` as CSV and as nested JSON.
    """
    metrics = evaluation.Ranking(read_predictions(spark, data_dir)).metrics()
    return publish_comparison(metrics, OutputFolder(spark, output_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, with macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.confusion(read_predictions(spark, data_dir))
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vertices of each model's exact ROC curve."""
    return evaluation.Ranking(read_predictions(spark, data_dir)).roc_points()


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return evaluation.Ranking(
        read_predictions(spark, data_dir)
    ).precision_recall_points()


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision without sorting the prediction log."""
    return evaluation.approximate_areas(read_predictions(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed failures and false alarms at thresholds from 5% to 95%, flagging the best by F1."""
    return evaluation.threshold_sweep(read_predictions(spark, data_dir))


def metrics_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's metrics by product type."""
    return evaluation.metrics_by_product_type(
        read_predictions(spark, data_dir), read_telemetry(spark, data_dir)
    )


def recall_by_failure_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's recall by failure mode."""
    return evaluation.recall_by_failure_mode(
        read_predictions(spark, data_dir), read_telemetry(spark, data_dir)
    )


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed failure rates in each risk tier."""
    return evaluation.risk_tier_outcomes(read_predictions(spark, data_dir))


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the saved random forest and gradient-boosted models on every complete, labelled reading."""
    path = model_dir or data_dir
    forest, booster = run_concurrently(
        spark, lambda: load_forest(spark, path), lambda: load_booster(spark, path)
    )
    models = {
        FAILURE_FOREST: TreeClassifier(forest),
        FAILURE_BOOSTER: TreeClassifier(booster),
    }
    history = repartition_small_scan(trainable_rows(read_telemetry(spark, data_dir)))
    metrics = evaluation.Ranking(
        prediction_log(history, models), len(models) * history.count()
    ).metrics()
    return (
        fill_missing_keys(metrics, "model_name", models)
        .fillna({"roc_auc": 0.5})
        .fillna(0)
    )
