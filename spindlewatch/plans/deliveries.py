"""End-to-end jobs that ingest telemetry exports, then audit the stored tables or retrain the classifier."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from spindlewatch.functions.numeric import round_even
from spindlewatch.models.deployed import CLASSIFIER, load_classifier
from spindlewatch.models.forest import MAX_FOREST_ROWS, fit_forest
from spindlewatch.models.training_set import TrainingSet
from spindlewatch.operators import evaluation
from spindlewatch.operators.reshape import alias_columns, create_small_df
from spindlewatch.operators.scoring import prediction_log
from spindlewatch.plans import audit, ingest
from spindlewatch.plans.steps import split_telemetry
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import qualify_path
from spindlewatch.streaming import exports

PROMOTION_REPORT = "promotion"

_PROMOTION_SCHEMA = (
    "candidate string, train_rows bigint, test_rows bigint, test_failures bigint, "
    "tn bigint, fp bigint, fn bigint, tp bigint, f1_score double, roc_auc double, selected boolean"
)


def store_and_audit_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exports into one table and stream them into another, then read back and audit each table.

    The ``merged`` and ``streamed`` directories each contain a table and its ``data_quality_report``. Either can be
    used as the ``data_dir`` of any job that reads telemetry.
    """
    output = OutputFolder(spark, output_dir)

    def ingest_and_audit(name: str, ingest_job: Callable[..., DataFrame]) -> DataFrame:
        target_dir = f"{output.path}/{name}"
        ingest_job(spark, data_dir, target_dir)
        return audit.audit_telemetry(spark, target_dir, target_dir).select(
            lit(name).alias("stored_table"), "*"
        )

    merged_audit, streamed_audit = run_concurrently(
        spark,
        lambda: ingest_and_audit("merged", ingest.upsert_telemetry_exports),
        lambda: ingest_and_audit("streamed", exports.stream_ingest_exports),
    )
    return merged_audit.union(streamed_audit)


def promote_retrained_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_forest_rows: int = MAX_FOREST_ROWS,
) -> DataFrame:
    """Upsert all exports into the history, retrain the forest and promote it if it outperforms the deployed model.

    Both are evaluated on the same test set, and an F1 tie keeps the deployed model. Writes ``stored_telemetry``, the
    ``promotion`` report and the selected ``failure_classifier``. The comparison is skipped if either class is missing.
    """
    output = OutputFolder(spark, output_dir)
    model_dir = model_dir or data_dir
    if qualify_path(spark, model_dir) == qualify_path(spark, output.model_dir):
        raise ValueError(
            "The deployed models must stay as they are; choose another output folder."
        )
    deployed = load_classifier(spark, model_dir)
    ingest.upsert_telemetry_exports(spark, data_dir, output.path)
    split = split_telemetry(spark, output.path)
    if not split.train_normals or not split.train_failures:
        return output.write_report(
            PROMOTION_REPORT, create_small_df(spark, [], _PROMOTION_SCHEMA)
        )

    models = {
        "deployed": deployed,
        "retrained": fit_forest(
            TrainingSet.of(split), max_rows=max_forest_rows
        ).classifier,
    }
    metrics_df = evaluation.Ranking(
        prediction_log(split.test, models), len(models) * split.test.count()
    ).metrics()
    comparison_df = metrics_df.select(
        *alias_columns(
            candidate="model_name",
            train_rows=f"{split.train_normals + split.train_failures}L",
            test_rows="tn + fp + fn + tp",
            test_failures="fn + tp",
        ),
        *evaluation.CONFUSION,
        *alias_columns(
            f1_score=round_even("f1_score", 4), roc_auc=round_even("roc_auc", 4)
        ),
    )
    is_best = (
        row_number().over(
            Window.orderBy(desc("f1_score"), col("candidate") != "deployed")
        )
        == 1
    )
    report = output.write_report(
        PROMOTION_REPORT, comparison_df.withColumn("selected", is_best)
    )
    output.write_model(CLASSIFIER, models[report.filter("selected").first().candidate])
    return report
