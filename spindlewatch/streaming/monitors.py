"""Streaming jobs that maintain running data quality and model quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from spindlewatch.functions import quality
from spindlewatch.operators import evaluation
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.tables import conform_telemetry
from spindlewatch.streaming.runner import upsert_stream, read_stream


def stream_quality_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``quality_counters``: missing values, failures and physics check violations per product type."""
    telemetry = conform_telemetry(
        read_stream(spark, data_dir, "telemetry", files_per_batch)
    )
    type_group = when(quality.is_valid("product_type"), col("product_type")).otherwise(
        "other"
    )
    counters = (
        telemetry.groupBy(type_group.alias("type_group"))
        .agg(*quality.quality_aggregates())
        .withColumn("physics_passed", quality.physics_checks_passed())
    )
    return upsert_stream(
        counters,
        "quality_counters",
        "type_group",
        OutputFolder(spark, output_dir),
        interval,
    )


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``model_monitor``: each classifier's confusion matrix and metrics, updated as labels arrive."""
    model_metrics = (
        read_stream(spark, data_dir, "holdout_scores", files_per_batch)
        .withColumn("judged", evaluation.is_complete_prediction())
        .groupBy("model_name")
        .agg(
            expr("count(*) - count_if(judged) AS skipped_rows"),
            *evaluation.confusion_counts("judged")
        )
        .withColumns(
            evaluation.metric_columns(
                "precision", "recall", "f1_score", "false_alarm_rate"
            )
        )
    )
    return upsert_stream(
        model_metrics,
        "model_monitor",
        "model_name",
        OutputFolder(spark, output_dir),
        interval,
    )
