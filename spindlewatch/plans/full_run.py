"""End-to-end analysis pipeline, from CSV exports to scored records."""

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from spindlewatch.models.boosting import BOOST_GRID, BoostSettings
from spindlewatch.models.forest import FOREST_GRID, MAX_FOREST_ROWS, ForestSettings
from spindlewatch.operators.reshape import create_small_df
from spindlewatch.plans import (
    anomalies,
    audit,
    exploration,
    ingest,
    overview,
    scoring,
    training,
)
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import scratch_scope
from spindlewatch.sources.tables import read_export_lines, read_feed

_MARKER_SCHEMA = "metric string, metric_value double, fingerprint string"


def _content_hash(rows: DataFrame) -> str:
    """Compute a content hash that is independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return str(rows.agg(count("*"), F.sum(row_hash)).first()[:])


def _summary_to_metrics(summary: DataFrame) -> DataFrame:
    """Unpivot the non-string columns of a one-row summary into ``metric, metric_value`` rows."""
    metric_cols = [name for name, dtype in summary.dtypes if dtype != "string"]
    numeric_df = summary.select(*(col(name).cast("double") for name in metric_cols))
    return numeric_df.unpivot([], metric_cols, "metric", "metric_value")


def _exploration_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        concat_ws(".", "metric", "subject").alias("metric"), "metric_value"
    )


def _training_metrics(comparison: DataFrame) -> DataFrame:
    metric_cols = [
        col(name).cast("double")
        for name in ("f1_score", "roc_auc", "pr_auc", "selected")
    ]
    long_df = comparison.select("model_name", *metric_cols).unpivot(
        "model_name", None, "measure", "metric_value"
    )
    return long_df.select(
        concat_ws(".", "measure", "model_name").alias("metric"), "metric_value"
    )


def _scoring_metrics(scored_df: DataFrame) -> DataFrame:
    return _summary_to_metrics(
        scored_df.agg(
            count("*").alias("scored_records"),
            count_if(col("predicted_failure") == 1).alias("predicted_failures"),
            count_if("is_anomaly").alias("anomalies"),
        )
    )


@scratch_scope()
def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest_grid: Sequence[ForestSettings] = FOREST_GRID,
    boost_grid: Sequence[BoostSettings] = BOOST_GRID,
    max_forest_rows: int = MAX_FOREST_ROWS,
) -> DataFrame:
    """Ingest, audit and explore the exports, train the classifiers and the anomaly detector, and score the feed.

    Returns each stage's summary metrics. These are written at the end of the stage, with a fingerprint of its
    inputs and settings. A rerun with the same ``output_dir`` resumes at the first stage that is
    incomplete or whose fingerprint has changed.
    """
    output = OutputFolder(spark, output_dir)
    run_dir, model_dir = output.path, output.model_dir
    stages: dict[str, Callable[[], DataFrame]] = {
        "load": lambda: _summary_to_metrics(
            ingest.ingest_telemetry_exports(spark, data_dir, run_dir).agg(
                count("*").alias("loaded_rows")
            )
        ),
        "audit": lambda: _summary_to_metrics(
            audit.audit_telemetry(spark, run_dir, run_dir)
        ),
        "explore": lambda: _exploration_metrics(
            exploration.explore_telemetry(spark, run_dir, run_dir)
        ),
        "train": lambda: _training_metrics(
            training.train_failure_models(
                spark, run_dir, run_dir, forest_grid, boost_grid, max_forest_rows
            )
        ),
        "detect": lambda: _summary_to_metrics(
            anomalies.detect_fleet_anomalies(spark, run_dir, run_dir)
        ),
        "score": lambda: _scoring_metrics(
            scoring.score_machine_state(spark, data_dir, run_dir, model_dir)
        ),
        "overview": lambda: _summary_to_metrics(
            overview.fleet_overview(spark, run_dir, run_dir, model_dir)
        ),
    }

    # Each stage's inputs, other than the outputs of upstream stages.
    stage_inputs = {
        "load": _content_hash(read_export_lines(spark, data_dir)),
        "train": repr((tuple(forest_grid), tuple(boost_grid), max_forest_rows)),
        "score": _content_hash(read_feed(spark, data_dir)),
    }

    stage_results = []
    resuming = True
    digest = hashlib.sha256()
    for stage_no, (stage, run_stage) in enumerate(stages.items(), 1):
        digest.update(stage_inputs.get(stage, "").encode())
        marker_table = f"progress/{stage}"
        fingerprint = lit(digest.hexdigest())
        metrics = output.read_table(marker_table) if resuming else None
        resuming = (
            metrics is not None
            and not metrics.filter(col("fingerprint") == fingerprint).isEmpty()
        )
        if not resuming:
            output.write_table(marker_table, create_small_df(spark, [], _MARKER_SCHEMA))
            metrics = output.write_table(
                marker_table, run_stage().withColumn("fingerprint", fingerprint)
            )
        stage_cols = (
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            lit(resuming).alias("resumed"),
        )
        stage_results.append(metrics.select(*stage_cols, "metric", "metric_value"))
    return reduce(DataFrame.unionByName, stage_results)
