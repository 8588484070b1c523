"""Fleet summary job for management reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, col, collect_list, count, count_if, struct

from spindlewatch.functions.numeric import percent
from spindlewatch.functions.quality import is_complete, is_failure
from spindlewatch.models.deployed import load_detector
from spindlewatch.operators.reshape import combine_summaries, repartition_small_scan
from spindlewatch.plans.audit import QUALITY_REPORT
from spindlewatch.plans.steps import COMPARISON_REPORT
from spindlewatch.schema import PRODUCT_TYPES, SENSORS
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.tables import read_telemetry

_OUTLIER_REPORT = "fleet_outliers"


def _read_published_summaries(output: OutputFolder) -> list[DataFrame]:
    """Return a one-row summary of each available data quality and model comparison report."""
    summaries = []
    if (quality := output.read_report(QUALITY_REPORT)) is not None:
        summaries.append(quality.select(col("summary").alias("data_quality")))
    if (comparison := output.read_report(COMPARISON_REPORT)) is not None:
        summaries.append(
            comparison.filter("selected").select(struct("*").alias("selected_model"))
        )
    if (ranking := output.read_csv(COMPARISON_REPORT)) is not None:
        ranked_models = array_sort(
            collect_list(struct("f1_rank", "model_name", "f1_score"))
        )
        summaries.append(ranking.agg(ranked_models.alias("model_ranking")))
    return summaries


def fleet_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute fleet summary metrics: units, failures, outliers and the product type distribution.

    Writes ``fleet_outliers`` and ``fleet_overview``. The latter also includes summaries of the data quality report
    and the model comparison if they exist in the output directory.
    """
    output = OutputFolder(spark, output_dir)
    telemetry = read_telemetry(spark, data_dir)
    readings = repartition_small_scan(telemetry.filter(is_complete()).select(*SENSORS))
    total = count("*")
    failures = count_if(is_failure())
    flagged = count_if("is_anomaly")
    scored = load_detector(spark, model_dir or data_dir).transform(readings)
    outliers = output.write_report(
        _OUTLIER_REPORT,
        scored.agg(
            total.alias("scored_units"),
            flagged.alias("anomalies"),
            percent(flagged, total).alias("anomaly_pct"),
        ),
    )
    type_pcts = (
        percent(
            count_if(col("product_type") == product_type), count("product_type")
        ).alias(f"type_{product_type.lower()}_pct")
        for product_type in PRODUCT_TYPES
    )
    fleet_stats = telemetry.agg(
        total.alias("monitored_units"),
        failures.alias("failures"),
        percent(failures, total).alias("failure_pct"),
        *type_pcts,
    )

    summary_cols = [
        *fleet_stats.columns[:3],
        *outliers.columns,
        *fleet_stats.columns[3:],
    ]
    combined = combine_summaries(
        fleet_stats, outliers, *_read_published_summaries(output)
    )
    report = combined.select(struct(*summary_cols).alias("summary"), "*").drop(
        *summary_cols
    )
    return output.write_report("fleet_overview", report).select("summary.*")
