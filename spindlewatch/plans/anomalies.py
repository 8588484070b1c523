"""Jobs that fit and calibrate outlier detectors and evaluate their flags against recorded failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit

from spindlewatch.functions.numeric import percent
from spindlewatch.functions.quality import is_complete, is_failure
from spindlewatch.models.deployed import DETECTOR, load_detector
from spindlewatch.models.ensemble import OUTLIER_FOREST
from spindlewatch.models.isolation import IsolationForest, OutlierDetector
from spindlewatch.operators import anomalies
from spindlewatch.operators.anomalies import CONTAMINATION
from spindlewatch.operators.evaluation import has_label_and_prediction
from spindlewatch.operators.reshape import (
    alias_columns,
    make_struct,
    repartition_small_scan,
)
from spindlewatch.schema import LABEL, NUMERIC_FEATURES, SENSORS, TELEMETRY_COLUMNS
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import materialize, scratch_scope, store
from spindlewatch.sources.tables import (
    read_detector_scores,
    read_predictions,
    read_telemetry,
)


def _detection_report(
    flagged_df: DataFrame, forest: IsolationForest, detector: OutlierDetector
) -> DataFrame:
    overlap = anomalies.failure_overlap(col("is_anomaly"))
    rates = {name: overlap.pop(name) for name in ("capture_pct", "precision_pct")}
    summary = make_struct(
        total_rows=count("*"),
        failures=count_if(is_failure()),
        **overlap,
        anomaly_pct=percent(overlap["anomalies"], count("*")),
        **rates,
        **detector.calibration(),
    )
    return flagged_df.agg(
        summary.alias("summary"),
        array(*anomalies.crosstab_aggregates()).alias("failure_crosstab"),
        make_struct(
            **{param.name: value for param, value in forest.extractParamMap().items()}
        ).alias("parameters"),
        lit(list(NUMERIC_FEATURES)).alias("features"),
        lit([name for name in TELEMETRY_COLUMNS if name not in SENSORS]).alias(
            "excluded_columns"
        ),
    )


def detect_fleet_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Fit the unsupervised outlier detector, flag the fleet's readings and report how many failures it detects.

    Writes the ``outlier_detector`` model, the ``anomaly_summary`` report, every reading's flag, a crosstab of
    flags and failures, the score distributions and the operating grids.
    """
    output = OutputFolder(spark, output_dir)
    forest = IsolationForest(contamination=contamination)
    readings = (
        read_telemetry(spark, data_dir)
        .filter(is_complete())
        .select("udi", *SENSORS, LABEL)
    )
    detector = forest.fit(readings)
    scored_df = output.write_table(
        "flagged_readings", detector.transform(repartition_small_scan(readings))
    )
    flagged_df = scored_df.withColumn("detector", lit(OUTLIER_FOREST))
    anomaly_indicator = col("is_anomaly").cast("bigint")
    counts_df = flagged_df.withColumns(
        {"inliers": 1 - anomaly_indicator, "anomalies": anomaly_indicator}
    )

    def write_summary_and_crosstab() -> DataFrame:
        summary = output.write_report(
            "anomaly_summary", _detection_report(flagged_df, forest, detector)
        )
        output.write_table(
            "anomaly_failure_crosstab", summary.select(inline("failure_crosstab"))
        )
        return summary

    report, *_ = run_concurrently(
        spark,
        write_summary_and_crosstab,
        lambda: output.write_model(DETECTOR, detector),
        lambda: output.write_table(
            "anomaly_score_histograms", anomalies.score_histograms(flagged_df)
        ),
        lambda: output.write_table(
            "anomaly_density_by_class", anomalies.density_by_class(flagged_df)
        ),
        lambda: output.write_table(
            "anomaly_operating_grids", anomalies.operating_grids(counts_df)
        ),
    )
    return report.select("summary.*")


def fit_anomaly_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Fit an isolation forest and return the anomaly score and flag for each complete reading.

    Writes the ``outlier_detector`` model. Only ``udi`` and the sensor columns are required.
    """
    telemetry = read_telemetry(spark, data_dir, required=("udi", *SENSORS)).filter(
        is_complete()
    )
    readings = telemetry.select(
        "udi", *(name for name in NUMERIC_FEATURES if name in telemetry.columns)
    )
    detector = IsolationForest(contamination=contamination).fit(readings)
    OutputFolder(spark, output_dir).write_model(DETECTOR, detector)
    return detector.transform(repartition_small_scan(readings)).select(
        "udi", "raw_score", "is_anomaly", "anomaly_score"
    )


@scratch_scope()
def recalibrate_saved_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Recalibrate the deployed detector's cutoff and score range on current telemetry without refitting its trees.

    Writes the recalibrated copy as ``outlier_detector``.
    """
    saved_detector = load_detector(spark, model_dir or data_dir)
    readings = repartition_small_scan(
        read_telemetry(spark, data_dir).filter(is_complete()).select(*SENSORS)
    )
    scores = store(saved_detector.with_raw_score(readings).select("raw_score"))
    recalibrated_detector = saved_detector.calibrated(scores, contamination)
    OutputFolder(spark, output_dir).write_model(DETECTOR, recalibrated_detector)

    old_calibration = saved_detector.calibration()
    new_calibration = recalibrated_detector.calibration()
    summary = scores.agg(
        count("*").alias("scored_rows"),
        old_calibration["cutoff"].alias("old_cutoff"),
        *alias_columns(
            **{f"new_{name}": value for name, value in new_calibration.items()}
        ),
        count_if(col("raw_score") > old_calibration["cutoff"]).alias("old_anomalies"),
        count_if(col("raw_score") > new_calibration["cutoff"]).alias("new_anomalies"),
    )
    return materialize(summary)


def _read_gateway_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.filter_finite_scores(read_detector_scores(spark, data_dir))


def _flag_gateway_scores(
    spark: SparkSession, data_dir: str, contamination: float
) -> DataFrame:
    scores = _read_gateway_scores(spark, data_dir)
    return anomalies.flag_anomalies(scores, anomalies.calibrate(scores, contamination))


def anomaly_cutoffs(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return each gateway detector's exact cutoff, score range and anomaly rate."""
    return anomalies.cutoff_summary(
        _flag_gateway_scores(spark, data_dir, contamination)
    )


def approx_anomaly_cutoffs(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Estimate each gateway detector's cutoff from a quantile sketch and count the flagged rows exactly."""
    scores = _read_gateway_scores(spark, data_dir)
    flagged_df = anomalies.flag_anomalies(
        scores, anomalies.approximate_calibration(scores, contamination)
    )
    return anomalies.cutoff_summary(flagged_df).select(
        "detector", "scored_rows", "score_min", "score_max", "cutoff", "anomalies"
    )


def anomaly_flags(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return each logged row's flag, label and score, normalised to [0, 1] so gateway detectors are comparable."""
    flagged_df = _flag_gateway_scores(spark, data_dir, contamination)
    return flagged_df.select(
        "udi", "detector", "is_anomaly", "anomaly_label", "anomaly_score"
    )


def anomaly_failure_crosstab(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Cross-tabulate each gateway detector's flags against the recorded failures."""
    flagged_df = _flag_gateway_scores(spark, data_dir, contamination)
    return anomalies.failure_crosstab(
        anomalies.with_failure_labels(flagged_df, read_telemetry(spark, data_dir))
    )


def anomaly_overlap_by_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure capture rate and precision at contamination levels of 1, 2, 4 and 8%."""
    return anomalies.overlap_by_contamination(
        _read_gateway_scores(spark, data_dir), read_telemetry(spark, data_dir)
    )


def anomaly_score_histograms(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Compute histograms of each gateway detector's normal and anomalous scores."""
    return anomalies.score_histograms(
        _flag_gateway_scores(spark, data_dir, contamination)
    )


@scratch_scope()
def anomaly_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each gateway detector's score density separately for normal and failed cycles."""
    normalised_df = anomalies.with_normalised_scores(
        _read_gateway_scores(spark, data_dir)
    )
    labelled_df = anomalies.with_failure_labels(
        normalised_df, read_telemetry(spark, data_dir)
    )
    return materialize(
        anomalies.density_by_class(
            store(labelled_df.select("detector", LABEL, "anomaly_score"))
        )
    )


def anomaly_operating_grids(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Bin each gateway detector's flags on the speed-torque and heat-power grids."""
    flagged_df = _flag_gateway_scores(spark, data_dir, contamination)
    return anomalies.operating_grids(
        anomalies.join_flag_counts(flagged_df, read_telemetry(spark, data_dir))
    )


def dual_layer_coverage(
    spark: SparkSession, data_dir: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Count the detected failures and false alarms that the anomaly flags add to each classifier."""
    labelled_predictions = read_predictions(spark, data_dir).filter(
        has_label_and_prediction()
    )
    return anomalies.dual_layer_coverage(
        labelled_predictions, _flag_gateway_scores(spark, data_dir, contamination)
    )
