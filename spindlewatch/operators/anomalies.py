"""Calibrate cutoffs on raw outlier scores, flag anomalies and evaluate the flags against recorded failures.

Scores are rows of ``detector, raw_score``, where higher is more anomalous. Each detector is processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, get, lit, when

from spindlewatch.functions import quality, risk
from spindlewatch.functions.numeric import (
    Operand,
    as_column,
    is_finite,
    normalise,
    percent,
    score_range,
)
from spindlewatch.operators.distribution import (
    continuous_summary,
    density_curves,
    sketched_quantiles,
)
from spindlewatch.operators.exploration import grid_cells
from spindlewatch.operators.joins import Lookup, join_skewed
from spindlewatch.operators.reshape import (
    aggregate_to_rows,
    coalesce_for_sketch,
    alias_columns,
    make_struct,
    with_columns,
)
from spindlewatch.schema import LABEL, SENSORS

# Target fraction of readings that a detector flags.
CONTAMINATION = 0.04
CONTAMINATION_PERCENTS = (1, 2, 4, 8)

_NORMAL_BINS = 30
_ANOMALY_BINS = 20
_DENSITY_MARGIN_BANDWIDTHS = 3
_OPERATING_VIEWS = ("speed_torque", "difference_power")


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows with a finite score, as the other operators in this module require."""
    return scores.filter(is_finite("raw_score"))


def validate_contamination(contamination: float) -> float:
    """Return ``contamination``, or raise if it is outside (0, 0.5], since outliers must be a minority."""
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must lie in (0, 0.5]")
    return contamination


def _score_summary(scores: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    values = scores.select("detector", col("raw_score").alias("value"))
    return continuous_summary(values, ["detector"], quantiles)


def calibrate(scores: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Compute each detector's exact ``cutoff`` for a contamination rate, plus ``score_min`` and ``score_max``."""
    summary = _score_summary(
        scores, {"cutoff": 1 - validate_contamination(contamination)}
    )
    return summary.selectExpr(
        "detector", "cutoff", "min_value AS score_min", "max_value AS score_max"
    )


def _score_range_aggregates() -> list[Column]:
    return alias_columns(score_min="min(raw_score)", score_max="max(raw_score)")


def approximate_calibration(
    scores: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Approximate ``calibrate`` in a single scan. The cutoff's rank error is below 0.1%."""
    cutoff = get(
        sketched_quantiles("raw_score", [1 - validate_contamination(contamination)]), 0
    )
    return (
        coalesce_for_sketch(scores)
        .groupBy("detector")
        .agg(cutoff.alias("cutoff"), *_score_range_aggregates())
    )


def anomaly_columns(
    cutoff: Operand, score_min: Operand, score_max: Operand
) -> dict[str, Column]:
    """Derive the flag, label and normalised score from ``raw_score``. A score equal to the cutoff is normal."""
    is_anomaly = col("raw_score") > as_column(cutoff)
    return {
        "is_anomaly": is_anomaly,
        "anomaly_label": risk.anomaly_label(is_anomaly),
        "anomaly_score": normalise("raw_score", score_min, score_max),
    }


def flag_anomalies(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """Join each detector's calibration to its scores and add the ``anomaly_columns``."""
    calibrated = Lookup(calibration, ["detector"]).attach_to(scores)
    return calibrated.withColumns(anomaly_columns("cutoff", "score_min", "score_max"))


def cutoff_summary(flagged: DataFrame) -> DataFrame:
    """Summarise the calibration and the number of flagged rows per detector."""
    anomaly_count = count_if("is_anomaly")
    return flagged.groupBy("detector").agg(
        count("*").alias("scored_rows"),
        F.max("cutoff").alias("cutoff"),
        *_score_range_aggregates(),
        anomaly_count.alias("anomalies"),
        percent(anomaly_count, count("*")).alias("anomaly_pct"),
        F.min(when(col("is_anomaly"), col("raw_score"))).alias("lowest_anomaly"),
    )


def with_failure_labels(scores: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Add the udi's label: 1 if any of its readings failed, else 0 if any is normal, else null."""
    labels = (
        telemetry.filter(quality.is_labelled())
        .groupBy("udi")
        .agg(F.max(LABEL).alias(LABEL))
    )
    return join_skewed(scores, labels, ["udi"], "left")


def crosstab_aggregates() -> list[Column]:
    """Build the aggregates for a crosstab of flags by label, with a totals row. Unlabelled rows are excluded."""

    def build_row(label: str, condition: Column) -> Column:
        return make_struct(
            anomaly_label=label,
            normal_machines=count_if(condition & quality.is_normal()),
            failure_events=count_if(condition & quality.is_failure()),
            total_rows=count_if(condition & quality.is_labelled()),
        )

    is_anomaly = col("is_anomaly")
    return [
        build_row("Anomaly", is_anomaly),
        build_row("Normal", ~is_anomaly),
        build_row("All", lit(True)),
    ]


def failure_crosstab(flagged: DataFrame) -> DataFrame:
    """Compute the ``crosstab_aggregates`` for each detector."""
    return aggregate_to_rows(flagged, crosstab_aggregates(), ["detector"])


def failure_overlap(is_anomaly: Column) -> dict[str, Column]:
    """Build aggregates for the counts, recall and precision of an anomaly flag against recorded failures."""
    anomaly_count = count_if(is_anomaly)
    failure_count = count_if(quality.is_failure())
    true_positives = count_if(is_anomaly & quality.is_failure())
    return {
        "anomalies": anomaly_count,
        "caught": true_positives,
        "missed": failure_count - true_positives,
        "anomalies_without_failure": anomaly_count - true_positives,
        "capture_pct": percent(true_positives, failure_count),
        "precision_pct": percent(true_positives, anomaly_count),
    }


def overlap_by_contamination(
    scores: DataFrame,
    telemetry: DataFrame,
    percents: Sequence[int] = CONTAMINATION_PERCENTS,
) -> DataFrame:
    """Compute ``failure_overlap`` per detector for several contamination rates in one aggregation."""
    quantiles = {f"cutoff_{pct}": (100 - pct) / 100 for pct in percents}
    cutoffs = Lookup(
        _score_summary(scores, quantiles).select("detector", *quantiles), ["detector"]
    )
    labelled = with_failure_labels(scores, telemetry.filter(quality.is_failure()))
    aggregates = (
        make_struct(
            contamination_pct=pct,
            cutoff=F.max(name),
            **failure_overlap(col("raw_score") > col(name)),
        )
        for pct, name in zip(percents, quantiles)
    )
    return aggregate_to_rows(cutoffs.attach_to(labelled), aggregates, ["detector"])


def score_histograms(flagged: DataFrame) -> DataFrame:
    """Compute separate histograms of normal and anomalous scores per detector, on the normalised scale."""
    group_keys = ["detector", "is_anomaly"]
    scores = flagged.select(*group_keys, "raw_score")
    bin_specs = with_columns(
        scores.groupBy(*group_keys).agg(
            *alias_columns(
                low="min(raw_score)", high="max(raw_score)", group_rows="count(*)"
            )
        ),
        bins=f"if(is_anomaly, {_ANOMALY_BINS}, {_NORMAL_BINS})",
        score_min="min(low) OVER (PARTITION BY detector)",
        score_max="max(high) OVER (PARTITION BY detector)",
    )
    bin_no = "int(if(high > low, least(bins - 1, floor(bins * (raw_score - low) / (high - low))), 0))"
    return (
        Lookup(bin_specs, group_keys)
        .attach_to(scores)
        .groupBy(*bin_specs.columns, *alias_columns(bin_no=bin_no))
        .agg(*alias_columns(row_count="count(*)"))
        .withColumn("anomaly_label", risk.anomaly_label(col("is_anomaly")))
        .withColumn("scale", score_range("score_min", "score_max"))
        .withColumn("bin_width", expr("(high - low) / bins / scale"))
        .selectExpr(
            "detector",
            "anomaly_label",
            "bin_no",
            "(low - score_min) / scale + bin_no * bin_width AS bin_start",
            "bin_width",
            "row_count",
            "try_divide(row_count, group_rows * bin_width) AS density",
        )
    )


def with_normalised_scores(scores: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, min-max normalised per detector, for views that need no cutoff."""
    score_ranges = Lookup(
        scores.groupBy("detector").agg(*_score_range_aggregates()), ["detector"]
    )
    return score_ranges.attach_to(scores).withColumn(
        "anomaly_score", normalise("raw_score", "score_min", "score_max")
    )


def density_by_class(labelled: DataFrame) -> DataFrame:
    """Estimate the density of ``anomaly_score`` per detector, separately for normal and failed cycles."""
    values = labelled.filter(quality.is_labelled()).select(
        "detector", LABEL, col("anomaly_score").alias("value")
    )
    return density_curves(values, ["detector", LABEL], _DENSITY_MARGIN_BANDWIDTHS)


def operating_grids(readings: DataFrame) -> DataFrame:
    """Sum ``inliers`` and ``anomalies`` per detector and grid cell for the two operating views."""
    return (
        grid_cells(
            readings, _OPERATING_VIEWS, keep=["detector", "inliers", "anomalies"]
        )
        .groupBy("detector", "view_name", "x_cell", "y_cell")
        .agg(F.sum("inliers").alias("inliers"), F.sum("anomalies").alias("anomalies"))
    )


def join_flag_counts(flagged: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Join each complete reading to its udi's ``inliers`` and ``anomalies`` counts per detector.

    Aggregating before the join avoids a many-to-many row explosion for a udi with many scores and many readings.
    """
    is_anomaly = col("is_anomaly")
    counts = flagged.groupBy("udi", "detector").agg(
        count_if(~is_anomaly).alias("inliers"), count_if(is_anomaly).alias("anomalies")
    )
    return join_skewed(
        telemetry.filter(quality.is_complete()).select("udi", *SENSORS), counts, ["udi"]
    )


def dual_layer_coverage(predictions: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compare each classifier's detections and false alarms with those of the anomaly flags, for scored udis only."""
    udi_flags = flagged.groupBy("udi").agg(bool_or("is_anomaly").alias("flagged"))
    aggregates = alias_columns(
        total_rows="count(*)",
        caught_by_both="count_if(actual = 1 AND predicted = 1 AND flagged)",
        classifier_only="count_if(actual = 1 AND predicted = 1 AND NOT flagged)",
        detector_only="count_if(actual = 1 AND predicted = 0 AND flagged)",
        missed_by_both="count_if(actual = 1 AND predicted = 0 AND NOT flagged)",
        classifier_false_alarms="count_if(actual = 0 AND predicted = 1)",
        added_false_alarms="count_if(actual = 0 AND predicted = 0 AND flagged)",
    )
    return (
        join_skewed(predictions, udi_flags, ["udi"])
        .groupBy("model_name")
        .agg(*aggregates)
    )
