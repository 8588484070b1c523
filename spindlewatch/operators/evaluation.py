"""Classifier evaluation over rows of ``model_name, actual, predicted, probability``.

All models are evaluated together, and rows are pre-aggregated by distinct probability before ranking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    char,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from spindlewatch.functions import risk
from spindlewatch.functions.numeric import (
    is_finite,
    safe_divide,
    divide_or_zero,
    round_even,
)
from spindlewatch.functions.quality import is_valid, modes_set
from spindlewatch.operators.joins import Lookup, join_skewed
from spindlewatch.operators.ordered import OrderedGroups
from spindlewatch.operators.reshape import (
    count_by,
    bounded_partition_count,
    alias_columns,
    make_struct,
    with_columns,
)
from spindlewatch.schema import MODES
from spindlewatch.sources.storage import materialize

# Deployable models, in tie-break order. The unweighted baseline is excluded.
CANDIDATES = ("logistic_balanced", "random_forest", "boosted_trees")

CONFUSION = ("tn", "fp", "fn", "tp")
METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc")
SWEEP_PERCENTS = tuple(range(5, 100, 5))

# Approximate AUC settings: buckets per unit of log odds, and the error tolerances.
_BUCKETS_PER_LOGIT = 128
_ROC_TOLERANCE = 0.002
_PR_TOLERANCE = 0.01

_CLASSES = {"normals": "actual = 0", "failures": "actual = 1"}
_CLASS_COUNTS = {name: f"count_if({condition})" for name, condition in _CLASSES.items()}

# ROC AUC (trapezoidal rule) and average precision, from the cumulative counts at each threshold.
_ROC_AREA = "try_divide(sum(normals * (tp - failures / 2)), double(sum(normals)) * sum(failures))"
_PR_AREA = "try_divide(sum(failures * (tp / (tp + fp))), sum(failures))"
_AREAS = {
    "roc_auc": f"least(coalesce({_ROC_AREA}, 0.5D), 1)",
    "pr_auc": f"least(coalesce({_PR_AREA}, 0), 1)",
}


def has_label_and_prediction() -> Column:
    """Return whether the label and the predicted class are both 0 or 1."""
    return expr("actual IN (0, 1) AND predicted IN (0, 1)")


def is_complete_prediction() -> Column:
    """Return whether the row has a valid label, a valid predicted class and a finite probability."""
    return has_label_and_prediction() & is_finite("probability")


def confusion_counts(condition: str = "true") -> list[Column]:
    """Build the four confusion matrix aggregates over the rows matching ``condition``."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return [
        expr(
            f"count_if(actual = {actual} AND predicted = {predicted} AND {condition}) AS {name}"
        )
        for name, (actual, predicted) in cells.items()
    ]


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, f"{tp} + {fp}"),
        "recall": divide_or_zero(tp, f"{tp} + {fn}"),
        "f1_score": divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def metric_columns(*names: str) -> dict[str, Column]:
    """Return the requested metrics for the failure class, computed from the ``confusion_counts`` columns."""
    all_metrics = _class_metrics("tp", "fp", "fn") | {
        "accuracy": divide_or_zero("tn + tp", "tn + fp + fn + tp"),
        "false_alarm_rate": divide_or_zero("fp", "fp + tn"),
    }
    return {name: all_metrics[name] for name in names}


def confusion(
    predictions: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute the confusion matrix for each group, using only complete predictions."""
    return (
        predictions.filter(is_complete_prediction())
        .groupBy(*keys)
        .agg(*confusion_counts())
    )


def _report_rows() -> Column:
    normal = _class_metrics("tn", "fn", "fp")
    failure = _class_metrics("tp", "fp", "fn")
    normal_count = expr("tn + fp")
    failure_count = expr("fn + tp")
    total = expr("tn + fp + fn + tp")
    macro_avg = {name: (normal[name] + failure[name]) / 2 for name in normal}
    weighted_avg = {
        name: (normal[name] * normal_count + failure[name] * failure_count) / total
        for name in normal
    }
    return array(
        make_struct(report_line="0", **normal, support=normal_count),
        make_struct(report_line="1", **failure, support=failure_count),
        make_struct(report_line="macro avg", **macro_avg, support=total),
        make_struct(report_line="weighted avg", **weighted_avg, support=total),
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute per-class metrics and their macro and weighted averages from confusion counts."""
    return counts.select(
        "model_name",
        inline(_report_rows()),
        *alias_columns(**metric_columns("accuracy")),
    )


class Ranking:
    """Each model's distinct probabilities in descending order, with cumulative alert counts at each threshold.

    If the predictions are expensive to compute, pass their row count as ``size`` to avoid an extra count.
    """

    def __init__(self, predictions: DataFrame, size: int | None = None):
        alert_conditions = {
            "caught": "actual = 1 AND predicted = 1",
            "alerts": "predicted = 1",
        }
        valid_predictions = with_columns(
            predictions.filter(is_complete_prediction()),
            highest_first="-probability + 0D",
        )
        size = predictions.count() if size is None else size
        counts = count_by(
            valid_predictions,
            size,
            ["model_name", "highest_first"],
            **_CLASSES,
            **alert_conditions,
        )
        self._steps = OrderedGroups.of(
            counts,
            ["model_name"],
            ["highest_first"],
            bounded_partition_count(counts.sparkSession, size),
        )

    def metrics(self) -> DataFrame:
        """Compute each model's confusion counts and six exact, unrounded metrics; ties get half credit in ROC AUC."""
        cumulative = self._steps.with_running_sums(fp="normals", tp="failures").rows
        sums = {
            name: f"sum({name})" for name in ("normals", "failures", "caught", "alerts")
        }
        cells = alias_columns(
            tn="normals - alerts + caught",
            fp="alerts - caught",
            fn="failures - caught",
            tp="caught",
        )
        counts = (
            cumulative.groupBy("model_name")
            .agg(*alias_columns(**sums, **_AREAS))
            .select("model_name", *cells, *_AREAS)
        )
        with_metrics = counts.withColumns(
            metric_columns("accuracy", "precision", "recall", "f1_score")
        )
        return with_metrics.select("model_name", *CONFUSION, *METRICS)

    def roc_points(self) -> DataFrame:
        """Return ROC curve points starting at the origin, dropping intermediate points between equal increments."""
        is_corner = (
            "is_first OR NOT (normals <=> next_normals AND failures <=> next_failures)"
        )
        with_next = self._steps.with_neighbours("normals", "failures")
        cumulative = with_next.with_running_sums(
            fp="normals", tp="failures", point_no=f"int({is_corner})"
        ).rows
        rates = alias_columns(
            fpr=safe_divide("fp", "fp_total"), tpr=safe_divide("tp", "tp_total")
        )
        return _curve_points(cumulative.filter(is_corner)).select(
            "model_name", "point_no", "threshold", "fp", "tp", *rates
        )

    def precision_recall_points(self) -> DataFrame:
        """Return precision-recall curve points starting at recall 0, with failure prevalence as the baseline."""
        cumulative = self._steps.with_running_sums(
            fp="normals", tp="failures", point_no="1"
        ).rows
        return _curve_points(cumulative).selectExpr(
            "model_name",
            "point_no",
            "threshold",
            "coalesce(try_divide(tp, tp + fp), 1) AS precision",
            "if(point_no = 0, 0, coalesce(try_divide(tp, tp_total), 1)) AS recall",
            "tp_total / (tp_total + fp_total) AS prevalence",
        )


def _curve_points(cumulative: DataFrame) -> DataFrame:
    """Return one point per threshold, plus a starting point 0 with no alerts for each model."""
    points = cumulative.selectExpr(
        "*", "explode(if(point_no = 1, array(true, false), array(false))) AS is_start"
    )
    counts = {name: f"if(is_start, 0, {name})" for name in ("point_no", "fp", "tp")}
    return with_columns(
        points, threshold="if(is_start, null, 0 - highest_first)", **counts
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Round ``Ranking.metrics`` (one row per model), rank by F1 and select the best candidate."""
    rounded = metrics.withColumns({name: round_even(name, 4) for name in METRICS})
    priority = array_position(lit(list(CANDIDATES)), col("model_name"))
    f1_window = Window.orderBy(desc("f1_score"), "model_name")
    selection_window = Window.orderBy(priority == 0, desc("f1_score"), priority)
    return rounded.withColumns(
        {
            "f1_rank": row_number().over(f1_window),
            "selected": (priority > 0) & (row_number().over(selection_window) == 1),
        }
    )


def comparison_report(comparison: DataFrame) -> DataFrame:
    """Build one nested document per model from ``compare_models``, including its classification report."""
    nested_cols = alias_columns(
        measures=struct(*METRICS),
        confusion_matrix=struct(*CONFUSION),
        class_report=_report_rows(),
    )
    return comparison.select("model_name", "f1_rank", "selected", *nested_cols)


def approximate_areas(predictions: DataFrame) -> DataFrame:
    """Estimate ROC AUC within 0.002 and average precision within 0.01, usually in one scan with no large shuffle.

    Probabilities are binned into narrow log-odds buckets, fewer than 100,000 per model. The best and worst orderings
    within each bucket bound the error. Models whose bound exceeds the tolerance fall back to exact ranking.
    """
    clipped_prob = "least(greatest(probability, 1e-300), 1 - 1e-16)"
    bucket_expr = f"-floor(ln({clipped_prob} / (1 - {clipped_prob})) * {_BUCKETS_PER_LOGIT}) AS highest_first"
    buckets = (
        predictions.filter(is_complete_prediction())
        .groupBy("model_name", expr(bucket_expr))
        .agg(
            *alias_columns(
                **_CLASS_COUNTS, pooled="min(probability) < max(probability)"
            )
        )
    )
    ordered_buckets = OrderedGroups(buckets, ["model_name"], ["highest_first"])
    cumulative = ordered_buckets.with_running_sums(fp="normals", tp="failures").rows

    recall_uncertainty = "if(pooled, try_divide(failures, tp_total), 0)"
    best_precision = "try_divide(tp, tp + fp - normals)"
    worst_precision = "(tp - failures + 1) / (tp - failures + 1 + fp)"
    roc_error = f"sum({recall_uncertainty} * try_divide(normals, fp_total) / 2)"
    pr_error = f"sum({recall_uncertainty} * ({best_precision} - {worst_precision}))"
    aggregates = alias_columns(
        total_rows="sum(normals + failures)",
        failures="sum(failures)",
        **_AREAS,
        crowded=f"({roc_error} > {_ROC_TOLERANCE} OR {pr_error} > {_PR_TOLERANCE}) IS TRUE",
    )
    estimates = materialize(cumulative.groupBy("model_name").agg(*aggregates))
    within_tolerance = estimates.filter("NOT crowded").drop("crowded")
    over_tolerance = estimates.filter("crowded").select(
        "model_name", "total_rows", "failures"
    )
    if over_tolerance.isEmpty():
        return within_tolerance
    exact = Ranking(
        Lookup(over_tolerance.select("model_name"), ["model_name"]).attach_to(
            predictions
        )
    ).metrics()
    return within_tolerance.unionByName(
        over_tolerance.join(exact.select("model_name", *_AREAS), "model_name")
    )


def threshold_sweep(
    predictions: DataFrame, threshold_pcts: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute each model's metrics at every threshold and flag the best by F1. Thresholds must be ascending."""
    thresholds_met = " + ".join(
        f"int(probability >= {pct / 100}D)" for pct in threshold_pcts
    )
    buckets = (
        predictions.filter(is_complete_prediction())
        .groupBy("model_name", *alias_columns(reached=thresholds_met))
        .agg(*alias_columns(**_CLASS_COUNTS))
    )
    cells = alias_columns(
        tn="sum(if(reached > place, 0, normals))",
        fp="sum(if(reached > place, normals, 0))",
        fn="sum(if(reached > place, 0, failures))",
        tp="sum(if(reached > place, failures, 0))",
    )
    f1_window = Window.partitionBy("model_name").orderBy(
        desc("f1_score"), "threshold_pct"
    )
    return (
        buckets.select(
            "*", posexplode(lit(list(threshold_pcts))).alias("place", "threshold_pct")
        )
        .groupBy("model_name", "threshold_pct")
        .agg(*cells)
        .withColumns(
            metric_columns("precision", "recall", "f1_score", "false_alarm_rate")
        )
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def metrics_by_product_type(predictions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute metrics per product type. A udi with several types is assigned the first alphabetically."""
    product_types = (
        telemetry.filter(is_valid("product_type")).groupBy("udi")
        # A numeric min uses a hash aggregate, whereas a string min requires a sort.
        .agg(char(F.min(F.ascii("product_type"))).alias("product_type"))
    )
    joined = join_skewed(
        predictions.filter(is_complete_prediction()), product_types, ["udi"], "left"
    )
    counts = confusion(
        joined.fillna({"product_type": "unknown"}), ["model_name", "product_type"]
    )
    return counts.withColumns(metric_columns("precision", "recall", "f1_score"))


def recall_by_failure_mode(predictions: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Count detected and missed failures per mode; a failure counts once for each mode of its udi."""
    flagged = telemetry.filter(modes_set() > 0)
    active_modes = array_compact(
        array(*(when(expr(f"bool_or({mode} = 1)"), mode) for mode in MODES))
    )
    modes_by_udi = flagged.groupBy("udi").agg(active_modes.alias("modes"))
    failures = predictions.filter(has_label_and_prediction() & (col("actual") == 1))
    true_positives = count_if(col("predicted") == 1)
    return (
        join_skewed(failures, modes_by_udi, ["udi"], "left")
        .withColumn("failure_mode", explode(coalesce("modes", lit(["none"]))))
        .groupBy("model_name", "failure_mode")
        .agg(
            count("*").alias("failures"),
            true_positives.alias("caught"),
            (count("*") - true_positives).alias("missed"),
            (true_positives / count("*")).alias("recall"),
        )
    )


def risk_tier_outcomes(predictions: DataFrame) -> DataFrame:
    """Compute predicted and observed failure rates per model and risk tier."""
    labelled_count = count_if(col("actual").isin(0, 1))
    failure_count = count_if(col("actual") == 1)
    return (
        predictions.filter(is_finite("probability"))
        .groupBy("model_name", risk.risk_level(col("probability")).alias("risk_level"))
        .agg(
            count("*").alias("total_rows"),
            avg("probability").alias("mean_probability"),
            labelled_count.alias("labelled_rows"),
            failure_count.alias("failures"),
            safe_divide(failure_count, labelled_count).alias("failure_rate"),
        )
    )
