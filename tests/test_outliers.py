"""Check the isolation forest against an independent reference implementation, and the detection job's metrics."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, rand

from spindlewatch.functions.quality import is_complete
from spindlewatch.models.deployed import load_detector
from spindlewatch.models.isolation import IsolationForest, OutlierDetector
from spindlewatch.plans.anomalies import (
    detect_fleet_anomalies,
    fit_anomaly_detector,
    recalibrate_saved_detector,
)
from spindlewatch.schema import NUMERIC_FEATURES, MissingColumnsError
from spindlewatch.sources.tables import read_telemetry
from tests.support import (
    assert_same_rows,
    load_complete_readings,
    read_report,
    make_reading,
    write_tables,
)


def average_path_length(size):
    return (
        max(size - 1, 0)
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def path_lengths(sample, rows, rng, depth=0):
    splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 8 or not len(splittable_columns):
        return np.full(len(rows), depth + average_path_length(len(sample)))
    column = rng.choice(splittable_columns)
    threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
    lengths = np.zeros(len(rows))
    for compare in (np.less_equal, np.greater):
        branch_mask = compare(rows[:, column], threshold)
        lengths[branch_mask] = path_lengths(
            sample[compare(sample[:, column], threshold)],
            rows[branch_mask],
            rng,
            depth + 1,
        )
    return lengths


def test_scores_match_reference_forest_and_reloaded_model(spark, small_dir, tmp_path):
    result_df = fit_anomaly_detector(spark, small_dir, str(tmp_path))
    result_pdf = result_df.toPandas()
    readings_pdf = load_complete_readings(small_dir)
    rng = np.random.default_rng(7)

    features = readings_pdf[list(NUMERIC_FEATURES)].to_numpy()
    lengths = [
        path_lengths(rng.permutation(features)[:256], features, rng) for _ in range(150)
    ]
    reference_pdf = readings_pdf.assign(
        raw_score=2 ** (-np.mean(lengths, axis=0) / average_path_length(256))
    )
    actual, expected = (
        pdf.groupby("udi").raw_score.mean() for pdf in (result_pdf, reference_pdf)
    )
    assert len(result_pdf) == len(readings_pdf)
    assert actual.rank().corr(expected.rank()) > 0.95
    assert (actual - expected).abs().mean() < 0.02

    scores = result_pdf.raw_score
    assert result_pdf.is_anomaly.equals(scores > scores.quantile(0.96))
    np.testing.assert_allclose(
        result_pdf.anomaly_score,
        (scores - scores.min()) / (scores.max() - scores.min()),
    )
    reloaded_model = OutlierDetector.load(f"{tmp_path}/models/outlier_detector")
    assert reloaded_model.ensemble.parts[0].value["cover"][:150].tolist() == [256] * 150
    complete_df = read_telemetry(spark, small_dir).where(is_complete())
    assert_same_rows(
        reloaded_model.transform(complete_df).select(*result_df.columns), result_df
    )


def test_scores_are_independent_of_row_order_and_partitioning(spark, small_dir):
    readings_df = read_telemetry(spark, small_dir).where(is_complete())
    single_partition_df, multi_partition_df = (
        IsolationForest(numTrees=10)
        .fit(readings_df.orderBy(rand(num_partitions)).repartition(num_partitions))
        .transform(readings_df)
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_detection_reports_match_flagged_readings(spark, odd_dir, tmp_path):
    summary = detect_fleet_anomalies(
        spark, odd_dir, str(tmp_path), contamination=0.1
    ).first()

    def read_output(name):
        return pd.read_parquet(tmp_path / f"{name}.parquet")

    flagged_pdf = read_output("flagged_readings")
    total_rows = len(load_complete_readings(odd_dir))
    is_anomaly = flagged_pdf.is_anomaly
    is_failure = flagged_pdf.machine_failure == 1
    counts = (
        total_rows,
        is_failure.sum(),
        is_anomaly.sum(),
        (is_anomaly & is_failure).sum(),
        (~is_anomaly & is_failure).sum(),
        (is_anomaly & ~is_failure).sum(),
    )
    assert summary[:6] == counts
    assert summary.cutoff == pytest.approx(flagged_pdf.raw_score.quantile(0.9))
    assert summary.capture_pct == round(100 * summary.caught / summary.failures, 2)
    (report,) = read_report(tmp_path, "anomaly_summary")
    assert report["summary"] == summary.asDict()
    assert (report["parameters"]["contamination"], report["features"]) == (
        0.1,
        list(NUMERIC_FEATURES),
    )
    assert read_output("anomaly_score_histograms").row_count.sum() == total_rows
    assert (
        read_output("anomaly_operating_grids").anomalies.sum() == 2 * summary.anomalies
    )
    assert (
        read_output("anomaly_failure_crosstab")
        .set_index("anomaly_label")
        .failure_events["Anomaly"]
        == summary.caught
    )
    assert len(read_output("anomaly_density_by_class")) == 400


def test_detection_handles_empty_input(spark, empty_dir):
    assert (
        tuple(detect_fleet_anomalies(spark, empty_dir).first())
        == (0,) * 6 + (None,) * 6
    )


def test_identical_readings_are_all_normal(spark, tmp_path):
    rows = fit_anomaly_detector(
        spark, write_tables(tmp_path, telemetry=[make_reading(1)] * 30)
    ).collect()
    assert [tuple(row) for row in rows] == [(1, pytest.approx(0.5), False, 0)] * 30


def test_detector_uses_precomputed_features(spark, odd_dir):
    detector = load_detector(spark, odd_dir)
    healthy_df = read_telemetry(spark, odd_dir).where("product_id = 'mass'")
    overloaded_df = healthy_df.withColumn("power_w", lit(50_000))
    assert (
        detector.transform(overloaded_df).first().raw_score
        > detector.transform(healthy_df).first().raw_score
    )
    with pytest.raises(MissingColumnsError, match="torque_nm"):
        detector.transform(healthy_df.drop("torque_nm"))


def test_recalibration_saves_same_trees_with_new_constants(spark, odd_dir, tmp_path):
    result = recalibrate_saved_detector(spark, odd_dir, str(tmp_path)).first()
    old, new = (
        load_detector(spark, model_dir).ensemble
        for model_dir in (odd_dir, f"{tmp_path}/models")
    )
    assert (new.constants.cutoff, new.constants.score_max) == (
        result.new_cutoff,
        result.new_score_max,
    )
    np.testing.assert_array_equal(
        new.parts[0].value["threshold"], old.parts[0].value["threshold"]
    )


@pytest.mark.parametrize("contamination", [0, 0.6])
def test_constructor_rejects_invalid_contamination(contamination):
    with pytest.raises(ValueError, match="contamination"):
        IsolationForest(contamination=contamination)
