"""Check job outputs against expected values computed by hand from the tables in ``hand_made``."""

from math import pi, sqrt

import pytest

from spindlewatch.cli import JOBS
from tests.support import make_reading, write_tables

# At 1,500 rpm, power is 50 pi watts per newton metre. The four finite torques are 10, 20, 20 and 70.
WATTS = 50 * pi
TORQUE_SQUARES = 20**2 + 10**2 + 10**2 + 40**2
MODEL = "random_forest"
# The 96th percentile of the outlier scores 0, 1, 2, 3 and 8.
CUTOFF = 3 + 0.84 * 5


def test_classification_metrics_on_2000_row_holdout(spark, tmp_path):
    confusion_matrix = {(0, 0): 1929, (0, 1): 3, (1, 0): 12, (1, 1): 56}
    predictions = [
        (1, MODEL, actual, predicted, 0.5)
        for (actual, predicted), count in confusion_matrix.items()
        for _ in range(count)
    ]
    data_dir = write_tables(tmp_path, holdout_scores=predictions)

    assert JOBS["compare_models"](spark, data_dir).first()[1:9] == (
        1929,
        3,
        12,
        56,
        0.9925,
        0.9492,
        0.8235,
        0.8819,
    )
    report = {
        row.report_line: row[2:5]
        for row in JOBS["per_class_report"](spark, data_dir).collect()
    }
    assert report["0"] == pytest.approx((0.993818, 0.998447, 0.996127))
    assert report["macro avg"] == pytest.approx((0.971485, 0.910988, 0.939008))
    assert report["weighted avg"] == pytest.approx((0.992299, 0.9925, 0.992243))


def test_anomaly_overlap_split_sizes_and_features_on_10000_readings(spark, tmp_path):
    readings = [
        make_reading(udi, machine_failure=int(udi < 211 or udi >= 10_000 - 128))
        for udi in range(10_000)
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry=readings,
        detector_scores=[(udi, "d", udi / 1) for udi in range(10_000)],
    )

    overlap_df = JOBS["anomaly_overlap_by_contamination"](spark, data_dir).filter(
        "contamination_pct = 4"
    )
    assert overlap_df.first()[3:] == (400, 128, 211, 272, 37.76, 32.0)
    split_sizes = sorted(
        row[:4] for row in JOBS["prepare_training_data"](spark, data_dir).collect()
    )
    assert split_sizes == [("test", 2000, 1932, 68), ("train", 8000, 7729, 271)]
    assert JOBS["build_feature_table"](spark, data_dir).first()[-4:] == pytest.approx(
        (10, 310 / 300, 6283.185, 4000)
    )
