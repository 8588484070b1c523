"""Test the Python scoring API and its input validation."""

import pandas as pd
import pytest

from spindlewatch.models.deployed import DeployedModels
from spindlewatch.operators.scoring import STANDARD_SCENARIOS, STATE_COLUMNS, score
from spindlewatch.operators.validation import InvalidRecordsError
from spindlewatch.plans.validation import gate_feed_batches
from spindlewatch.schema import INPUTS, SOURCE_NAMES, MissingColumnsError

RECORD = dict(zip(INPUTS, STANDARD_SCENARIOS["demo_overstrain"]))


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return DeployedModels.load(spark, small_dir)


def test_dict_list_and_dataframe_inputs_score_identically(spark, models):
    expected = score(spark, RECORD, models)
    assert tuple(expected) == STATE_COLUMNS

    raw_record = {SOURCE_NAMES[name]: str(value) for name, value in RECORD.items()}
    input_df = spark.createDataFrame([RECORD | {"record_no": 0}])
    for data in ([raw_record], pd.DataFrame([RECORD]), input_df):
        assert [row.asDict() for row in score(spark, data, models).collect()] == [
            {"record_no": 0} | expected
        ]


@pytest.mark.parametrize(
    ("data", "error", "words"),
    [
        ([RECORD, RECORD | {"product_type": "X"}], InvalidRecordsError, "'X'"),
        (
            [RECORD | {"product_type": n} for n in range(12)],
            InvalidRecordsError,
            "12 other values.*invalid_records",
        ),
        (RECORD | {"torque_nm": "high"}, InvalidRecordsError, "torque_nm"),
        (RECORD | {"air_temp_k": 0}, InvalidRecordsError, "air_temp_k"),
        ({"product_type": "L"}, MissingColumnsError, "air_temp_k, process_temp_k"),
        ("L,300,310,1500,40,100", TypeError, "str"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, models, data, error, words):
    with pytest.raises(error, match=words):
        score(spark, data, models)


def test_strict_validation_raises_on_invalid_batch(spark, odd_dir):
    with pytest.raises(InvalidRecordsError, match="product_type must be one of"):
        gate_feed_batches(spark, odd_dir, strict=True)
