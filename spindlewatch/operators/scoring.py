"""Apply the models to valid records. Each record is scored independently of the others."""

from collections.abc import Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    row_number,
    struct,
    to_date,
)

from spindlewatch.functions import risk
from spindlewatch.functions.numeric import is_finite, round_even
from spindlewatch.functions.physics import numeric_features
from spindlewatch.models.deployed import DeployedModels
from spindlewatch.models.isolation import OutlierDetector
from spindlewatch.models.preprocessing import PreprocessorModel
from spindlewatch.operators.reshape import (
    aggregate_to_rows,
    explode_structs,
    make_struct,
)
from spindlewatch.operators.validation import require_valid, valid_records
from spindlewatch.schema import INPUTS, LABEL, SOURCE_NAMES
from spindlewatch.sources.tables import normalize_column_names

RISK_COLUMNS = ("predicted_failure", "failure_probability", "risk_level")
OUTLIER_COLUMNS = ("is_anomaly", "anomaly_label", "anomaly_score")
STATE_COLUMNS = (*INPUTS, *RISK_COLUMNS, *OUTLIER_COLUMNS, "diagnostic_interpretation")
RESPONSE_COLUMNS = (
    *RISK_COLUMNS,
    "is_anomaly",
    "anomaly_score",
    "diagnostic_interpretation",
)

# Standard operating scenarios: type, air and process temperature, speed, torque, wear.
STANDARD_SCENARIOS = {
    "demo_healthy": ("M", 298.2, 308.7, 1500, 40.0, 30),
    "demo_overstrain": ("L", 302.5, 311.2, 1280, 65.5, 210),
    "demo_power": ("H", 300.5, 310.2, 2750, 8.5, 95),
    "preset_healthy": ("M", 298.5, 308.7, 1520, 39.5, 35),
    "preset_overstrain": ("L", 302.2, 311.5, 1260, 68.0, 215),
    "preset_heat": ("L", 304.1, 312.8, 1420, 52.0, 110),
    "preset_power": ("H", 300.2, 309.8, 2780, 8.2, 85),
    "preset_default": ("L", 300.0, 310.0, 1500, 40.0, 100),
}

Record = Mapping[str, Any]


def with_failure_risk(records: DataFrame, classifier: Transformer) -> DataFrame:
    """Add the predicted class, rounded failure probability and risk level. ``probability`` stays unrounded."""
    probability = col("probability")
    return classifier.transform(records).withColumns(
        {
            "failure_probability": risk.round_score(probability),
            "risk_level": risk.risk_level(probability),
        }
    )


def with_outlier_prediction(records: DataFrame, detector: OutlierDetector) -> DataFrame:
    """Add the anomaly flag, label, status and rounded score."""
    return detector.transform(records).withColumns(
        {
            "anomaly_score": risk.round_score("anomaly_score"),
            "anomaly_status": risk.anomaly_status(col("is_anomaly")),
        }
    )


def with_model_predictions(records: DataFrame, models: DeployedModels) -> DataFrame:
    """Add the classifier and outlier detector predictions without a shuffle."""
    return with_outlier_prediction(
        with_failure_risk(records, models.classifier), models.detector
    )


def with_machine_state(records: DataFrame, models: DeployedModels) -> DataFrame:
    """Add both models' predictions and the diagnosis derived from them."""
    return with_model_predictions(records, models).withColumns(dict(risk.diagnosis()))


def current_states(latest_records: DataFrame, models: DeployedModels) -> DataFrame:
    """Return the failure risk and anomaly flag for each machine's latest record."""
    return with_model_predictions(latest_records, models).select(
        "machine_id",
        "record_id",
        "measured_at",
        "failure_probability",
        "risk_level",
        "is_anomaly",
    )


def priority_list(states: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` machines by failure probability, ranked from 1."""
    sort_order = desc("failure_probability"), asc("machine_id")
    priority_no = row_number().over(Window.orderBy(*sort_order))
    return (
        states.orderBy(*sort_order)
        .limit(top_n)
        .select(priority_no.alias("priority_no"), "*")
    )


def prediction_log(
    labelled_df: DataFrame, classifiers: Mapping[str, Transformer]
) -> DataFrame:
    """Score labelled rows with several classifiers in one scan, returning the long format used for evaluation."""
    for name, classifier in classifiers.items():
        result = make_struct(
            model_name=name,
            predicted=col("predicted_failure"),
            probability=col("probability"),
        )
        labelled_df = classifier.transform(labelled_df).withColumn(name, result)
    return labelled_df.select(
        "udi",
        col(LABEL).alias("actual"),
        explode_structs(col(name) for name in classifiers),
    )


def operator_status(predictions: DataFrame) -> DataFrame:
    """Return the operator-facing machine status, risk level and risk percentage for each logged prediction."""
    probability = col("probability")
    return predictions.where(is_finite(probability)).select(
        "udi",
        "model_name",
        risk.machine_status(probability, col("predicted")).alias("machine_status"),
        risk.risk_level(probability).alias("risk_level"),
        round_even(100 * risk.round_score(probability), 1).alias("risk_pct"),
    )


def drift_by_day(records: DataFrame, baseline: PreprocessorModel) -> DataFrame:
    """Return each numeric feature's daily mean and its shift from the baseline in standard deviations."""
    dated_df = records.where(col("measured_at").isNotNull()).withColumn(
        "measured_day", to_date("measured_at")
    )
    feature_stats = (
        make_struct(
            feature=name,
            records=count("*"),
            mean_value=avg(value),
            mean_shift=baseline.standardise(name, avg(value)),
        )
        for name, value in numeric_features().items()
    )
    return aggregate_to_rows(dated_df, feature_stats, ["measured_day"])


def _records_to_df(spark: SparkSession, records: Sequence[Record]) -> DataFrame:
    """Convert Python records to numbered rows of strings, so they are validated exactly like the feed."""
    columns = {"record_no": pa.array(range(len(records)), pa.int64())}
    for name in INPUTS:
        keys = (name, SOURCE_NAMES[name])
        if any(key in record for record in records for key in keys):
            values = (record.get(keys[0], record.get(keys[1])) for record in records)
            columns[name] = pa.array(
                (None if value is None else str(value) for value in values), pa.string()
            )
    return spark.createDataFrame(pa.table(columns))


def score(
    spark: SparkSession,
    data: Record | list[Record] | pd.DataFrame | DataFrame,
    models: DeployedModels,
) -> dict[str, Any] | DataFrame:
    """Score a record, a list of records or a DataFrame. Inputs may use normalised or source column names.

    A single record returns a dict. A list or pandas DataFrame returns a Spark DataFrame numbered by ``record_no``,
    and a Spark DataFrame keeps its other columns. Raises ``InvalidRecordsError`` if any record is invalid.
    """
    if isinstance(data, Mapping):
        return score(spark, [data], models).drop("record_no").first().asDict()
    if isinstance(data, pd.DataFrame):
        data = data.to_dict("records")
    if isinstance(data, list) and all(isinstance(record, Mapping) for record in data):
        data = _records_to_df(spark, data)
    if not isinstance(data, DataFrame):
        raise TypeError(
            f"Cannot score a {type(data).__name__}: expected a record, a list of them or a table"
        )

    input_df = require_valid(normalize_column_names(data))
    passthrough_columns = [
        f"`{name}`" for name in input_df.columns if name not in STATE_COLUMNS
    ]
    records = valid_records(
        input_df.withColumn("carried", struct(*passthrough_columns)), ["carried"]
    )
    return with_machine_state(records, models).select("carried.*", *STATE_COLUMNS)


def standard_scenarios(spark: SparkSession) -> DataFrame:
    """Return one record per standard scenario, with its name in ``scenario``."""
    rows = [
        dict(zip(INPUTS, values), scenario=name)
        for name, values in STANDARD_SCENARIOS.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
