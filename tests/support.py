"""Helpers for building small test datasets and comparing results."""

import json
import math
import shutil
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from spindlewatch.schema import FEATURES, SENSORS, STREAM_SCHEMAS, TELEMETRY_COLUMNS

SCHEMAS = STREAM_SCHEMAS | {
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "detector_scores": "udi bigint, detector string, raw_score double",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_reading(udi, **overrides):
    """Build a telemetry row from healthy defaults and the given column overrides."""
    defaults = (udi, "L1", "L", 300.0, 310.0, 1500, 40.0, 100, 0, 0, 0, 0, 0, 0)
    return tuple((dict(zip(TELEMETRY_COLUMNS, defaults)) | overrides).values())


def make_arrow_table(table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write each list of tuples as a Parquet table in ``data_dir`` and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def copy_models(source_dir, target_dir):
    for table in ("saved_models", "model_trees"):
        shutil.copyfile(
            f"{source_dir}/{table}.parquet", f"{target_dir}/{table}.parquet"
        )
    return str(target_dir)


def read_report(output_dir, name):
    """Read the documents of a published JSON report without Spark."""
    (file,) = Path(output_dir, f"{name}.json").glob("*.json")
    return [json.loads(line) for line in file.read_text().splitlines()]


def list_entry_names(directory):
    return {path.name for path in Path(directory).iterdir()}


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value)
            for value, field in zip(row, table.schema)
            if field.type != pa.float64()
        ]
        float_values = [
            value
            for value, field in zip(row, table.schema)
            if field.type == pa.float64()
        ]
        return exact_values, [
            (value is None, float(f"{value or 0:.7g}")) for value in float_values
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} != {right}"


def with_features(pdf: pd.DataFrame) -> pd.DataFrame:
    """Return the complete rows of a pandas DataFrame with all twelve feature columns."""
    pdf = pdf[pdf[list(SENSORS)].abs().lt(math.inf).all(axis=1) & (pdf.air_temp_k != 0)]
    return pdf.assign(
        type_h=pdf.product_type == "H",
        type_l=pdf.product_type == "L",
        type_m=pdf.product_type == "M",
        temp_difference_k=pdf.process_temp_k - pdf.air_temp_k,
        temp_ratio=pdf.process_temp_k / pdf.air_temp_k,
        power_w=pdf.torque_nm * (pdf.rotational_speed_rpm * (2 * math.pi / 60)),
        overstrain_torque_wear=pdf.torque_nm * pdf.tool_wear_min,
    ).astype(dict.fromkeys(FEATURES, float))


def load_complete_readings(data_dir) -> pd.DataFrame:
    return with_features(pd.read_parquet(f"{data_dir}/telemetry.parquet"))


def roc_auc(actual, scores):
    """Compute ROC AUC from average ranks: the probability that a failure scores higher than a normal row."""
    is_failure = pd.Series(actual).to_numpy() == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_failure].mean() - (is_failure.sum() + 1) / 2) / (~is_failure).sum()


def f1_score(actual, predicted):
    return 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum())
