"""Table column names, data types and value domains."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Telemetry columns in table order: (column name, source name in exports and scoring requests, Spark type).
_TELEMETRY = (
    ("udi", "UDI", "bigint"),
    ("product_id", "Product ID", "string"),
    ("product_type", "Type", "string"),
    ("air_temp_k", "Air temperature [K]", "double"),
    ("process_temp_k", "Process temperature [K]", "double"),
    ("rotational_speed_rpm", "Rotational speed [rpm]", "bigint"),
    ("torque_nm", "Torque [Nm]", "double"),
    ("tool_wear_min", "Tool wear [min]", "bigint"),
    ("machine_failure", "Machine failure", "int"),
    ("twf", "TWF", "int"),
    ("hdf", "HDF", "int"),
    ("pwf", "PWF", "int"),
    ("osf", "OSF", "int"),
    ("rnf", "RNF", "int"),
)
TELEMETRY_COLUMNS = tuple(name for name, _, _ in _TELEMETRY)
SOURCE_NAMES = {name: source for name, source, _ in _TELEMETRY}
TELEMETRY_TYPES = {name: dtype for name, _, dtype in _TELEMETRY}

IDENTIFIERS = ("udi", "product_id")
SENSORS = (
    "air_temp_k",
    "process_temp_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
)
INPUTS = ("product_type", *SENSORS)
LABEL = "machine_failure"
MODES = ("twf", "hdf", "pwf", "osf", "rnf")

# Product types, ordered from low to high quality.
PRODUCT_TYPES = ("L", "M", "H")

# Saved trees reference features by their index in FEATURES.
TYPE_FEATURES = {"type_h": "H", "type_l": "L", "type_m": "M"}
ENGINEERED_FEATURES = (
    "temp_difference_k",
    "temp_ratio",
    "power_w",
    "overstrain_torque_wear",
)
NUMERIC_FEATURES = (*SENSORS, *ENGINEERED_FEATURES)
FEATURES = (*TYPE_FEATURES, *NUMERIC_FEATURES)

# Physically plausible range of each sensor (bounds are inclusive).
PHYSICAL_BOUNDS = {
    "air_temp_k": (273.15, 373.15),
    "process_temp_k": (273.15, 373.15),
    "rotational_speed_rpm": (100.0, 10000.0),
    "torque_nm": (0.1, 500.0),
    "tool_wear_min": (0.0, 1000.0),
}

# Explicit schemas for the tables that can be read as streams.
STREAM_SCHEMAS = {
    "telemetry": ", ".join(
        f"{name} {dtype}" for name, dtype in TELEMETRY_TYPES.items()
    ),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "scoring_feed": (
        "record_id bigint, batch_id bigint, machine_id bigint, measured_at timestamp_ntz, "
        "received_at timestamp_ntz, " + ", ".join(f"{name} string" for name in INPUTS)
    ),
    "holdout_scores": "udi bigint, model_name string, actual int, predicted int, probability double",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, subject: str, missing: list[str]):
        super().__init__(f"{subject} lacks mandatory columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str], subject: str) -> DataFrame:
    """Check that ``df`` has all required columns and return it. Extra columns are allowed. Triggers no Spark job."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(subject, missing)
    return df
