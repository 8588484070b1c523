"""Readers for the input tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, transform

from spindlewatch.functions.text import parse_integer, parse_number, parse_text
from spindlewatch.schema import (
    INPUTS,
    SOURCE_NAMES,
    STREAM_SCHEMAS,
    TELEMETRY_COLUMNS,
    TELEMETRY_TYPES,
    require_columns,
)
from spindlewatch.sources.appends import AppendTable
from spindlewatch.sources.csv_files import read_csv_lines
from spindlewatch.sources.snapshots import SnapshotTable, key_ranges
from spindlewatch.sources.storage import exists

# Output tables of the merge job and the streaming ingestion job, respectively.
STORED_TELEMETRY = "stored_telemetry"
LIVE_TELEMETRY = "live_telemetry"
UDIS_PER_PARTITION = 100_000

_TELEMETRY_FORMATS = ("parquet", "csv", "json")


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read the Parquet table ``name`` and validate that it has the required columns."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), required, name
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename source columns, such as ``Torque [Nm]``, to their canonical names."""
    column_mapping = {source: name for name, source in SOURCE_NAMES.items()}
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))


def conform_telemetry(
    df: DataFrame, required: Iterable[str] = TELEMETRY_COLUMNS
) -> DataFrame:
    """Normalize column names, validate required columns and replace NaN with null, as the operators expect."""
    df = require_columns(normalize_column_names(df), required, "telemetry")
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in TELEMETRY_TYPES and dtype in ("float", "double")
    ]
    return df.withColumns(
        {name: expr(f"nanvl({name}, double(null))") for name in float_cols}
    )


def parse_telemetry(raw_df: DataFrame) -> DataFrame:
    """Parse string telemetry columns into their schema types. Unparseable values become null."""
    dtypes = {
        name: TELEMETRY_TYPES[name]
        for name in raw_df.columns
        if name in TELEMETRY_TYPES
    }
    parsers = {"string": parse_text, "double": parse_number}
    parsed_cols = {
        name: parsers[dtype](col(name))
        for name, dtype in dtypes.items()
        if dtype in parsers
    }
    if int_cols := [name for name in dtypes if name not in parsed_cols]:
        # Inlining this parser once per column would make the generated code too large for the JVM to compile.
        raw_df = raw_df.withColumn(
            "_integers", transform(array(*int_cols), parse_integer)
        )
        parsed_cols |= {
            name: expr(f"try_cast(_integers[{i}] AS {dtypes[name]})")
            for i, name in enumerate(int_cols)
        }
    return raw_df.withColumns(parsed_cols).drop("_integers")


def stored_telemetry(spark: SparkSession, base_dir: str) -> SnapshotTable:
    """Return the merged telemetry table, partitioned by udi range. Each row records the file that last updated it."""
    schema = f"{STREAM_SCHEMAS['telemetry']}, source_file_id bigint"
    return SnapshotTable(
        spark,
        f"{base_dir}/{STORED_TELEMETRY}",
        schema,
        key_ranges("udi", UDIS_PER_PARTITION),
    )


def _find_telemetry(spark: SparkSession, data_dir: str) -> tuple[str, str] | None:
    """Return the source type and path of the telemetry in ``data_dir``, or None if there is none."""
    if stored_telemetry(spark, data_dir).latest_version() is not None:
        return STORED_TELEMETRY, data_dir
    for file_format in _TELEMETRY_FORMATS:
        if exists(spark, f"{data_dir}/telemetry.{file_format}"):
            return file_format, f"{data_dir}/telemetry.{file_format}"
    if AppendTable(spark, data_dir, LIVE_TELEMETRY).last_batch() is not None:
        return LIVE_TELEMETRY, data_dir
    return None


def has_telemetry(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains a telemetry table."""
    return _find_telemetry(spark, data_dir) is not None


def read_telemetry(
    spark: SparkSession, data_dir: str, required: Iterable[str] = TELEMETRY_COLUMNS
) -> DataFrame:
    """Read ``telemetry.parquet``, ``.csv`` or ``.json`` from ``data_dir``, which may also be the file itself.

    Text formats are read as strings and parsed like exports, so malformed values become null. If ``data_dir``
    is the output of a merge or streaming ingestion job, only committed rows are read.
    """
    source = _find_telemetry(spark, data_dir)
    suffix = data_dir.rpartition(".")[2]
    if not source and not (suffix in _TELEMETRY_FORMATS and exists(spark, data_dir)):
        supported_types = ", ".join(
            (*_TELEMETRY_FORMATS, STORED_TELEMETRY, LIVE_TELEMETRY)
        )
        raise FileNotFoundError(f"No telemetry table ({supported_types}) at {data_dir}")
    source_type, path = source or (suffix, data_dir)
    readers = {
        "parquet": lambda: spark.read.parquet(path),
        "csv": lambda: spark.read.csv(
            path, header=True, enforceSchema=False, escape='"'
        ),
        "json": lambda: spark.read.json(path, primitivesAsString=True),
        STORED_TELEMETRY: lambda: stored_telemetry(spark, path)
        .read()
        .select(*TELEMETRY_COLUMNS),
        LIVE_TELEMETRY: lambda: AppendTable(spark, path, LIVE_TELEMETRY).read(
            STREAM_SCHEMAS["telemetry"]
        ),
    }
    df = conform_telemetry(readers[source_type](), required)
    return parse_telemetry(df) if source_type in ("csv", "json") else df


def csv_exports(spark: SparkSession, data_dir: str) -> str | None:
    """Locate the CSV exports: the ``exports`` subdirectory, or else ``data_dir``, which may be a single file.

    Return None if the exports are provided as the ``export_lines`` table.
    """
    if exists(spark, f"{data_dir}/export_lines.parquet"):
        return None
    for path in (f"{data_dir}/exports", data_dir):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"No exports at {data_dir}: it does not exist")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports as one row per line. Rows read directly from CSV files also include ``file_name``."""
    if csv_path := csv_exports(spark, data_dir):
        return read_csv_lines(spark, csv_path)
    columns = ("file_id", "line_no", "line_text")
    return read_table(spark, data_dir, "export_lines", columns).select(*columns)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records that machines uploaded for scoring, with their inputs as unparsed strings."""
    return read_table(spark, data_dir, "scoring_feed", ("record_id", *INPUTS))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring service requests and their JSON payloads."""
    return read_table(spark, data_dir, "scoring_requests", ("request_id", "payload"))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged classifier predictions for holdout cycles."""
    required = ("udi", "model_name", "actual", "predicted", "probability")
    return read_table(spark, data_dir, "holdout_scores", required)


def read_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores logged by the outlier detectors on the plant gateways."""
    return read_table(
        spark, data_dir, "detector_scores", ("udi", "detector", "raw_score")
    )
