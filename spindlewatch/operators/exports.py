"""Parse incoming CSV files using each file's own header, and upsert them into stored telemetry.

Files arrive as rows of ``file_id, line_no, line_text``; ``file_name`` is passed through if present. Only headers are
shuffled or broadcast. Lines are parsed in their input partitions, so one huge file scales as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from spindlewatch.functions.text import split_csv, unquote
from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.reshape import projection_barrier, alias_columns
from spindlewatch.schema import SOURCE_NAMES, TELEMETRY_COLUMNS
from spindlewatch.sources.storage import store
from spindlewatch.sources.tables import parse_telemetry

_BYTE_ORDER_MARK = "\ufeff"

# Possible outcomes for a data line.
LOADED = "loaded"
EMPTY = "empty"
NO_HEADER = "no_header"
REFUSED_FILE = "refused_file"
TOO_MANY_FIELDS = "too_many_fields"


def _file_columns(lines: DataFrame) -> list[str]:
    return [name for name in ("file_name", "file_id") if name in lines.columns]


def header_lines(lines: DataFrame) -> DataFrame:
    """Return the header (line 1) of each file that has one."""
    return lines.filter(col("line_no") == 1).select("file_id", "line_text")


def _header_names(header: Column) -> Column:
    text = regexp_replace(header, f"^{_BYTE_ORDER_MARK}", "")
    return when(text != "", transform(split_csv(text), unquote)).otherwise(array())


def describe_headers(headers: DataFrame) -> DataFrame:
    """Validate each header against the required columns; ``positions`` holds each telemetry column's index."""
    names = col("names")
    required = lit(list(SOURCE_NAMES.values()))
    missing = array_join(array_except(required, names), "|")
    metadata_cols = {
        "header_columns": size(names),
        "missing_names": missing,
        "extra_names": array_join(
            F.filter(names, lambda name: ~array_contains(required, name)), "|"
        ),
        "accepted": missing == "",
        "positions": transform(
            required, lambda name: (array_position(names, name) - 1).cast("int")
        ),
    }
    with_names = headers.withColumn("names", _header_names(col("line_text")))
    return with_names.withColumns(metadata_cols).drop("names", "line_text")


def validate_files(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return one validation result per file, even without a header. Pass stored ``header_lines`` to avoid a scan."""
    headers = header_lines(lines) if headers is None else headers
    is_data = (col("line_no") > 1) & (col("line_text") != "")
    files = lines.groupBy(*_file_columns(lines)).agg(
        count_if(is_data).alias("data_lines")
    )
    return describe_headers(files.join(headers, "file_id", "left")).select(
        *_file_columns(lines),
        "header_columns",
        "missing_names",
        "extra_names",
        "accepted",
        "data_lines",
    )


def refused_files(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return the rejected files and the required columns that each is missing."""
    rejected = validate_files(lines, headers).filter(~col("accepted"))
    return rejected.select(*_file_columns(lines), "missing_names", "data_lines")


def file_layouts(headers: DataFrame) -> Lookup:
    """Build a lookup of the header metadata needed to parse each file's data lines."""
    layouts = describe_headers(headers).select(
        "file_id", "accepted", "header_columns", "positions"
    )
    return Lookup(layouts, ["file_id"])


def classify_lines(lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Split each data line into ``fields`` and assign its ``outcome``."""
    outcome = (
        when(col("line_text") == "", EMPTY)
        .when(col("accepted").isNull(), NO_HEADER)
        .when(~col("accepted"), REFUSED_FILE)
        .when(size("fields") > col("header_columns"), TOO_MANY_FIELDS)
        .otherwise(LOADED)
    )
    return (
        layouts.attach_to(lines.filter(col("line_no") > 1), "left")
        .select("*", projection_barrier({"fields": split_csv(col("line_text"))}))
        .withColumn("outcome", outcome)
    )


def _typed_columns(
    classified: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    positions = array(
        *(get("positions", TELEMETRY_COLUMNS.index(name)) for name in columns)
    )
    raw_values = transform(positions, lambda position: unquote(get("fields", position)))
    loaded = classified.filter(col("outcome") == LOADED).withColumn("texts", raw_values)
    parsed = parse_telemetry(
        loaded.select(
            *keep,
            *alias_columns(**{name: f"texts[{i}]" for i, name in enumerate(columns)}),
        )
    )
    return parsed.select(
        *keep, projection_barrier({name: expr(name) for name in columns})
    )


def parse_loaded_lines(classified: DataFrame) -> DataFrame:
    """Parse the loaded lines into telemetry rows. Missing trailing fields become null."""
    return _typed_columns(
        classified, (*_file_columns(classified), "line_no"), TELEMETRY_COLUMNS
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Return the non-empty lines that were not loaded, with their raw text and rejection reason."""
    return classified.filter(~col("outcome").isin(LOADED, EMPTY)).select(
        *_file_columns(classified),
        "line_no",
        "line_text",
        col("outcome").alias("reason"),
    )


def lines_without_udi(classified: DataFrame) -> DataFrame:
    """Return the loaded lines with a null merge key, using the same schema as ``quarantined_lines``."""
    passthrough_cols = (*_file_columns(classified), "line_no", "line_text")
    null_key_lines = _typed_columns(classified, passthrough_cols, ["udi"]).filter(
        col("udi").isNull()
    )
    return null_key_lines.select(*passthrough_cols, lit("no_udi").alias("reason"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate parsed rows by udi, keeping the latest by ``file_id`` and ``line_no``."""
    value_cols = [name for name in TELEMETRY_COLUMNS if name != "udi"]
    return (
        changes.filter(col("udi").isNotNull())
        .groupBy("udi")
        .agg(F.max(struct("file_id", "line_no", *value_cols)).alias("change"))
        .select("udi", "change.*")
    )


def merge_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_changes`` into ``target``, replacing all rows with a matching udi.

    ``target`` tracks the file that last wrote each row in ``source_file_id``, and an older file never overwrites
    a newer one. The merge is idempotent, so files can be applied in a batch, applied individually, or replayed.
    """
    applied_versions = (
        target.filter(col("source_file_id").isNotNull())
        .groupBy("udi")
        .agg(F.max("source_file_id").alias("applied_file_id"))
    )
    upserts = store(
        latest_changes.join(applied_versions, "udi", "left")
        .filter(col("file_id") >= coalesce("applied_file_id", "file_id"))
        .select(*TELEMETRY_COLUMNS, col("file_id").alias("source_file_id"))
    )
    unchanged = Lookup(upserts.select("udi"), ["udi"]).attach_to(target, "left_anti")
    return unchanged.unionByName(upserts)
