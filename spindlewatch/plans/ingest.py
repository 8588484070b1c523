"""Jobs that ingest CSV exports, either from files or from a data directory's ``export_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import audit, exports
from spindlewatch.operators.reshape import repartition_small_scan
from spindlewatch.schema import TELEMETRY_COLUMNS
from spindlewatch.session import run_concurrently
from spindlewatch.sources.csv_files import read_csv_lines
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import exists, materialize, scratch_scope, store
from spindlewatch.sources.tables import (
    has_telemetry,
    read_export_lines,
    read_telemetry,
    stored_telemetry,
)


def _classified_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return exports.classify_lines(
        repartition_small_scan(lines), exports.file_layouts(headers)
    )


def check_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's header against the required columns, and report missing and extra columns."""
    return exports.validate_files(read_export_lines(spark, data_dir))


def _publish_typed(lines: DataFrame, output: OutputFolder) -> DataFrame:
    classified = _classified_lines(lines, exports.header_lines(lines))
    telemetry, *_ = run_concurrently(
        output.spark,
        lambda: output.write_table("telemetry", exports.parse_loaded_lines(classified)),
        lambda: output.write_table("refused_files", exports.refused_files(lines)),
        lambda: output.write_table(
            "quarantined_lines", exports.quarantined_lines(classified)
        ),
    )
    return telemetry


@scratch_scope()
def ingest_telemetry_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the accepted exports into one typed table, recording each row's source file and line number.

    Writes ``telemetry``, ``refused_files`` and ``quarantined_lines``.
    """
    return _publish_typed(
        read_export_lines(spark, data_dir), OutputFolder(spark, output_dir)
    )


@scratch_scope()
def ingest_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a CSV file or directory, recording each row's source file name and line number.

    Each file is parsed using its own header. Line endings, a byte order mark, column order and quoting do not
    affect the result. Writes ``telemetry``, ``refused_files`` and ``quarantined_lines``.
    """
    if not exists(spark, data_dir):
        raise FileNotFoundError(f"No CSV files at {data_dir}: it does not exist")
    return _publish_typed(
        read_csv_lines(spark, data_dir), OutputFolder(spark, output_dir)
    ).drop("file_id")


def audit_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each accepted file separately to trace missing values, duplicates and out-of-range values to their source.

    Writes ``refused_files``.
    """
    lines = read_export_lines(spark, data_dir)
    layouts, _ = run_concurrently(
        spark,
        lambda: exports.file_layouts(exports.header_lines(lines)),
        lambda: OutputFolder(spark, output_dir).write_table(
            "refused_files", exports.refused_files(lines)
        ),
    )
    parsed_df = exports.parse_loaded_lines(
        exports.classify_lines(repartition_small_scan(lines), layouts)
    )
    return audit.audit_files(
        parsed_df, layouts.rows.filter("accepted").select("file_id")
    )


@scratch_scope()
def upsert_telemetry_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected readings into ``stored_telemetry``, rewriting only the affected ``udi`` ranges.

    The table is initialised from the data directory's telemetry, or starts empty if there are only exports. Also
    writes ``refused_files`` and ``quarantined_lines``. The job is idempotent.
    """
    output = OutputFolder(spark, output_dir)
    lines = read_export_lines(spark, data_dir)
    headers = materialize(exports.header_lines(lines))
    classified = _classified_lines(lines, headers)
    table = stored_telemetry(spark, output.path)
    quarantined = exports.quarantined_lines(classified).unionByName(
        exports.lines_without_udi(classified)
    )

    def upsert_changes() -> None:
        changes, version = (
            exports.get_latest_changes(exports.parse_loaded_lines(classified)),
            table.latest_version(),
        )
        if version is None and has_telemetry(spark, data_dir):
            history = read_telemetry(spark, data_dir).selectExpr(
                *TELEMETRY_COLUMNS, "bigint(null) AS source_file_id"
            )
            table.commit(1, exports.merge_changes(history, changes))
        else:
            changes = store(changes)
            table.merge(
                (version or 0) + 1,
                changes,
                lambda target: exports.merge_changes(target, changes),
            )

    run_concurrently(
        spark,
        upsert_changes,
        lambda: output.write_table(
            "refused_files", exports.refused_files(lines, headers)
        ),
        lambda: output.write_table("quarantined_lines", quarantined),
    )
    return table.read()
