"""Streaming job that incrementally ingests CSV exports as their lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from spindlewatch.operators import exports
from spindlewatch.operators.reshape import alias_columns, repartition_small_scan
from spindlewatch.schema import STREAM_SCHEMAS
from spindlewatch.session import run_concurrently
from spindlewatch.sources import storage
from spindlewatch.sources.appends import AppendTable
from spindlewatch.sources.csv_files import CSV_PATTERN, read_csv_lines
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.snapshots import SnapshotTable, key_ranges
from spindlewatch.sources.tables import LIVE_TELEMETRY, csv_exports
from spindlewatch.streaming.runner import stream_file_paths, read_stream, run_stream

_LINE_COLUMNS = ("file_id", "line_no", "line_text")
_LEDGER_COUNTS = ("loaded_lines", "quarantined_lines", "empty_lines")
_LEDGER_SCHEMA = "file_id bigint, accepted boolean, header string, " + ", ".join(
    f"{n} bigint" for n in _LEDGER_COUNTS
)
_FILES_PER_PARTITION = 10_000
# Quarantine partition for lines awaiting a header. Unlike the per-batch partitions, every batch overwrites it.
_PENDING_PARTITION = -1


def _updated_ledger(
    ledger: DataFrame, headers: DataFrame, classified: DataFrame
) -> DataFrame:
    """Merge a micro-batch's per-file changes into the ledger. Pending lines count as quarantined until loaded."""
    loaded, empty = (
        count_if(col("outcome") == outcome)
        for outcome in (exports.LOADED, exports.EMPTY)
    )
    counts = classified.groupBy("file_id").agg(
        *alias_columns(
            loaded_lines=loaded,
            quarantined_lines=count_if("is_new") - loaded - empty,
            empty_lines=empty,
        )
    )
    header_checks = exports.describe_headers(
        headers.withColumn("header", col("line_text"))
    )
    entries = ledger.unionByName(counts, True).unionByName(
        header_checks.select("file_id", "accepted", "header"), True
    )
    totals = {name: f"coalesce(sum({name}), 0)" for name in _LEDGER_COUNTS}
    return entries.groupBy("file_id").agg(
        *alias_columns(
            accepted="count_if(accepted) > 0", header="max(header)", **totals
        )
    )


class _ExportLoader:
    """Ingests export lines by micro-batch, buffering lines that arrive before their file's header.

    Each batch reads only the pending lines and the ledger partitions for its own files, so its cost does not
    grow with the number of previous batches.
    """

    def __init__(self, output: OutputFolder):
        spark = output.spark
        output_dir = output.path
        partitioning = key_ranges("file_id", _FILES_PER_PARTITION)
        self._telemetry = AppendTable(spark, output_dir, LIVE_TELEMETRY)
        self._quarantine = AppendTable(spark, output_dir, "live_quarantined_lines")
        self._waiting = SnapshotTable(
            spark, f"{output_dir}/lines_before_header", STREAM_SCHEMAS["export_lines"]
        )
        self._ledger = SnapshotTable(
            spark, f"{output_dir}/export_ledger", _LEDGER_SCHEMA, partitioning
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Parse and write the new lines, along with any pending lines whose header arrived in this batch."""
        new_headers = exports.header_lines(lines)
        headers = new_headers
        pending = lines.select(*_LINE_COLUMNS, lit(True).alias("is_new"))
        affected_partitions = self._ledger.partitions_of(lines) if batch_id else None
        ledger = self._ledger.read(batch_id, affected_partitions)
        if batch_id:
            headers = headers.union(
                ledger.filter("header IS NOT NULL").select("file_id", "header")
            )
            pending = pending.union(
                self._waiting.read(before=batch_id).withColumn("is_new", lit(False))
            )

        layouts = exports.file_layouts(headers)
        classified = exports.classify_lines(pending, layouts)
        parsed = exports.parse_loaded_lines(
            exports.classify_lines(repartition_small_scan(pending), layouts)
        )
        quarantined = storage.store(exports.quarantined_lines(classified))
        is_pending = col("reason") == exports.NO_HEADER
        run_concurrently(
            lines.sparkSession,
            lambda: self._telemetry.append(batch_id, parsed),
            lambda: self._quarantine.append(batch_id, quarantined.filter(~is_pending)),
            lambda: self._quarantine.append(
                _PENDING_PARTITION, quarantined.filter(is_pending)
            ),
            lambda: self._waiting.commit(
                batch_id, quarantined.filter(is_pending).select(*_LINE_COLUMNS)
            ),
            lambda: self._ledger.commit(
                batch_id,
                _updated_ledger(ledger, new_headers, classified),
                affected_partitions,
            ),
        )

    def ledger(self) -> DataFrame:
        """Return the ingestion ledger, with one row per file."""
        return self._ledger.read().drop("header")


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV files, or export lines arriving in any order, and return a ledger of per-file line counts.

    Appends to ``live_telemetry``, which the analysis jobs read from the output directory. ``live_quarantined_lines``
    contains exactly the lines that the ledger counts as quarantined. Lines quarantined only for a missing header
    are released once it arrives.
    """
    output = OutputFolder(spark, output_dir)
    csv_path = csv_exports(spark, data_dir)
    loader = _ExportLoader(output)

    def ingest_files(files: DataFrame, batch_id: int) -> None:
        loader.store(
            read_csv_lines(spark, *(file.path for file in files.distinct().collect())),
            batch_id,
        )

    if csv_path is None:
        stream = read_stream(spark, data_dir, "export_lines", files_per_batch)
        write_batch = loader.store
    else:
        stream = stream_file_paths(spark, csv_path, CSV_PATTERN, files_per_batch)
        write_batch = ingest_files
    run_stream(stream, "exports", output, write_batch, interval)
    return loader.ledger()
