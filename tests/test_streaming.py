"""Test that streaming jobs match batch results regardless of input order, micro-batch boundaries and restarts."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spindlewatch.cli import JOBS
from spindlewatch.sources.appends import AppendTable
from spindlewatch.sources.snapshots import SnapshotTable
from spindlewatch.statements import sql_statements
from tests.odd_tables import HEADER
from tests.support import make_arrow_table, assert_same_rows, copy_models, run_sql

SOURCES = {
    "stream_machine_state": "scoring_feed",
    "stream_latest_machine_state": "scoring_feed",
    "stream_daily_alert_rates": "scoring_feed",
    "stream_ingest_exports": "export_lines",
    "stream_quality_counters": "telemetry",
    "stream_model_monitor": "holdout_scores",
}


def write_stream_file(data_dir, table_name, file_index, arrow_table):
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, data_dir / f"{table_name}.parquet" / f"piece-{file_index}.parquet"
    )


def inject_failure_after_write(monkeypatch, batch):
    """Patch the sinks to fail after writing the given micro-batch, before Spark commits it to the checkpoint."""

    def with_failure(write):
        def write_then_fail(table, batch_id, *args):
            write(table, batch_id, *args)
            if batch_id == batch:
                raise RuntimeError("simulated crash")

        return write_then_fail

    monkeypatch.setattr(AppendTable, "append", with_failure(AppendTable.append))
    monkeypatch.setattr(SnapshotTable, "commit", with_failure(SnapshotTable.commit))


@pytest.mark.parametrize(("job", "table"), SOURCES.items())
def test_out_of_order_stream_matches_batch_after_crash_recovery(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    source = pq.read_table(f"{odd_dir}/{table}.parquet")
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    chunks = [
        source.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(source)), 3
        )
    ]

    def run_stream():
        return JOBS[job](spark, str(data_dir), str(out_dir), files_per_batch=1)

    def query_expected(name):
        return run_sql(odd_dir, sql_statements()[name])

    write_stream_file(data_dir, table, 0, chunks[0])
    write_stream_file(data_dir, table, 1, chunks[1])
    copy_models(odd_dir, data_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_failure_after_write(patch, batch=1)
        run_stream()
    write_stream_file(data_dir, table, 2, chunks[2])

    assert_same_rows(run_stream(), query_expected(job))
    assert_same_rows(run_stream(), query_expected(job))
    side_tables = {
        "stream_machine_state": (
            "live_quarantined_records",
            "quarantine_invalid_records",
        ),
        "stream_ingest_exports": ("live_telemetry", "ingest_telemetry_exports"),
    }
    if job in side_tables:
        df = spark.read.parquet(f"{out_dir}/{side_tables[job][0]}.parquet")
        expected = query_expected(side_tables[job][1])
        assert_same_rows(df.select(*expected.column_names), expected)


def test_quarantined_lines_are_reprocessed_when_header_arrives(spark, tmp_path):
    data_dir = tmp_path / "in [1]"
    out_dir = tmp_path / "out"

    def ingest_lines(file_index, lines):
        write_stream_file(
            data_dir,
            "export_lines",
            file_index,
            make_arrow_table("export_lines", lines),
        )
        ledger = JOBS["stream_ingest_exports"](
            spark, str(data_dir), str(out_dir)
        ).collect()
        assert (
            len(pd.read_parquet(out_dir / "live_quarantined_lines.parquet"))
            == ledger[0].quarantined_lines
        )
        return list(map(tuple, ledger))

    assert ingest_lines(0, [(1, 2, "5,L5"), (1, 3, "," * 14), (1, 4, "")]) == [
        (1, False, 0, 2, 1)
    ]
    assert ingest_lines(1, [(1, 1, HEADER)]) == [(1, True, 1, 1, 1)]
    assert ingest_lines(2, [(1, 5, "6,L6")]) == [(1, True, 2, 1, 1)]
    assert sorted(pd.read_parquet(out_dir / "live_telemetry.parquet").udi) == [5, 6]
    quarantined_pdf = pd.read_parquet(out_dir / "live_quarantined_lines.parquet")
    assert list(zip(quarantined_pdf.line_no, quarantined_pdf.reason)) == [
        (3, "too_many_fields")
    ]


def test_stream_preserves_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    JOBS["stream_latest_machine_state"](spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="telemetry"):
        JOBS["stream_quality_counters"](spark, str(tmp_path))
