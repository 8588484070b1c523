"""Test that ingestion and audit jobs compute shared intermediate results only once. All test data is synthetic."""

import pandas as pd
import pytest

from spindlewatch.cli import JOBS
from spindlewatch.operators import exports
from spindlewatch.plans import audit
from spindlewatch.session import MAX_TASK_ROWS
from tests.odd_tables import HEADER
from tests.support import read_report, make_reading, write_tables

LINES = [
    (1, 1, HEADER),
    (1, 2, "5,L5"),
    (1, 3, "," * 14),
    (2, 1, "UDI"),
    (2, 2, "6"),
    (3, 2, "7,L7"),
    (4, 2, ""),
]


@pytest.fixture
def rows_computed(spark, monkeypatch):
    """Return a helper that patches a function to count its output rows in an accumulator, including recomputations."""

    def instrument(module, func_name):
        original = getattr(module, func_name)
        accumulator = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        def wrapper(*args):
            df = original(*args)
            return df.mapInArrow(count_rows, df.schema)

        monkeypatch.setattr(module, func_name, wrapper)
        return accumulator

    return instrument


def test_audit_scans_telemetry_four_times(spark, tmp_path, rows_computed):
    scanned_row_count = rows_computed(audit, "read_telemetry")
    JOBS["audit_telemetry"](
        spark,
        write_tables(tmp_path, telemetry=[make_reading(udi) for udi in range(10)]),
    )
    assert scanned_row_count.value == 4 * 10


def test_upsert_computes_headers_once(spark, tmp_path, rows_computed):
    header_row_count = rows_computed(exports, "header_lines")
    JOBS["upsert_telemetry_exports"](
        spark, write_tables(tmp_path / "in", export_lines=LINES), str(tmp_path)
    )

    rejected_pdf = pd.read_parquet(tmp_path / "refused_files.parquet")
    assert sorted(zip(rejected_pdf.file_id, rejected_pdf.data_lines)) == [
        (2, 1),
        (3, 1),
        (4, 0),
    ]
    assert header_row_count.value == 2


def test_micro_batch_computes_quarantined_lines_once(spark, tmp_path, rows_computed):
    quarantined_row_count = rows_computed(exports, "quarantined_lines")
    JOBS["stream_ingest_exports"](
        spark, write_tables(tmp_path / "in", export_lines=LINES), str(tmp_path)
    )

    quarantined_pdf = pd.read_parquet(tmp_path / "live_quarantined_lines.parquet")
    assert sorted(quarantined_pdf.reason) == [
        "no_header",
        "refused_file",
        "too_many_fields",
    ]
    assert quarantined_row_count.value == 3


@pytest.mark.parametrize("task_rows", [2, MAX_TASK_ROWS.default])
def test_report_counts_duplicates_and_rows_missing_type_label_or_udi(
    spark, tmp_path, task_rows
):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, task_rows)
    blank = (None,) * 14
    failed = make_reading(
        1, product_type=None, machine_failure=1, twf=1, torque_nm=900.0
    )
    rows = [
        make_reading(1),
        make_reading(1),
        failed,
        make_reading(None, product_type="", machine_failure=None),
        blank,
        blank,
    ]
    summary = JOBS["audit_telemetry"](
        session, write_tables(tmp_path, telemetry=rows), str(tmp_path)
    ).first()

    assert summary == (6, 31, 2, 4, 4, 2, 1, 2.0, 1, 0, 0, 1, 0, False)
    (report,) = read_report(tmp_path, "data_quality_report")
    type_counts = [
        (entry["category"], entry["row_count"])
        for entry in report["product_types"]["by_size"]
    ]
    assert type_counts == [("L", 2), ("", 1)]
    assert list(report["failure_modes"]["twf"].values()) == [4, 1, 25.0, 1, 0]
    assert (
        report["missing_by_column"]["udi"] == 3
        and report["violations_by_sensor"]["torque_nm"] == 1
    )


def test_report_has_zero_counts_for_empty_table(spark, empty_dir, tmp_path):
    JOBS["audit_telemetry"](spark, empty_dir, str(tmp_path))

    (report,) = read_report(tmp_path, "data_quality_report")
    assert report["total_columns"] == 14 and set(
        report["missing_by_column"].values()
    ) == {0}
    assert list(report["failure_modes"]["twf"].values()) == [0, 0, None, 0, 0]
