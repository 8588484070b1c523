"""End-to-end tests for CSV ingestion and downstream auditing and retraining, using synthetic data."""

import os
from functools import partial

import pandas as pd
import pytest

from spindlewatch.cli import JOBS
from spindlewatch.models.deployed import load_classifier
from spindlewatch.models.ensemble import ModelNotFoundError
from spindlewatch.session import run_concurrently
from spindlewatch.sources.tables import read_telemetry
from tests.hand_made import EXPORT_LINES, write_fixture_folder
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, read_report, make_reading, write_tables

REVERSED_HEADER = ",".join(f'"{name}"' for name in reversed(HEADER.split(",")))
LINES = [
    *EXPORT_LINES,
    (3, 1, f"﻿{REVERSED_HEADER}"),
    (3, 2, "," * 14),
    *(
        (3, line_no, f'0,0,0,0,0,0,5,40,1500,310,300,L,"é, ""{line_no}""",{line_no}')
        for line_no in range(3, 400)
    ),
    (4, 1, HEADER),
]


def write_files(csv_dir, lines):
    csv_dir.mkdir(parents=True, exist_ok=True)
    for file_id in {line[0] for line in lines}:
        line_ending = "\r\n" if file_id % 2 else "\n"
        (csv_dir / f"{file_id}.csv").write_text(
            line_ending.join(text for i, _, text in lines if i == file_id), newline=""
        )
    return str(csv_dir)


@pytest.fixture
def splitting_spark(spark):
    """Return a session that splits even small files across several input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    return session


def test_csv_folder_and_export_lines_table_give_same_results(splitting_spark, tmp_path):
    csv_dir = write_files(tmp_path / "a, [b]", LINES)
    table_dir = write_tables(tmp_path / "table", export_lines=LINES)
    (tmp_path / "a, [b]/notes.txt").write_text("no export")
    loaded_df = JOBS["ingest_csv_folder"](
        splitting_spark, csv_dir, str(tmp_path / "out")
    )

    expected_df = JOBS["ingest_telemetry_exports"](splitting_spark, table_dir)
    assert_same_rows(
        loaded_df,
        expected_df.selectExpr(
            "concat(file_id, '.csv') AS file_name", "* EXCEPT (file_id)"
        ),
    )
    assert loaded_df.where("udi = 399").first()[:4] == ("3.csv", 399, 399, 'é, "399"')
    rejected_pdf = pd.read_parquet(tmp_path / "out/refused_files.parquet")
    quarantined_pdf = pd.read_parquet(tmp_path / "out/quarantined_lines.parquet")
    assert list(zip(rejected_pdf.file_name, rejected_pdf.missing_names)) == [
        ("2.csv", "Type")
    ]
    assert sorted(zip(quarantined_pdf.file_name, quarantined_pdf.line_no)) == [
        ("2.csv", 2),
        ("3.csv", 2),
    ]
    for job in (
        "check_export_schemas",
        "audit_export_files",
        "upsert_telemetry_exports",
        "stream_ingest_exports",
    ):
        runs = (
            partial(JOBS[job], splitting_spark, input_dir)
            for input_dir in (csv_dir, table_dir)
        )
        from_files_df, from_table_df = run_concurrently(splitting_spark, *runs)
        assert_same_rows(from_files_df.drop("file_name"), from_table_df)


def test_ingestion_handles_single_file_empty_folder_and_missing_path(spark, tmp_path):
    assert JOBS["ingest_csv_folder"](spark, str(tmp_path)).count() == 0
    (tmp_path / "week 1+2.csv").write_text(f"{HEADER}\n7,L7\n")
    assert JOBS["ingest_csv_folder"](spark, f"{tmp_path}/week 1+2.csv").first()[:3] == (
        "week 1+2.csv",
        2,
        7,
    )
    for job in (
        "ingest_csv_folder",
        "check_export_schemas",
        "stream_ingest_exports",
        "audit_telemetry",
    ):
        with pytest.raises(FileNotFoundError, match="absent"):
            JOBS[job](spark, f"{tmp_path}/absent")


def test_upsert_prefers_latest_modified_file_when_names_are_unnumbered(spark, tmp_path):
    for name, mtime in (("a", 2000), ("b", 1000)):
        (tmp_path / f"{name}.csv").write_text(f"{HEADER}\n7,{name}\n")
        os.utime(tmp_path / f"{name}.csv", (mtime, mtime))
    assert [
        row.product_id
        for row in JOBS["upsert_telemetry_exports"](spark, str(tmp_path)).collect()
    ] == ["a"]


def test_upsert_rewrites_only_affected_key_range_partition(spark, tmp_path):
    history = [make_reading(udi) for udi in (1, 100_001, 200_001)]
    output_dir = str(tmp_path / "out")
    JOBS["upsert_telemetry_exports"](
        spark, write_tables(tmp_path, telemetry=history, export_lines=[]), output_dir
    )
    updates_dir = write_files(
        tmp_path / "new",
        [(1, 1, HEADER), (1, 2, "100001,corrected"), (1, 3, "100002,added")],
    )
    JOBS["upsert_telemetry_exports"](spark, updates_dir, output_dir)

    assert [
        path.name for path in tmp_path.glob("out/stored_telemetry/data/2/key_range=*")
    ] == ["key_range=1"]
    merged_rows = sorted(read_telemetry(spark, output_dir).collect())
    assert [row.product_id for row in merged_rows] == ["L1", "corrected", "added", "L1"]


def test_analysis_reads_only_committed_micro_batches(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    JOBS["stream_ingest_exports"](
        spark, write_files(tmp_path / "in", EXPORT_LINES), output_dir
    )
    JOBS["stream_ingest_exports"](
        spark,
        write_files(tmp_path / "in", [(5, 1, HEADER), (5, 2, "8,L8")]),
        output_dir,
    )

    assert JOBS["audit_telemetry"](spark, output_dir).first().total_rows == 4
    (tmp_path / "out/live_telemetry.parquet/micro_batch=1/_SUCCESS").unlink()
    assert read_telemetry(spark, output_dir).count() == 3


@pytest.mark.parametrize(
    ("failing_wear", "winner", "trees"), [(100, "retrained", 100), (250, "deployed", 2)]
)
def test_retrained_forest_is_promoted_only_if_better(
    spark, tmp_path, failing_wear, winner, trees
):
    """All failures are in the new export. The deployed forest predicts them only at the higher tool wear."""
    failures = [
        (1, udi + 2, f"{udi},L1,L,300,310,1500,40,{failing_wear},1")
        for udi in range(20)
    ]
    history = [make_reading(udi, tool_wear_min=10) for udi in range(100)]
    data_dir = write_fixture_folder(
        tmp_path / "in", telemetry=history, export_lines=[(1, 1, HEADER), *failures]
    )
    deployed, retrained = sorted(
        JOBS["promote_retrained_classifier"](spark, data_dir, str(tmp_path)).collect()
    )

    assert retrained == (
        "retrained",
        80,
        20,
        4,
        16,
        0,
        0,
        4,
        1,
        1,
        winner == "retrained",
    )
    assert deployed[4:] == (
        (16, 0, 0, 4, 1, 1, True)
        if winner == "deployed"
        else (16, 0, 4, 0, 0, 0.5, False)
    )
    assert [
        row["candidate"]
        for row in read_report(tmp_path, "promotion")
        if row["selected"]
    ] == [winner]
    assert load_classifier(spark, f"{tmp_path}/models").ensemble.tree_count == trees


def test_promotion_requires_both_classes_deployed_model_and_separate_output_dir(
    spark, tmp_path
):
    promote = JOBS["promote_retrained_classifier"]
    data_dir = write_fixture_folder(
        tmp_path, telemetry=[make_reading(udi) for udi in range(9)], export_lines=[]
    )
    assert promote(spark, data_dir).count() == 0
    with pytest.raises(ModelNotFoundError):
        promote(spark, data_dir, model_dir=f"{tmp_path}/absent")
    with pytest.raises(ValueError, match="another output folder"):
        promote(spark, data_dir, data_dir, f"{data_dir}/models")
