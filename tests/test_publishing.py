"""Tests for job inputs, published outputs, error handling and the CLI."""

from functools import partial

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel

from spindlewatch.cli import JOBS, build_parser, main
from spindlewatch.models.ensemble import ModelNotFoundError
from spindlewatch.models.preprocessing import (
    FeatureEngineer,
    Preprocessor,
    PreprocessorModel,
)
from spindlewatch.schema import (
    ENGINEERED_FEATURES,
    INPUTS,
    LABEL,
    SENSORS,
    SOURCE_NAMES,
    TELEMETRY_COLUMNS,
    MissingColumnsError,
)
from spindlewatch.sources.tables import read_telemetry
from spindlewatch.statements import sql_statements
from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    load_complete_readings,
    list_entry_names,
    read_report,
    make_reading,
    run_sql,
    write_tables,
)


def test_rerun_overwrites_quality_report_and_preserves_other_files(
    spark, odd_dir, empty_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    JOBS["audit_telemetry"](spark, empty_dir, str(tmp_path))
    summary = JOBS["audit_telemetry"](spark, odd_dir, str(tmp_path)).first()

    (report,) = read_report(tmp_path, "data_quality_report")
    assert report["summary"] == summary.asDict()
    assert report["total_columns"] == 14
    assert sum(report["missing_by_column"].values()) == summary.missing_cells
    assert sum(report["violations_by_sensor"].values()) == summary.bound_violations
    assert report["classes"]["by_size"][0]["row_count"] == summary.normals
    assert set(report["sensor_statistics"]) == set(SENSORS)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_quality_report_lists_every_product_type(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        telemetry=[make_reading(udi, product_type=f"T{udi:03}") for udi in range(150)],
    )
    JOBS["audit_telemetry"](spark, data_dir, data_dir)

    (report,) = read_report(tmp_path, "data_quality_report")
    assert [entry["category"] for entry in report["product_types"]["by_size"]] == [
        f"T{udi:03}" for udi in range(150)
    ]


def test_exploration_publishes_chart_source_tables(spark, odd_dir, tmp_path):
    metrics = JOBS["explore_telemetry"](spark, odd_dir, str(tmp_path)).collect()

    (report,) = read_report(tmp_path, "exploration_summary")
    assert [report[metric][subject] for metric, subject, _ in metrics] == [
        row.metric_value for row in metrics
    ]
    for name in (
        "sensor_histograms",
        "sensor_box_stats",
        "correlation_matrix",
        "failure_mechanism_grids",
    ):
        assert_same_rows(
            pq.read_table(tmp_path / f"{name}.parquet"),
            run_sql(odd_dir, sql_statements()[name]),
        )
    assert len(pd.read_parquet(tmp_path / "sensor_density_curves.parquet")) == 6 * 200


def test_model_comparison_csv_and_json_match_job_result(spark, small_dir, tmp_path):
    comparison_pdf = (
        JOBS["compare_models"](spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("f1_rank")
    )

    (file,) = (tmp_path / "model_comparison.csv").glob("*.csv")
    assert pd.read_csv(file).to_dict("records") == comparison_pdf.to_dict("records")
    documents = {
        document["model_name"]: document
        for document in read_report(tmp_path, "model_comparison")
    }
    for row in comparison_pdf.to_dict("records"):
        document = documents[row["model_name"]]
        assert (
            row.items()
            <= (document | document["measures"] | document["confusion_matrix"]).items()
        )


def test_fleet_overview_handles_empty_model_comparison(
    spark, odd_dir, empty_dir, tmp_path
):
    JOBS["compare_models"](spark, empty_dir, str(tmp_path))
    overview_df = JOBS["fleet_overview"](spark, odd_dir, str(tmp_path))
    assert_same_rows(overview_df, run_sql(odd_dir, sql_statements()["fleet_overview"]))


def test_preprocessors_are_fitted_on_training_set_only(spark, odd_dir, tmp_path):
    JOBS["prepare_training_data"](spark, odd_dir, str(tmp_path), test_share=0.3, seed=1)

    train_pdf, test_pdf = (
        pd.read_parquet(tmp_path / f"{name}.parquet") for name in ("train", "test")
    )
    assert list(train_pdf.columns) == list(test_pdf.columns) == [*INPUTS, LABEL]
    labelled_pdf = load_complete_readings(odd_dir).query("machine_failure in (0, 1)")
    assert sorted([*train_pdf.torque_nm, *test_pdf.torque_nm]) == sorted(
        labelled_pdf.torque_nm
    )
    scaled, unscaled = (
        PreprocessorModel.load(f"{tmp_path}/models/{kind}_preprocessor")
        for kind in ("scaled", "plain")
    )
    torque = train_pdf.torque_nm
    assert scaled.getOrDefault("scales")["torque_nm"] == pytest.approx(
        [torque.mean(), torque.std(ddof=0)]
    )
    assert unscaled.getOrDefault("scales") == {}
    (report,) = read_report(tmp_path, "split_report")
    assert (report["seed"], report["test_share"], report["test"]["total_rows"]) == (
        1,
        0.3,
        len(test_pdf),
    )


def test_feature_pipeline_save_load_round_trip(spark, odd_dir, tmp_path):
    telemetry_df = read_telemetry(spark, odd_dir)
    model = Pipeline(
        stages=[FeatureEngineer(keepIdentifiers=True), Preprocessor(standardise=True)]
    ).fit(telemetry_df)
    model.save(str(tmp_path / "model"))

    result_df = PipelineModel.load(str(tmp_path / "model")).transform(telemetry_df)
    assert set(result_df.columns) == {
        *TELEMETRY_COLUMNS,
        *ENGINEERED_FEATURES,
        "features",
    } - {LABEL}
    assert_same_rows(result_df, model.transform(telemetry_df))


def test_every_export_line_is_loaded_quarantined_or_empty(spark, odd_dir, tmp_path):
    loaded_pdf = JOBS["ingest_telemetry_exports"](
        spark, odd_dir, str(tmp_path)
    ).toPandas()

    keys = ["file_id", "line_no"]
    lines_pdf = pd.read_parquet(f"{odd_dir}/export_lines.parquet").query(
        "line_no > 1 and line_text != ''"
    )
    quarantined_pdf = pd.read_parquet(tmp_path / "quarantined_lines.parquet")
    assert sorted(
        pd.concat([loaded_pdf[keys], quarantined_pdf[keys]]).values.tolist()
    ) == sorted(lines_pdf[keys].values.tolist())
    assert {"refused_file", "too_many_fields"} <= set(quarantined_pdf.reason)
    rejected_pdf = pd.read_parquet(tmp_path / "refused_files.parquet")
    assert rejected_pdf.missing_names.str.len().min() > 0 and set(
        rejected_pdf.file_id
    ).isdisjoint(loaded_pdf.file_id)


def test_upserts_are_incremental_and_idempotent(spark, tmp_path):
    existing_rows = [
        make_reading(1),
        make_reading(1, torque_nm=1.0),
        make_reading(2),
        make_reading(2),
    ]
    # The export lines are synthetic and intentionally truncated.
    first_batch = [
        (1, 1, HEADER),
        (1, 2, "1,old"),
        (1, 3, "3,early"),
        (1, 4, "3,late"),
        (1, 5, ",keyless"),
    ]
    second_batch = [(2, 1, HEADER), (2, 2, "1,new")]

    def upsert(batch_name, lines):
        data_dir = write_tables(
            tmp_path / batch_name, telemetry=existing_rows, export_lines=lines
        )
        merged_df = JOBS["upsert_telemetry_exports"](
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted(
            map(
                tuple, merged_df.select("udi", "product_id", "source_file_id").collect()
            )
        )

    upsert("first", first_batch)
    expected = [(1, "new", 2), (2, "L1", None), (2, "L1", None), (3, "late", 1)]
    assert (
        upsert("second", second_batch) == upsert("first again", first_batch) == expected
    )
    assert pd.read_parquet(
        tmp_path / "out/quarantined_lines.parquet"
    ).reason.tolist() == ["no_udi"]


def test_read_telemetry_supports_csv_and_json_with_source_column_names(
    spark, small_dir, tmp_path
):
    table = pq.read_table(f"{small_dir}/telemetry.parquet").rename_columns(SOURCE_NAMES)
    pyarrow.csv.write_csv(table, tmp_path / "fleet.csv")
    table.to_pandas().to_json(tmp_path / "telemetry.json", orient="records", lines=True)

    numeric_columns = [
        name for name in TELEMETRY_COLUMNS if not name.startswith("product_")
    ]
    expected_df = read_telemetry(spark, small_dir).select(*numeric_columns)
    for path in (tmp_path / "fleet.csv", tmp_path):
        assert_same_rows(
            read_telemetry(spark, str(path)).select(*numeric_columns), expected_df
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("audit_telemetry", "telemetry"),
        ("build_feature_table", "telemetry"),
        ("prepare_training_data", "telemetry"),
        ("detect_fleet_anomalies", "telemetry"),
        ("fleet_overview", "telemetry"),
        ("quarantine_invalid_records", "scoring_feed"),
    ],
)
def test_error_lists_missing_columns(spark, odd_dir, tmp_path, job, table):
    incomplete_table = pq.read_table(f"{odd_dir}/{table}.parquet").drop_columns(
        ["air_temp_k", "torque_nm"]
    )
    pq.write_table(incomplete_table, tmp_path / f"{table}.parquet")
    with pytest.raises(MissingColumnsError, match="air_temp_k, torque_nm"):
        JOBS[job](spark, str(tmp_path))


@pytest.mark.parametrize("job", ["stream_machine_state"])
def test_error_identifies_missing_model(spark, odd_dir, tmp_path, job):
    run_job = partial(JOBS[job], spark, odd_dir, model_dir=str(tmp_path))
    with pytest.raises(ModelNotFoundError, match="does not exist"):
        run_job()
    for name in ("saved_models.parquet", "model_trees.parquet"):
        other_models = pq.read_table(
            f"{odd_dir}/{name}", filters=[("model_name", "!=", "outlier_forest")]
        )
        pq.write_table(other_models, tmp_path / name)
    with pytest.raises(ModelNotFoundError, match="outlier_forest"):
        run_job()


def test_cli_passes_options_and_writes_result(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "build_feature_table",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--keep-identifiers",
        ]
    )

    assert list_entry_names(tmp_path) == {"features.parquet", "results"}
    assert "udi" in pd.read_parquet(tmp_path / "results/build_feature_table.parquet")
    assert "temp_ratio" in capsys.readouterr().out


def test_every_job_has_a_command():
    parser = build_parser()
    assert all(job in parser.format_help() for job in JOBS)
    assert parser.parse_args(["detect_fleet_anomalies", "data"]).contamination == 0.04
