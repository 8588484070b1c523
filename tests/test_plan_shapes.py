"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from spindlewatch.cli import JOBS
from spindlewatch.models.deployed import DeployedModels
from spindlewatch.operators.preparation import trainable_rows
from spindlewatch.operators.sampling import with_draws
from spindlewatch.operators.scoring import with_machine_state
from spindlewatch.operators.validation import valid_records
from spindlewatch.sources.tables import read_feed, read_telemetry


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_scoring_has_no_shuffle_and_calls_each_model_once(spark, odd_dir, final_plan):
    valid_df = valid_records(read_feed(spark, odd_dir), ["record_id"])
    plan = final_plan(with_machine_state(valid_df, DeployedModels.load(spark, odd_dir)))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("over_trees(") == 2


@pytest.mark.parametrize(
    "job", ["build_feature_table", "envelope_indicators", "implausible_readings"]
)
def test_row_level_jobs_have_no_shuffle_or_python_udf(spark, odd_dir, final_plan, job):
    assert not re.search("Exchange|Python", final_plan(JOBS[job](spark, odd_dir)))


@pytest.mark.parametrize(
    "job", ["correlation_matrix", "audit_physical_bounds", "approx_feature_quantiles"]
)
def test_multi_column_statistics_use_single_scan_with_column_pruning(
    spark, odd_dir, final_plan, job
):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", final_plan(JOBS[job](spark, odd_dir))
    )
    assert "product_id" not in scanned_columns and "udi" not in scanned_columns


def test_filters_are_pushed_down_to_file_scan(spark, odd_dir, final_plan):
    assert "PushedFilters: [In(machine_failure" in final_plan(
        JOBS["failure_rate_by_type"](spark, odd_dir)
    )


def test_with_draws_scans_input_once(spark, odd_dir, final_plan):
    draws_df = with_draws(
        trainable_rows(read_telemetry(spark, odd_dir)), copies_per_task=10
    )
    assert final_plan(draws_df).count("FileScan") == 1
