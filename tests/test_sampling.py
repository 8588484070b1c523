"""Tests for splits, folds and samples: exact sizes, unbiased sampling and independence from partitioning."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from spindlewatch.operators.sampling import (
    holdout_sizes,
    sample_rows,
    stratify,
    with_draws,
)
from spindlewatch.plans.preparation import stratified_folds, stratified_split
from tests.support import assert_same_rows


def load_labelled_rows(data_dir):
    pdf = pd.read_parquet(
        f"{data_dir}/telemetry.parquet", columns=["udi", "machine_failure"]
    )
    return pdf[pdf.machine_failure.isin([0, 1])]


def as_counter(pdf):
    return Counter(pdf.itertuples(index=False, name=None))


@pytest.fixture
def fleet(spark):
    """Return 9,661 normal and 339 failed cycles. A third of the rows are duplicates of a single row."""
    udi = when(col("id") < 6667, col("id")).otherwise(-1)
    return spark.range(10_000).select(
        udi.alias("udi"), (col("id") < 339).cast("int").alias("machine_failure")
    )


@pytest.mark.parametrize(
    ("classes", "held_out"),
    [((9661, 339), (1932, 68)), ((0, 0), (0, 0)), ((1, 1), (0, 1)), ((15, 0), (3, 0))],
)
def test_holdout_sizes(classes, held_out):
    assert holdout_sizes(*classes) == held_out


def test_class_counts_are_exact_and_duplicates_are_assigned_independently(fleet):
    pdf = stratify(fleet).rows.toPandas()
    split_counts = pdf.groupby(["split_name", "machine_failure"]).size().to_dict()
    assert split_counts == {
        ("test", 0): 1932,
        ("test", 1): 68,
        ("train", 0): 7729,
        ("train", 1): 271,
    }
    fold_counts = pdf.groupby(["machine_failure", "fold_no"]).size().unstack()
    assert list(fold_counts.columns) == [0, 1, 2, 3, 4]
    assert (fold_counts.max(axis=1) - fold_counts.min(axis=1)).max() <= 1
    assert pdf.fold_no.isna().equals(pdf.split_name == "test")
    for mask in (pdf.udi == -1, pdf.udi.between(0, 3333), pdf.udi > 3333):
        assert (pdf[mask].split_name == "test").mean() == pytest.approx(0.2, abs=0.025)


def test_sampling_depends_on_seed_but_not_on_partitioning(fleet):
    shuffled_df = fleet.repartition(7).sortWithinPartitions(desc("udi"))
    assert_same_rows(stratify(fleet.coalesce(1)).rows, stratify(shuffled_df).rows)
    assert_same_rows(sample_rows(fleet.coalesce(1), 300), sample_rows(shuffled_df, 300))
    assert (
        sample_rows(fleet, 300).collect() != sample_rows(fleet, 300, seed=1).collect()
    )


def test_large_duplicate_group_is_spread_across_partitions(fleet):
    draws_df = with_draws(fleet, copies_per_task=100)
    assert_same_rows(draws_df, with_draws(fleet))
    pdf = draws_df.withColumn("task", spark_partition_id()).toPandas()
    assert pdf.draw.is_unique
    assert pdf[pdf.udi == -1].task.nunique() > 4


def test_duplicates_are_sampled_proportionally(fleet):
    assert (sample_rows(fleet, 900).toPandas().udi == -1).mean() == pytest.approx(
        1 / 3, abs=0.05
    )


def test_rejects_invalid_test_share_and_sample_size(fleet):
    with pytest.raises(ValueError, match="test_share"):
        stratify(fleet, test_share=1.5)
    with pytest.raises(ValueError, match="A sample holds"):
        sample_rows(fleet, 10**9)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_split_and_folds_keep_every_labelled_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled_pdf = load_labelled_rows(data_dir)
    split_pdf = stratified_split(spark, data_dir).toPandas()
    folds_pdf = stratified_folds(spark, data_dir).toPandas()

    assert (
        as_counter(split_pdf[labelled_pdf.columns])
        == as_counter(folds_pdf[labelled_pdf.columns])
        == as_counter(labelled_pdf)
    )
    class_counts = [
        int((labelled_pdf.machine_failure == label).sum()) for label in (0, 1)
    ]
    for label, holdout_count in enumerate(holdout_sizes(*class_counts)):
        assert (
            (split_pdf.machine_failure == label) & (split_pdf.split_name == "test")
        ).sum() == holdout_count
        fold_counts = [
            ((folds_pdf.machine_failure == label) & (folds_pdf.fold_no == fold)).sum()
            for fold in range(5)
        ]
        assert sum(fold_counts) == class_counts[label]
        assert max(fold_counts) - min(fold_counts) <= 1
