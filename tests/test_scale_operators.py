"""Test that the scalable window, percentile and skew join operators match their reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from spindlewatch.operators import distribution
from spindlewatch.operators.distribution import (
    QUARTILES,
    Distribution,
    continuous_summary,
    density_curves,
)
from spindlewatch.operators.joins import Lookup, join_skewed
from spindlewatch.operators.ordered import OrderedGroups
from tests.support import assert_same_rows


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_grouped_df(spark, groups):
    keys = np.repeat(list(groups), [len(values) for values in groups.values()])
    return spark.createDataFrame(
        pa.table({"key": keys, "value": np.concatenate(list(groups.values()))})
    )


def test_running_sums_and_neighbours_match_pandas(session, strained_spark):
    rng = np.random.default_rng(0)
    keys = np.where(rng.random(900) < 0.6, 25, rng.integers(0, 50, 900))
    input_pdf = pd.DataFrame(
        {
            "key": keys,
            "position": rng.permutation(900),
            "amount": rng.integers(1, 9, 900),
        }
    )
    ordered = OrderedGroups.of(
        session.createDataFrame(pa.table(input_pdf)), ["key"], ["position"]
    )

    actual_pdf = (
        ordered.with_neighbours("amount")
        .with_running_sums(so_far="amount")
        .rows.toPandas()
    )

    if session is strained_spark:
        assert actual_pdf.query("key == 25")["_slice"].nunique() >= 4
    actual_pdf = actual_pdf.sort_values(["key", "position"], ignore_index=True)
    amounts = actual_pdf.groupby("key").amount
    assert len(actual_pdf) == len(input_pdf)
    assert actual_pdf.so_far.equals(amounts.cumsum())
    assert actual_pdf.so_far_total.equals(amounts.transform("sum"))
    assert actual_pdf.next_amount.equals(amounts.shift(-1))
    assert actual_pdf.is_first.equals(amounts.cumcount() == 0)


@pytest.mark.parametrize(
    "summarise",
    [
        lambda df, keys, quantiles: Distribution(df, keys).summary(quantiles),
        continuous_summary,
    ],
)
def test_summary_statistics_match_numpy(session, summarise):
    rng = np.random.default_rng(1)
    groups = {
        "large": rng.lognormal(size=60_001),
        "just large enough to narrow": rng.normal(size=10_000),
        "a third tied": np.where(rng.random(30_000) < 1 / 3, 0.7, rng.random(30_000)),
        "far from zero": 1e9 + rng.random(12_000),
        "pair": np.array([-1.0, 2.0]),
        "constant": np.full(50, 0.1),
    }
    quantiles = {
        "p96": 0.96,
        **QUARTILES,
        "near_p50": 0.5005,
        "top": 1.0,
        "bottom": 0.0,
    }
    actual = {
        row.key: row
        for row in summarise(
            make_grouped_df(session, groups), ["key"], quantiles
        ).collect()
    }
    for key, values in groups.items():
        expected = np.quantile(values, list(quantiles.values()))
        assert [actual[key][name] for name in quantiles] == pytest.approx(
            expected, rel=1e-13
        )
        assert actual[key].value_count == len(values)
        assert actual[key].mean_value == pytest.approx(values.mean())
        assert actual[key].std_dev == pytest.approx(values.std(ddof=1))


def test_inaccurate_quantile_sketch_falls_back_to_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(
        distribution, "sketched_quantiles", lambda *_: lit([10.0, 20.0])
    )
    summary_df = continuous_summary(
        make_grouped_df(spark, {"even": np.arange(20_000.0)}), ["key"], {"p50": 0.5}
    )
    assert summary_df.select("value_count", "p50").collect() == [(20_000, 9999.5)]


@pytest.mark.parametrize("margin", [0, 3])
def test_density_curves_match_exact_gaussian_kde(spark, margin):
    rng = np.random.default_rng(2)
    groups = {
        "two humps": np.concatenate([rng.normal(0, 1, 2000), rng.normal(6, 0.3, 500)]),
        "bulk between the points": np.concatenate(
            [[-1e4, 1e4], rng.normal(20, 1, 30_000)]
        ),
        "pair": np.array([1.0, 2.0]),
        "constant": np.ones(5),
    }
    curves_pdf = (
        density_curves(make_grouped_df(spark, groups), ["key"], margin)
        .orderBy("point_no")
        .toPandas()
    )
    assert set(curves_pdf.key) == set(groups) - {"constant"}
    for key, curve_pdf in curves_pdf.groupby("key"):
        assert_density_curve(curve_pdf, groups[key], margin)


def assert_density_curve(curve_pdf, values, margin):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, 200
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected_density = kernels.mean(axis=1)
    assert curve_pdf.point_no.tolist() == list(range(200))
    np.testing.assert_allclose(curve_pdf.x_value, grid, atol=1e-9)
    np.testing.assert_allclose(curve_pdf.bandwidth, bandwidth)
    np.testing.assert_allclose(
        curve_pdf.density, expected_density, rtol=0, atol=0.003 * expected_density.max()
    )


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 50 != 1, col("id") % 400)
    return spark.range(0, 6000, numPartitions=8).select(
        key.alias("key"), (col("id") % 2).alias("side")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_standard_join(session, spark, how):
    dim_df = session.range(0, 600).select(
        (col("id") % 300).alias("key"), col("id").cast("string").alias("fact")
    )
    skewed_df = make_skewed_df(session)
    lookup = Lookup(dim_df, ["key"])

    assert lookup.is_small == (session is spark)
    assert_same_rows(
        lookup.attach_to(skewed_df, how), skewed_df.join(dim_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(strained_spark):
    joined_df = join_skewed(
        make_skewed_df(strained_spark), strained_spark.range(400).toDF("key"), ["key"]
    )
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("key == 7")
        .task
    )
    assert partition_ids.value_counts().max() <= len(partition_ids) / 2
