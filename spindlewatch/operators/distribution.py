"""Exact quantiles, histograms, box plot statistics and density curves of a ``value`` column, per group.

Spark's ``percentile`` collects all distinct values of a group in one task. These operators pre-aggregate to value
counts before any shuffle and rank the counts across the cluster. Values must be finite and keys non-null.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.ordered import OrderedGroups
from spindlewatch.operators.reshape import (
    coalesce_for_sketch,
    alias_columns,
    with_columns,
)
from spindlewatch.sources.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A KLL sketch of this size has a typical rank error of 0.007%. The bracket margin is fourteen times that.
_SKETCH_SIZE = 16_384
_BRACKET_MARGIN = 0.001
# In smaller groups a bracket could be too narrow to contain both values needed to interpolate its quantile.
_MIN_BRACKETED_ROWS = 10_000

_FENCE_IQRS = 1.5
_FENCE_TOLERANCE = 1e-9

DENSITY_POINTS = 200
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS_BANDWIDTHS = 9

_MOMENTS = {
    "value_count": "count(*)",
    "mean_value": "avg(value)",
    "std_dev": "stddev_samp(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def count_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per group as ``copies``; the input may be pre-aggregated."""
    count_expr = "sum(copies)" if "copies" in values.columns else "count(*)"
    return values.groupBy(*keys, "value").agg(*alias_columns(copies=count_expr))


def sketched_quantiles(value: Column | str, probabilities: Iterable[float]) -> Column:
    """Estimate quantiles of a double column with a rank error well below 0.1%; null if there are no values."""
    sketch = kll_sketch_agg_double(value, _SKETCH_SIZE)
    return when(
        count(value) > 0,
        kll_sketch_get_quantile_double(sketch, lit(list(probabilities))),
    )


def _quantile(probability: float) -> str:
    """Build a SQL aggregate over ranked value counts for the value at position p * (n - 1), linearly interpolated."""
    position = f"{probability}D * (rank_total - 1)"
    lower = f"min(if(rank > floor({position}), value, null))"
    upper = f"min(if(rank > ceil({position}), value, null))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


RANKED_MEDIAN = _quantile(0.5)


class Distribution:
    """Frequency distribution of the values in each group. All statistics share one scan of the input."""

    def __init__(self, values: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._counts = OrderedGroups.of(count_values(values, keys), keys, ["value"])

    def summary(self, quantiles: dict[str, float]) -> DataFrame:
        """Compute the count, mean, sample standard deviation, min, named quantiles and max per group."""
        ranked = self._counts.with_running_sums(
            rank="copies", mass="value * copies"
        ).rows
        sum_of_squares = "if(min(value) < max(value), sum(copies * (value - mean) * (value - mean)), 0)"
        statistics = alias_columns(
            value_count="sum(copies)",
            mean_value="least(greatest(max(mean), min(value)), max(value))",
            std_dev=f"sqrt(try_divide({sum_of_squares}, sum(copies) - 1))",
            min_value="min(value)",
            **{name: _quantile(probability) for name, probability in quantiles.items()},
            max_value="max(value)",
        )
        return (
            with_columns(ranked, mean="mass_total / rank_total")
            .groupBy(*self.keys)
            .agg(*statistics)
        )

    def histogram(self) -> DataFrame:
        """Return the non-empty bins of a density histogram, using the Freedman-Diaconis rule for the bin width."""
        target_width = "2 * (p75 - p25) * pow(value_count, -1 / 3)"
        bin_specs = (
            self.summary(QUARTILES)
            .withColumn(
                "bins",
                expr(
                    f"coalesce(ceil(try_divide(max_value - min_value, {target_width})), 1)"
                ),
            )
            .withColumn(
                "bin_width",
                expr("if(max_value > min_value, (max_value - min_value) / bins, 1)"),
            )
            .selectExpr(
                *self.keys, "value_count AS total", "min_value", "bins", "bin_width"
            )
        )
        return (
            Lookup(bin_specs, self.keys)
            .attach_to(self._counts.rows)
            .withColumn(
                "bin_no",
                expr("least(bins - 1, floor((value - min_value) / bin_width))"),
            )
            .groupBy(*self.keys, "total", "min_value", "bin_width", "bin_no")
            .agg(*alias_columns(value_count="sum(copies)"))
            .selectExpr(
                *self.keys,
                "bin_no",
                "min_value + bin_no * bin_width AS bin_start",
                "bin_width",
                "value_count",
                "value_count / (total * bin_width) AS density",
            )
        )

    def box_stats(self) -> DataFrame:
        """Compute quartiles, whiskers (the most extreme values within the Tukey fences) and outlier counts."""
        quartiles = self.summary(QUARTILES).select(
            *self.keys, "value_count", *QUARTILES
        )
        is_low_outlier = (
            f"value < p25 - {_FENCE_IQRS}D * (p75 - p25) - {_FENCE_TOLERANCE}D"
        )
        is_high_outlier = (
            f"value > p75 + {_FENCE_IQRS}D * (p75 - p25) + {_FENCE_TOLERANCE}D"
        )
        statistics = alias_columns(
            whisker_low=f"least(min(if({is_low_outlier}, null, value)), p25)",
            whisker_high=f"greatest(max(if({is_high_outlier}, null, value)), p75)",
            low_outliers=f"sum(if({is_low_outlier}, copies, 0))",
            high_outliers=f"sum(if({is_high_outlier}, copies, 0))",
        )
        return (
            Lookup(quartiles, self.keys)
            .attach_to(self._counts.rows)
            .groupBy(*quartiles.columns)
            .agg(*statistics)
        )

    def density_curves(self) -> DataFrame:
        """Compute ``density_curves`` between each group's minimum and maximum value."""
        return _kernel_density(
            self._counts.rows, self.summary({}), self.keys, margin_bandwidths=0
        )


def _bucketed_value(num_brackets: int) -> str:
    """Build a SQL expression that keeps bracketed values and maps each gap to one placeholder, preserving order."""
    cases = [f"WHEN value_count < {_MIN_BRACKETED_ROWS} THEN value"]
    for i in range(0, 2 * num_brackets, 2):
        placeholder = f"edges[{i - 1}] / 2 + edges[{i}] / 2" if i else "double('-inf')"
        cases += [
            f"WHEN value < edges[{i}] THEN {placeholder}",
            f"WHEN value <= edges[{i + 1}] THEN value",
        ]
    return f"CASE {' '.join(cases)} ELSE double('inf') END"


def _is_bracketed(sorted_names: Sequence[str]) -> str:
    """Build a SQL predicate that checks that every quantile lies inside its bracket and is therefore exact."""
    conditions = (
        f"{name} BETWEEN edges[{2 * i}] AND edges[{2 * i + 1}]"
        for i, name in enumerate(sorted_names)
    )
    return f"value_count < {_MIN_BRACKETED_ROWS} OR {' AND '.join(conditions)}"


def continuous_summary(
    values: DataFrame, keys: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    """Compute the exact ``Distribution.summary`` of high-cardinality values without a full shuffle.

    A sketch brackets each quantile. A second scan collapses the values between brackets to placeholders, which
    preserves ranks inside the brackets and leaves only about 0.2% of the rows per quantile to sort. The sketch is
    randomised, so if a bracket misses its quantile, this falls back to ranking all values.
    """
    sorted_names = sorted(quantiles, key=quantiles.get)
    edge_ranks = [
        min(1.0, max(0.0, quantiles[name] + sign * _BRACKET_MARGIN))
        for name in sorted_names
        for sign in (-1, 1)
    ]
    statistics = alias_columns(
        **_MOMENTS, edges=sketched_quantiles("value", edge_ranks)
    )
    sketches = Lookup(coalesce_for_sketch(values).groupBy(*keys).agg(*statistics), keys)
    bucketed = with_columns(
        sketches.attach_to(values), value=_bucketed_value(len(quantiles))
    )
    candidate_quantiles = (
        Distribution(bucketed, keys).summary(quantiles).select(*keys, *quantiles)
    )
    summary = materialize(sketches.attach_to(candidate_quantiles))
    if not summary.filter(f"NOT ({_is_bracketed(sorted_names)})").isEmpty():
        return Distribution(values, keys).summary(quantiles)
    return summary.select(
        *keys,
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *quantiles,
        "max_value",
    )


def density_curves(
    values: DataFrame, keys: Sequence[str], margin_bandwidths: int = 0
) -> DataFrame:
    """Estimate the Gaussian kernel density (Scott's rule) at 200 evenly spaced points, skipping constant groups."""
    moments = values.groupBy(*keys).agg(*alias_columns(**_MOMENTS))
    return _kernel_density(
        values.withColumn("copies", lit(1)), moments, keys, margin_bandwidths
    )


def _kernel_density(
    counts: DataFrame, moments: DataFrame, keys: Sequence[str], margin_bandwidths: int
) -> DataFrame:
    """Compute a binned KDE, with cells of 1/64 bandwidth and the kernel truncated at nine bandwidths.

    The approximation error stays below 0.3% of the curve's peak.
    """
    grid_columns = [*keys, "value_count", "bandwidth", "start", "step"]
    last_point = DENSITY_POINTS - 1
    grid_specs = Lookup(
        moments.filter("min_value < max_value")
        .withColumn("bandwidth", expr("std_dev * pow(value_count, -1 / 5)"))
        .withColumn("start", expr(f"min_value - {margin_bandwidths} * bandwidth"))
        .withColumn(
            "step",
            expr(
                f"(max_value + {margin_bandwidths} * bandwidth - start) / {last_point}"
            ),
        )
        .select(*grid_columns),
        keys,
    )
    cells = (
        grid_specs.attach_to(counts)
        .groupBy(
            *grid_columns,
            expr(f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(
            *alias_columns(
                centre="sum((value - start) * copies) / sum(copies)",
                weight="sum(copies)",
            )
        )
    )
    support_start = f"int(least(greatest(floor((centre - {_KERNEL_RADIUS_BANDWIDTHS} * bandwidth) / step), 0), {last_point}))"
    support_end = f"int(least(ceil((centre + {_KERNEL_RADIUS_BANDWIDTHS} * bandwidth) / step), {last_point}))"
    contributions = cells.selectExpr(
        "*", f"explode(sequence({support_start}, {support_end})) AS point_no"
    ).selectExpr(
        *grid_columns,
        "point_no",
        "weight * exp(-pow((point_no * step - centre) / bandwidth, 2) / 2) AS mass",
    )
    grid_points = grid_specs.rows.selectExpr(
        *grid_columns, f"explode(sequence(0, {last_point})) AS point_no", "0D AS mass"
    )
    return (
        contributions.unionByName(grid_points)
        .groupBy(*grid_columns, "point_no")
        .agg(
            *alias_columns(
                density=f"sum(mass) / (value_count * bandwidth * {math.sqrt(2 * math.pi)}D)"
            )
        )
        .selectExpr(
            *keys,
            "point_no",
            "start + point_no * step AS x_value",
            "bandwidth",
            "density",
        )
    )
