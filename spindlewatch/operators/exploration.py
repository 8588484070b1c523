"""Exploratory statistics: sensor distributions and their relationship to failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    get,
    lit,
    map_from_arrays,
    var_pop,
    when,
)

from spindlewatch.functions import physics, quality
from spindlewatch.functions.numeric import finite, is_finite, percent, round_even
from spindlewatch.operators.distribution import (
    Distribution,
    continuous_summary,
    sketched_quantiles,
)
from spindlewatch.operators.reshape import (
    aggregate_to_rows,
    explode_structs,
    coalesce_for_sketch,
    unpivot_values,
    alias_columns,
    make_struct,
    create_small_df,
    with_columns,
    fill_missing_keys,
)
from spindlewatch.schema import (
    ENGINEERED_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PRODUCT_TYPES,
    SENSORS,
    SOURCE_NAMES,
)

# Fleet-scale scatter plots are 2D histograms. These define each feature's bin width and each view's x and y axes.
CELL_SIZES = {
    "rotational_speed_rpm": 50,
    "torque_nm": 2,
    "air_temp_k": 0.5,
    "temp_difference_k": 0.25,
    "tool_wear_min": 10,
    "power_w": 250,
}
VIEWS = {
    "speed_torque": ("rotational_speed_rpm", "torque_nm"),
    "air_difference": ("air_temp_k", "temp_difference_k"),
    "wear_torque": ("tool_wear_min", "torque_nm"),
    "difference_power": ("temp_difference_k", "power_w"),
}
_MECHANISM_VIEWS = ("speed_torque", "air_difference", "wear_torque")

SUMMARY_METRICS = (
    "class_count",
    "type_failure_pct",
    "normal_median",
    "failure_median",
    "failure_correlation",
)


def feature_values_long(telemetry: DataFrame) -> DataFrame:
    """Unpivot finite sensor and temperature difference values by ``feature``, keeping the label."""
    temp_diff = finite(physics.engineered_features()["temp_difference_k"])
    return unpivot_values(
        telemetry,
        {**physics.sensor_values(), "temp_difference_k": temp_diff},
        "feature",
        keep=[LABEL],
    )


def failure_rate_by_type(telemetry: DataFrame) -> DataFrame:
    """Compute the failure rate and mean load of labelled readings per product type."""
    features = physics.engineered_features()
    failure_count = count_if(quality.is_failure())
    return (
        telemetry.filter(quality.is_labelled() & quality.is_valid("product_type"))
        .groupBy("product_type")
        .agg(
            array_position(lit(list(PRODUCT_TYPES)), col("product_type"))
            .cast("int")
            .alias("display_order"),
            count("*").alias("total_rows"),
            failure_count.alias("failures"),
            percent(failure_count, count("*")).alias("failure_pct"),
            avg(features["power_w"]).alias("mean_power_w"),
            avg(features["overstrain_torque_wear"]).alias("mean_overstrain"),
        )
    )


def sensor_box_stats(feature_values: DataFrame) -> DataFrame:
    """Compute each sensor's box plot statistics for normal and failed cycles from ``feature_values_long``."""
    values = feature_values.filter(
        quality.is_labelled() & col("feature").isin(*SENSORS)
    )
    box_stats = Distribution(
        values.withColumnRenamed("feature", "sensor"), ["sensor", LABEL]
    ).box_stats()
    titles = [SOURCE_NAMES[name].partition("[")[0].strip() for name in SENSORS]
    title = map_from_arrays(lit(list(SENSORS)), lit(titles))[col("sensor")]
    return box_stats.select(
        "sensor", title.alias("sensor_title"), *box_stats.columns[1:]
    )


def _moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the moments of each column pair for every null pattern in which both columns are non-null.

    Grouping by null pattern lets all pairs share the per-column aggregates in one scan, without exploding the input.
    """

    def column_stats(name: str) -> str:
        mean = f"sum({name}) / count(*)"
        variance = f"var_pop({name})"
        return f"named_struct('mean', {mean}, 'var', {variance}, 'low', min({name}), 'high', max({name}))"

    def pair_stats(index: int, x: str, y: str) -> Column:
        covariance = get("covariances", index)
        return make_struct(
            row_name=x,
            column_name=y,
            n=expr("n"),
            covariance=covariance,
            x=expr(x),
            y=expr(y),
        )

    values = df.select(*alias_columns(**{name: finite(name) for name in columns}))
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}L, 0)" for bit, name in enumerate(columns)
    )
    covariances = array(*(var_pop(x) if x == y else covar_pop(x, y) for x, y in pairs))
    moments = alias_columns(
        n="count(*)",
        covariances=covariances,
        **{name: column_stats(name) for name in columns},
    )
    by_pair = explode_structs(
        pair_stats(index, *pair) for index, pair in enumerate(pairs)
    )
    return (
        values.groupBy(*alias_columns(gaps=null_mask))
        .agg(*moments)
        .select(by_pair)
        .filter("covariance IS NOT NULL")
    )


def correlations(
    df: DataFrame, columns: Sequence[str] = (*SENSORS, LABEL)
) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix; each pair uses rows where both are finite."""
    pairs = [
        (row, column)
        for index, row in enumerate(columns)
        for column in columns[: index + 1]
    ]
    pair_window = "OVER (PARTITION BY row_name, column_name)"
    moments = with_columns(
        _moments_by_null_pattern(df, columns, pairs),
        dx=f"x.mean - sum(n * x.mean) {pair_window} / sum(n) {pair_window}",
        dy=f"y.mean - sum(n * y.mean) {pair_window} / sum(n) {pair_window}",
    )
    # Detect constant columns by min = max, since floating-point error can give them a tiny nonzero variance.
    correlation = """
        CASE WHEN min(x.low) = max(x.high) OR min(y.low) = max(y.high) THEN null
             WHEN row_name = column_name THEN 1
             ELSE least(greatest(try_divide(
                 sum(n * (covariance + dx * dy)), sqrt(sum(n * (x.var + dx * dx))) * sqrt(sum(n * (y.var + dy * dy)))
             ), -1), 1) END"""
    coefficients = moments.groupBy("row_name", "column_name").agg(
        *alias_columns(pair_count="sum(n)", correlation=correlation)
    )
    all_pairs = create_small_df(
        df.sparkSession, pairs, "row_name string, column_name string"
    ).coalesce(1)
    return all_pairs.join(broadcast(coefficients), all_pairs.columns, "left").fillna(
        {"pair_count": 0}
    )


def grid_cells(df: DataFrame, views: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Bin each reading into a grid cell for every view in which both features are finite."""
    features = physics.numeric_features()

    def to_bin(name: str) -> Column:
        return when(is_finite(features[name]), floor(features[name] / CELL_SIZES[name]))

    cells = (
        make_struct(
            view_name=view, x_cell=to_bin(VIEWS[view][0]), y_cell=to_bin(VIEWS[view][1])
        )
        for view in views
    )
    return df.select(*keep, explode_structs(cells)).dropna(subset=["x_cell", "y_cell"])


def failure_mechanism_grids(telemetry: DataFrame) -> DataFrame:
    """Count normal and failed cycles per grid cell in the mechanical, thermal and wear views."""
    return (
        grid_cells(
            telemetry.filter(quality.is_labelled()), _MECHANISM_VIEWS, keep=[LABEL]
        )
        .groupBy("view_name", "x_cell", "y_cell")
        .agg(
            count_if(quality.is_normal()).alias("normals"),
            count_if(quality.is_failure()).alias("failures"),
        )
    )


def high_torque_readings(telemetry: DataFrame) -> DataFrame:
    """Return readings with torque strictly above the exact 99th percentile."""
    torques = unpivot_values(telemetry, {"torque_nm": finite("torque_nm")}, "sensor")
    summary = Distribution(torques, ["sensor"]).summary({"p99": 0.99}).first()
    threshold = lit(summary.p99 if summary else None).cast("double")
    return telemetry.filter(finite("torque_nm") > threshold).select(
        "udi", "rotational_speed_rpm", "torque_nm", LABEL, threshold.alias("torque_p99")
    )


def engineered_feature_profile(telemetry: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median of the four engineered features."""
    values = unpivot_values(telemetry, physics.engineered_features(), "feature")
    summary = continuous_summary(values, ["feature"], {"p50": 0.5})
    return fill_missing_keys(summary, "feature", ENGINEERED_FEATURES).fillna(
        {"value_count": 0}
    )


def approximate_quantiles(
    telemetry: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of the nine numeric features in one scan."""
    probabilities = [pct / 100 for pct in percentiles]
    sketches = (
        make_struct(
            feature=name,
            value_count=count(name),
            estimates=sketched_quantiles(name, probabilities),
        )
        for name in NUMERIC_FEATURES
    )
    quantiles = (
        make_struct(quantile_pct=pct, estimate=get("estimates", i))
        for i, pct in enumerate(percentiles)
    )
    return (
        aggregate_to_rows(
            coalesce_for_sketch(
                telemetry.select(*alias_columns(**physics.numeric_features()))
            ),
            sketches,
        )
        .select("feature", "value_count", explode_structs(quantiles))
        .select("feature", "quantile_pct", "value_count", "estimate")
    )


def envelope_failure_rates(telemetry: DataFrame) -> DataFrame:
    """Compute failure rates and failure mode counts for each combination of operating limit violations."""
    failure_count = count_if(quality.is_failure())
    return (
        telemetry.filter(quality.is_complete() & quality.is_labelled())
        .groupBy(*alias_columns(**physics.operating_limit_violations()))
        .agg(
            count("*").alias("total_rows"),
            failure_count.alias("failures"),
            (failure_count / count("*")).alias("failure_rate"),
            *(
                count_if(col(mode) == 1).alias(f"{mode}_rows")
                for mode in ("hdf", "pwf", "osf")
            ),
        )
    )


def summary_metrics(
    telemetry: DataFrame, box_stats: DataFrame, corr_matrix: DataFrame
) -> DataFrame:
    """Build the summary metrics, reusing the ``sensor_box_stats`` medians and the label row of ``correlations``."""

    def make_metric(name: str, subject: str, value: Column) -> Column:
        return make_struct(
            metric=name, subject=subject, metric_value=value.cast("double")
        )

    def failure_pct(product_type: str) -> Column:
        is_type = col("product_type") == product_type
        return percent(
            count_if(is_type & quality.is_failure()),
            count_if(is_type & quality.is_labelled()),
        )

    def get_median(sensor: str, label: int) -> Column:
        return expr(
            f"max(p50) FILTER (WHERE sensor = '{sensor}' AND {LABEL} = {label})"
        )

    counts = [
        make_metric("class_count", str(label), count_if(col(LABEL) == label))
        for label in (0, 1)
    ]
    rates = [
        make_metric("type_failure_pct", product_type, failure_pct(product_type))
        for product_type in PRODUCT_TYPES
    ]
    medians = (
        make_metric(name, sensor, get_median(sensor, label))
        for label, name in enumerate(("normal_median", "failure_median"))
        for sensor in SENSORS
    )
    label_correlations = corr_matrix.filter(col("row_name") == LABEL).select(
        lit("failure_correlation").alias("metric"),
        col("column_name").alias("subject"),
        round_even("correlation", 4).alias("metric_value"),
    )
    return (
        aggregate_to_rows(telemetry, counts + rates)
        .unionByName(
            aggregate_to_rows(
                box_stats.withColumn("p50", round_even("p50", 2)), medians
            )
        )
        .unionByName(label_correlations)
    )


def summary_report(metrics: DataFrame) -> DataFrame:
    """Nest ``summary_metrics`` in one document, with a map per metric keyed by subject."""
    map_template = "map_from_entries(sort_array(collect_list((subject, metric_value)) FILTER (WHERE metric = '{}')))"
    return metrics.agg(
        *alias_columns(**{name: map_template.format(name) for name in SUMMARY_METRICS})
    )
