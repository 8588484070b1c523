"""Exploratory analysis jobs that build summary and chart tables from fleet telemetry."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.functions.physics import operating_limit_indicators
from spindlewatch.operators import exploration
from spindlewatch.operators.distribution import Distribution, count_values
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.schema import LABEL
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import materialize
from spindlewatch.sources.tables import read_telemetry


def _publish_distributions(telemetry: DataFrame, output: OutputFolder) -> DataFrame:
    """Write histograms, density curves and box plot statistics from one scan, and return the box plot statistics."""
    counts = materialize(
        count_values(exploration.feature_values_long(telemetry), ["feature", LABEL])
    )
    box_stats, *_ = run_concurrently(
        output.spark,
        lambda: output.write_table(
            "sensor_box_stats", exploration.sensor_box_stats(counts)
        ),
        lambda: output.write_table(
            "sensor_histograms", Distribution(counts, ["feature"]).histogram()
        ),
        lambda: output.write_table(
            "sensor_density_curves", Distribution(counts, ["feature"]).density_curves()
        ),
    )
    return box_stats


def explore_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute class balance, failure rates, per-class medians and correlations with failure.

    Writes these as ``exploration_summary``, along with a table for each chart.
    """
    output = OutputFolder(spark, output_dir)
    telemetry = read_telemetry(spark, data_dir)
    box_stats, corr_matrix, _ = run_concurrently(
        spark,
        lambda: _publish_distributions(telemetry, output),
        lambda: output.write_table(
            "correlation_matrix", exploration.correlations(telemetry)
        ),
        lambda: output.write_table(
            "failure_mechanism_grids", exploration.failure_mechanism_grids(telemetry)
        ),
    )
    metrics = output.write_table(
        "exploration_metrics",
        exploration.summary_metrics(telemetry, box_stats, corr_matrix),
    )
    output.write_report("exploration_summary", exploration.summary_report(metrics))
    return metrics


def failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate, mean power and mean overstrain for each of the three product types."""
    return exploration.failure_rate_by_type(read_telemetry(spark, data_dir))


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the sensors and the temperature difference, with bin widths derived from the data."""
    return Distribution(
        exploration.feature_values_long(read_telemetry(spark, data_dir)), ["feature"]
    ).histogram()


def sensor_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 200-point density curve for each sensor and for the temperature difference."""
    return Distribution(
        exploration.feature_values_long(read_telemetry(spark, data_dir)), ["feature"]
    ).density_curves()


def sensor_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's quartiles, whiskers and outliers for normal and failed cycles."""
    return exploration.sensor_box_stats(
        exploration.feature_values_long(read_telemetry(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the sensors and the label."""
    return exploration.correlations(read_telemetry(spark, data_dir))


def failure_mechanism_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and failed cycles on three grids that show power, heat and wear failures."""
    return exploration.failure_mechanism_grids(read_telemetry(spark, data_dir))


def high_torque_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose torque is above the fleet's 99th percentile."""
    return exploration.high_torque_readings(read_telemetry(spark, data_dir))


def engineered_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact median of the four physics features."""
    return exploration.engineered_feature_profile(read_telemetry(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 99th percentile of the nine numeric features in one scan."""
    return exploration.approximate_quantiles(read_telemetry(spark, data_dir))


def envelope_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's thermal, power and overstrain indicators for the operator panel."""
    return read_telemetry(spark, data_dir).select(
        "udi", *alias_columns(**operating_limit_indicators())
    )


def envelope_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate for each combination of breached operating limits."""
    return exploration.envelope_failure_rates(read_telemetry(spark, data_dir))
