"""Data quality jobs for the telemetry table."""

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators import audit
from spindlewatch.schema import LABEL, SENSORS
from spindlewatch.session import run_concurrently
from spindlewatch.sources.outputs import OutputFolder
from spindlewatch.sources.storage import materialize
from spindlewatch.sources.tables import read_telemetry

QUALITY_REPORT = "data_quality_report"


def audit_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise missing values, duplicates, label discrepancies and physical plausibility in one row.

    Writes the detailed ``data_quality_report``, and also writes ``category_shares`` as a separate table.
    """
    output = OutputFolder(spark, output_dir)
    telemetry = read_telemetry(spark, data_dir)
    counters, sensor_stats = run_concurrently(
        spark,
        lambda: materialize(audit.row_counters(telemetry)),
        lambda: materialize(audit.profile(telemetry, SENSORS)),
    )
    totals = materialize(audit.total_counters(counters, len(telemetry.columns)))
    distinct_counts, category_shares = run_concurrently(
        spark,
        lambda: materialize(
            audit.distinct_counts(telemetry, totals.first().total_rows)
        ),
        lambda: output.write_table(
            "category_shares", audit.category_shares(counters, copies="total_rows")
        ),
    )
    report = audit.quality_report(
        totals, distinct_counts, category_shares, sensor_stats
    )
    return output.write_report(QUALITY_REPORT, report).select("summary.*")


def telemetry_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first readings ordered by ``udi``. The result does not depend on storage layout."""
    return audit.preview(read_telemetry(spark, data_dir), rows)


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each column."""
    return audit.missing_values(read_telemetry(spark, data_dir))


def audit_repeated_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ``udi`` values and product codes, distinguishing exact duplicates from differing readings."""
    return audit.duplicate_identifiers(read_telemetry(spark, data_dir))


def audit_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the product types and the classes by their share of the readings."""
    return audit.category_shares(read_telemetry(spark, data_dir))


def audit_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each failure mode, with and without a recorded machine failure."""
    return audit.failure_modes(read_telemetry(spark, data_dir))


def label_discrepancy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings whose label is inconsistent with their failure mode flags."""
    return audit.label_discrepancies(read_telemetry(spark, data_dir))


def audit_physical_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's values below and above its plausible range."""
    return audit.physical_bounds(read_telemetry(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that are out of bounds or have inverted temperatures, with every failed check."""
    return audit.implausible_readings(read_telemetry(spark, data_dir))


def sensor_profile(spark: SparkSession, data_dir: str, decimals: int = 4) -> DataFrame:
    """Profile the sensor and label columns: count, mean, standard deviation, min, max and exact quartiles."""
    return audit.profile(read_telemetry(spark, data_dir), (*SENSORS, LABEL), decimals)


def product_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completeness, failures and load for each product code."""
    return audit.product_summary(read_telemetry(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cycle, product and row counts in one scan, as a cheap check for large-scale duplication."""
    return audit.approximate_distinct_counts(read_telemetry(spark, data_dir))
