"""Data quality metrics for a telemetry table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from spindlewatch.functions import quality
from spindlewatch.functions.numeric import (
    Operand,
    as_column,
    finite,
    percent,
    safe_divide,
    round_even,
)
from spindlewatch.functions.text import (
    first_matching_name,
    concat_matching_names,
    ratio_text,
)
from spindlewatch.operators.distribution import QUARTILES, RANKED_MEDIAN, Distribution
from spindlewatch.operators.key_sample import KeySample
from spindlewatch.operators.ordered import OrderedGroups
from spindlewatch.operators.reshape import (
    aggregate_to_rows,
    collect_map,
    repartition_bounded,
    coalesce_for_sketch,
    unpivot_values,
    alias_columns,
    make_struct,
    combine_summaries,
    with_columns,
    fill_missing_keys,
)
from spindlewatch.schema import (
    IDENTIFIERS,
    LABEL,
    MODES,
    PHYSICAL_BOUNDS,
    SENSORS,
    TELEMETRY_COLUMNS,
)
from spindlewatch.sources.storage import materialize

# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_SKETCH_BITS = 16
_PROFILE_STATISTICS = ("mean_value", "std_dev", "min_value", *QUARTILES, "max_value")
_CATEGORIES = ("product_type", LABEL)


def preview(telemetry: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first readings ordered by udi, with ties broken by the other columns."""
    first_rows = (
        telemetry.select(*TELEMETRY_COLUMNS).orderBy(*TELEMETRY_COLUMNS).limit(num_rows)
    )
    return first_rows.select(
        row_number().over(Window.orderBy(*TELEMETRY_COLUMNS)).alias("row_no"), "*"
    )


def _missing_count(name: str) -> Column:
    return expr(f"count(*) - count({name})")


def missing_values(telemetry: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column."""
    aggregates = (
        make_struct(
            column_name=name,
            total_rows=count("*"),
            missing_count=_missing_count(name),
            missing_pct=safe_divide(100.0 * _missing_count(name), count("*")),
        )
        for name in TELEMETRY_COLUMNS
    )
    return aggregate_to_rows(telemetry, aggregates)


def _distinct_rows(telemetry: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return telemetry.groupBy(*keys, *TELEMETRY_COLUMNS).agg(count("*").alias("copies"))


def duplicate_identifiers(telemetry: DataFrame) -> DataFrame:
    """Find identifier values that occur in multiple rows, and count the exact duplicates among those rows."""
    string_columns = {name: col(name).cast("string") for name in IDENTIFIERS}
    return (
        unpivot_values(
            _distinct_rows(telemetry), string_columns, "id_column", keep=["copies"]
        )
        .groupBy("id_column", col("value").alias("id_value"))
        .agg(F.sum("copies").alias("occurrences"), count("*").alias("distinct_rows"))
        .filter(col("occurrences") > 1)
        .withColumn("exact_copies", col("occurrences") - col("distinct_rows"))
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))


def category_shares(telemetry: DataFrame, copies: Operand = 1) -> DataFrame:
    """Compute the count, percentage and frequency rank of each product type and class.

    Each row is weighted by ``copies``. Invalid product types can make the cardinality arbitrarily high.
    """
    string_columns = {name: col(name).cast("string") for name in _CATEGORIES}
    counts = (
        unpivot_values(
            telemetry.withColumn("copies", as_column(copies)),
            string_columns,
            "column_name",
            keep=["copies"],
        )
        .groupBy("column_name", col("value").alias("category"))
        .agg(
            _sum_or_zero("copies").alias("row_count"),
            (-_sum_or_zero("copies")).alias("largest_first"),
        )
    )
    ordered_counts = OrderedGroups.of(
        counts, ["column_name"], ["largest_first", "category"]
    )
    return ordered_counts.with_running_sums(
        size_rank="1", known="row_count"
    ).rows.select(
        "column_name",
        "category",
        "row_count",
        percent("row_count", "known_total").alias("share_pct"),
        col("size_rank").cast("int"),
    )


def _mode_counts(mode: str) -> dict[str, Column]:
    flagged_count = expr(f"count_if({mode} = 1)")
    return {
        "known_rows": count(mode),
        "flagged_rows": flagged_count,
        "rate_pct": percent(flagged_count, count(mode)),
        "with_failure": expr(f"count_if({mode} = 1 AND {LABEL} = 1)"),
        "without_failure": expr(f"count_if({mode} = 1 AND {LABEL} = 0)"),
    }


def failure_modes(telemetry: DataFrame) -> DataFrame:
    """Count how often each failure mode is flagged, with and without a recorded failure."""
    return aggregate_to_rows(
        telemetry,
        (make_struct(failure_mode=mode, **_mode_counts(mode)) for mode in MODES),
    )


def label_discrepancies(telemetry: DataFrame) -> DataFrame:
    """Return the readings whose label is inconsistent with their failure mode flags."""
    discrepancy = first_matching_name(quality.label_discrepancies())
    return telemetry.select(
        "udi", "product_id", discrepancy.alias("discrepancy")
    ).dropna(subset="discrepancy")


def physical_bounds(telemetry: DataFrame) -> DataFrame:
    """Count the values below and above each sensor's plausible range."""
    out_of_bounds = quality.out_of_bounds()
    aggregates = (
        make_struct(
            sensor=name,
            lower_bound=low,
            upper_bound=high,
            checked=count(name),
            too_low=expr(f"count_if({name} < {low}D)"),
            too_high=expr(f"count_if({name} > {high}D)"),
            violations=count_if(out_of_bounds[name]),
        )
        for name, (low, high) in PHYSICAL_BOUNDS.items()
    )
    return aggregate_to_rows(telemetry, aggregates)


def implausible_readings(telemetry: DataFrame) -> DataFrame:
    """Return the readings that fail a physics check, listing all failed checks in ``reasons``."""
    reasons = concat_matching_names(
        quality.out_of_bounds() | {"inversion": quality.is_inverted()}
    )
    return telemetry.select("udi", *SENSORS, reasons.alias("reasons")).filter(
        col("reasons") != ""
    )


def profile(df: DataFrame, columns: Sequence[str], decimals: int = 4) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each column's finite values."""
    values = unpivot_values(df, {name: finite(name) for name in columns}, "column_name")
    summary = Distribution(values, ["column_name"]).summary(QUARTILES)
    rounded = summary.withColumns(
        {name: round_even(name, decimals) for name in _PROFILE_STATISTICS}
    )
    return fill_missing_keys(rounded, "column_name", columns).fillna({"value_count": 0})


def _repartition_by_product(readings: DataFrame) -> DataFrame:
    """Repartition by product, salting products that are too large for one task with a ``part`` number.

    The salt is a hash of the udi, so distinct udi counts are additive across parts. A hot udi that would fill a task
    on its own is spread across the parts and moved to ``shared_udi``.
    """
    sample = KeySample(readings, IDENTIFIERS)
    is_hot = sample.is_hot()
    # Safe on task retry: a scan assigns the same row IDs when it is rerun.
    salt = when(is_hot, monotonically_increasing_id()).otherwise(xxhash64("udi"))
    salted = sample.with_part_no(readings, "part", "product_id", salt)
    # A task holds three copies of its rows: sorted by udi, sorted by torque, and aggregated.
    repartitioned = repartition_bounded(
        salted, 3 * sample.size(), ["product_id", "part"]
    )
    udi = col("udi")
    is_shared = is_hot & col("part").isNotNull()
    return with_columns(
        repartitioned, udi=when(~is_shared, udi), shared_udi=when(is_shared, udi)
    )


def _partial_aggregates(repartitioned: DataFrame) -> DataFrame:
    """Aggregate to one row per unsalted product. Medians cannot be merged, so salted parts keep a row per torque."""
    keys = ["product_id", "part"]
    previous_udi = lag("udi").over(Window.partitionBy(*keys).orderBy("udi"))
    udi_deduplicated = repartitioned.withColumn("udi", nullif("udi", previous_udi))
    ranked = (
        OrderedGroups(udi_deduplicated, keys, ["value"])
        .with_running_sums(rank="int(value IS NOT NULL)")
        .rows
    )
    aggregates = alias_columns(
        total_rows="count(*)",
        distinct_udis="count(udi)",
        incomplete_rows="count(*) - count_if(is_complete)",
        failures=count_if(quality.is_failure()),
        labelled=count_if(quality.is_labelled()),
        median_torque_nm=RANKED_MEDIAN,
        max_overstrain="max(value * wear)",
    )
    return ranked.groupBy(
        *keys, "shared_udi", expr("if(part IS NULL, null, value) AS torque")
    ).agg(*aggregates)


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge the ``_partial_aggregates`` of salted products into one row per product."""
    metrics = partials.groupBy("product_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_rows", "incomplete_rows", "failures", "labelled")
        ),
        (F.sum("distinct_udis") + count_distinct("shared_udi")).alias("distinct_udis"),
        F.max("max_overstrain").alias("max_overstrain"),
    )
    torque_counts = partials.selectExpr(
        "product_id", "torque AS value", "total_rows AS copies"
    ).dropna()
    medians = Distribution(torque_counts, ["product_id"]).summary(
        {"median_torque_nm": 0.5}
    )
    return metrics.join(
        medians.select("product_id", "median_torque_nm"), "product_id", "left"
    )


def product_summary(telemetry: DataFrame) -> DataFrame:
    """Compute quality, failure and load metrics per product, handling skew and shuffling the input rows only once."""
    derived_columns = alias_columns(
        value=finite("torque_nm"),
        wear=finite("tool_wear_min"),
        is_complete=quality.is_complete(),
    )
    readings = telemetry.filter(col("product_id").isNotNull()).select(
        *IDENTIFIERS, LABEL, *derived_columns
    )
    partials = materialize(_partial_aggregates(_repartition_by_product(readings)))
    merged = _merge_partial_aggregates(partials.filter("part IS NOT NULL"))
    products = partials.filter("part IS NULL").select(*merged.columns).union(merged)
    count_columns = ("total_rows", "distinct_udis", "incomplete_rows", "failures")
    failure_rate = safe_divide("failures", "labelled").alias("failure_rate")
    return products.select(
        "product_id", *count_columns, failure_rate, "median_torque_nm", "max_overstrain"
    )


def approximate_distinct_counts(telemetry: DataFrame) -> DataFrame:
    """Estimate distinct udi, product and row counts with HyperLogLog, in one scan and without shuffling rows."""

    def estimate_distinct(subject: str, columns: Sequence[str]) -> Column:
        fingerprint = xxhash64(*columns, *map(isnull, columns))
        distinct_count = least(
            hll_sketch_estimate(hll_sketch_agg(fingerprint, _SKETCH_BITS)), count("*")
        )
        return make_struct(
            subject=subject,
            total_rows=count("*"),
            distinct_estimate=distinct_count,
            duplicate_estimate=count("*") - distinct_count,
        )

    subjects = {
        "udi": ["udi"],
        "product_id": ["product_id"],
        "whole_row": TELEMETRY_COLUMNS,
    }
    return aggregate_to_rows(
        coalesce_for_sketch(telemetry),
        (estimate_distinct(*item) for item in subjects.items()),
    )


def audit_files(telemetry: DataFrame, files: DataFrame) -> DataFrame:
    """Compute data quality metrics for each file in ``files``; empty files get zero counts."""
    distinct_udis = count_distinct("udi") + F.max(col("udi").isNull().cast("int"))
    counts = (
        _distinct_rows(telemetry, ["file_id"])
        .groupBy("file_id")
        .agg(
            *quality.quality_aggregates("copies"),
            (F.sum("copies") - count("*")).alias("duplicate_rows"),
            (F.sum("copies") - distinct_udis).alias("duplicate_udi"),
        )
    )
    metrics = (
        "missing_cells",
        "duplicate_rows",
        "duplicate_udi",
        "failures",
        "bound_violations",
        "inversions",
    )
    return (
        files.join(counts, "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "total_rows",
            *metrics,
            quality.physics_checks_passed().alias("physics_passed"),
        )
    )


def row_counters(telemetry: DataFrame) -> DataFrame:
    """Compute the audit metrics that need only one scan and no shuffle of input rows, per product type and class."""
    return telemetry.groupBy(*_CATEGORIES).agg(
        *quality.quality_aggregates(),
        count_if(quality.is_normal()).alias("normals"),
        count_if(quality.modes_set() > 0).alias("rows_with_mode"),
        *(
            count_if(condition).alias(name)
            for name, condition in quality.label_discrepancies().items()
        ),
        make_struct(**{name: _missing_count(name) for name in TELEMETRY_COLUMNS}).alias(
            "missing_by_column"
        ),
        make_struct(
            **{
                name: count_if(condition)
                for name, condition in quality.out_of_bounds().items()
            }
        ).alias("violations_by_sensor"),
        make_struct(
            **{mode: make_struct(**_mode_counts(mode)) for mode in MODES}
        ).alias("failure_modes"),
    )


def total_counters(counters: DataFrame, total_columns: int) -> DataFrame:
    """Sum a table's ``row_counters`` into a single row."""

    def sum_fields(column: str, fields: Iterable[str]) -> dict[str, Column]:
        return {field: _sum_or_zero(f"{column}.{field}") for field in fields}

    def sum_mode_counts(mode: str) -> Column:
        counts = sum_fields(f"failure_modes.{mode}", _mode_counts(mode))
        return make_struct(
            **counts
            | {"rate_pct": percent(counts["flagged_rows"], counts["known_rows"])}
        )

    return counters.agg(
        *(
            _sum_or_zero(name).alias(name)
            for name, dtype in counters.drop(*_CATEGORIES).dtypes
            if dtype == "bigint"
        ),
        lit(total_columns).alias("total_columns"),
        make_struct(**sum_fields("missing_by_column", TELEMETRY_COLUMNS)).alias(
            "missing_by_column"
        ),
        make_struct(**sum_fields("violations_by_sensor", PHYSICAL_BOUNDS)).alias(
            "violations_by_sensor"
        ),
        make_struct(**{mode: sum_mode_counts(mode) for mode in MODES}).alias(
            "failure_modes"
        ),
    )


def distinct_counts(telemetry: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return one row with exact distinct counts of rows and identifiers; null counts as one distinct value.

    Pass ``row_count`` if it is known, to avoid an extra count.
    """
    row_count = telemetry.count() if row_count is None else row_count
    # Rows and udis are nearly unique, so partial aggregation would buffer a task's whole input. product_id may be skewed.
    distinct_rows = repartition_bounded(
        telemetry.select(*TELEMETRY_COLUMNS), row_count
    ).distinct()
    # Storing a count with each udi takes 50% more memory, so use smaller partitions.
    udi_counts = (
        repartition_bounded(distinct_rows.select("udi"), row_count * 3 // 2)
        .groupBy("udi")
        .count()
    )
    return combine_summaries(
        udi_counts.agg(
            _sum_or_zero("count").alias("distinct_rows"),
            count("*").alias("distinct_udi"),
        ),
        telemetry.select("product_id")
        .distinct()
        .agg(count("*").alias("distinct_product_id")),
    )


def quality_report(
    counters: DataFrame,
    cardinalities: DataFrame,
    shares: DataFrame,
    sensor_profile: DataFrame,
) -> DataFrame:
    """Combine ``total_counters``, ``distinct_counts``, ``category_shares`` and ``profile`` into one nested row."""

    def collect_categories(name: str) -> Column:
        matches_column = col("column_name") == name
        entry = when(
            matches_column, struct("size_rank", "category", "row_count", "share_pct")
        )
        return make_struct(
            categories=count_if(matches_column), by_size=array_sort(collect_list(entry))
        )

    combined = combine_summaries(
        counters,
        cardinalities,
        shares.agg(
            collect_categories("product_type").alias("product_types"),
            collect_categories(LABEL).alias("classes"),
        ),
        sensor_profile.agg(
            collect_map("column_name", struct(*_PROFILE_STATISTICS)).alias(
                "sensor_statistics"
            )
        ),
    )
    total_rows = col("total_rows")
    imbalance_ratio = round_even(col("normals") / greatest("failures", lit(1)), 2)
    summary = struct(
        "total_rows",
        "missing_cells",
        (total_rows - col("distinct_rows")).alias("duplicate_rows"),
        *(
            (total_rows - col(f"distinct_{name}")).alias(f"duplicate_{name}")
            for name in IDENTIFIERS
        ),
        "normals",
        "failures",
        imbalance_ratio.alias("imbalance_ratio"),
        "rows_with_mode",
        *quality.label_discrepancies(),
        "bound_violations",
        "inversions",
        quality.physics_checks_passed().alias("physics_passed"),
    )
    return combined.select(
        summary.alias("summary"),
        "total_columns",
        concat(ratio_text(imbalance_ratio), lit(" (Normal:Failure)")).alias(
            "imbalance_text"
        ),
        "missing_by_column",
        "violations_by_sensor",
        "product_types",
        "classes",
        "failure_modes",
        "sensor_statistics",
    )
