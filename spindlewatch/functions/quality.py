"""Data quality checks for the validity, plausibility and consistency of readings.

These assume NaN has already been replaced with null, as done by ``sources.tables.conform_telemetry``.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from spindlewatch.functions.numeric import Operand, as_column, count_true, is_finite
from spindlewatch.schema import (
    LABEL,
    MODES,
    PHYSICAL_BOUNDS,
    PRODUCT_TYPES,
    SENSORS,
    TELEMETRY_COLUMNS,
)
from spindlewatch.session import built_once


def is_valid(name: str, value: Column | None = None) -> Column:
    """Check whether ``value`` (default: column ``name``) is valid for model input ``name``; null for null input.

    The product type must be known and sensor values finite. Air temperature is a divisor, so it must be non-zero.
    """
    value = col(name) if value is None else value
    if name == "product_type":
        return value.isin(*PRODUCT_TYPES)
    return is_finite(value) & (value != 0) if name == "air_temp_k" else is_finite(value)


def is_invalid(name: str, value: Column | None = None) -> Column:
    """Negate ``is_valid``, treating null as invalid."""
    return ~is_valid(name, value).eqNullSafe(True)


@built_once
def is_complete() -> Column:
    """Check whether all nine numeric features can be computed, regardless of product type."""
    return reduce(operator.and_, (is_valid(name) for name in SENSORS))


@built_once
def is_labelled() -> Column:
    """Check whether the reading is labelled as either normal or a failure."""
    return col(LABEL).isin(0, 1)


@built_once
def is_failure() -> Column:
    """Check whether the reading is labelled as a failure."""
    return col(LABEL) == 1


@built_once
def is_normal() -> Column:
    """Check whether the reading is labelled as normal."""
    return col(LABEL) == 0


@built_once
def out_of_bounds() -> Mapping[str, Column]:
    """Return a flag per sensor for values strictly outside its physical bounds."""
    return {
        name: expr(f"{name} < {low}D OR {name} > {high}D")
        for name, (low, high) in PHYSICAL_BOUNDS.items()
    }


@built_once
def is_inverted() -> Column:
    """Flag temperature inversions: a running process should always be warmer than the ambient air."""
    return col("process_temp_k") <= col("air_temp_k")


@built_once
def modes_set() -> Column:
    """Count the failure mode flags set in each row."""
    return expr(" + ".join(f"int({mode} <=> 1)" for mode in MODES))


@built_once
def label_discrepancies() -> Mapping[str, Column]:
    """Return flags for the two kinds of mismatch between the failure label and the mode flags."""
    mode_count = modes_set()
    return {
        "rnf_only": is_normal() & (col("rnf") == 1) & (mode_count == 1),
        "failure_without_mode": is_failure() & (mode_count == 0),
    }


def quality_aggregates(weight: Operand = 1) -> list[Column]:
    """Return aggregate counts of rows, nulls, failures and physics violations, weighting each row by ``weight``."""
    row_counts = {
        "total_rows": lit(1),
        "missing_cells": expr(
            " + ".join(f"int({name} IS NULL)" for name in TELEMETRY_COLUMNS)
        ),
        "failures": count_true([is_failure()]),
        "bound_violations": count_true(out_of_bounds().values()),
        "inversions": count_true([is_inverted()]),
    }
    return [
        coalesce(F.sum(count * as_column(weight)), lit(0)).alias(name)
        for name, count in row_counts.items()
    ]


def physics_checks_passed() -> Column:
    """Check that the output of ``quality_aggregates`` has no bound violations or temperature inversions."""
    return expr("bound_violations = 0 AND inversions = 0")
