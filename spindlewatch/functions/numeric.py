"""Numeric expressions that safely handle missing values and division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

Operand = Column | str | float

# Avoids division by zero during normalisation when all scores are equal.
MIN_SCORE_RANGE = 1e-6


def as_column(value: Operand) -> Column:
    """Convert an operand to a Column, treating strings as column names or SQL expressions and numbers as literals."""
    return expr(value) if isinstance(value, str) else lit(value)


def is_finite(value: Operand) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: Operand) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def round_even(value: Operand, decimals: int) -> Column:
    """Round half to even on the scaled double to match NumPy; Spark's ``round`` rounds half up."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide, returning null if the denominator is zero."""
    return try_divide(as_column(numerator), as_column(denominator))


def divide_or_zero(numerator: Operand, denominator: Operand) -> Column:
    """Divide, returning zero if the denominator is zero or either operand is null."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))


def percent(numerator: Operand, denominator: Operand) -> Column:
    """Return a percentage rounded to two decimals, or null if the denominator is zero."""
    return round_even(safe_divide(as_column(numerator) * 100.0, denominator), 2)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, columns)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return sum_columns(when(condition, 1).otherwise(0) for condition in conditions)


def clip(value: Operand, lower: Operand, upper: Operand) -> Column:
    """Clip a value to the given bounds, preserving nulls."""
    value = as_column(value)
    lower = as_column(lower)
    upper = as_column(upper)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def score_range(min_score: Operand, max_score: Operand) -> Column:
    """Return ``max_score - min_score``, floored at ``MIN_SCORE_RANGE`` so it is never zero."""
    return greatest(as_column(max_score) - as_column(min_score), lit(MIN_SCORE_RANGE))


def normalise(score: Operand, min_score: Operand, max_score: Operand) -> Column:
    """Min-max scale a score to [0, 1] using fitted bounds, clipping out-of-range scores."""
    return clip(
        (as_column(score) - as_column(min_score)) / score_range(min_score, max_score),
        0.0,
        1.0,
    )


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))
