"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds on symbols, capitals or word length do not generalize across kinds of text. Instead, each language
and source gets its own robust baseline, which low-quality documents cannot shift as long as they are a minority.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    sqrt,
    to_json,
    when,
)

from spindlewatch.llm.corpus import ROW_KEY, coalesce_empty, row_key, drop_rejected
from spindlewatch.llm.robust_covariance import fit_robust_covariance, squared_distance
from spindlewatch.llm.text_statistics import STATISTICS, text_statistics
from spindlewatch.operators.joins import Lookup
from spindlewatch.sources.storage import store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Six-dimensional Gaussian data exceeds this Mahalanobis distance about once in a million samples.
MAX_DISTANCE = 6.2
MIN_COHORT = 50

# Variance-stabilized feature expressions, each mapped to its minimum standard deviation within a cohort.
_FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_capital_words / n_words)": 0.1,
    "sqrt(n_digits / word_chars)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.14,
    "sqrt(n_repeat_words / n_words)": 0.12,
}
# A duplicate line also repeats its words. Correlating the last two features' minimum deviations avoids penalizing
# it twice, while either kind of repetition can still cause a rejection on its own.
_SPREAD_CORRELATIONS = {(4, 5): 0.6}
_GROUPING = ("lang", "source")


def _cohort_names() -> Column:
    """Return a row's cohort keys as JSON lists, most specific first: language and source, language, whole corpus."""
    lang, source = (col(name).cast("string") for name in _GROUPING)
    return array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))


def _assign_cohorts(texts: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each ``group`` (language and source) to its most specific ``cohort`` that has enough texts."""
    group_counts = texts.groupBy("cohorts").count()
    levels = group_counts.selectExpr(
        "cohorts[0] AS group", "count", "posexplode(cohorts) AS (level, cohort)"
    )
    sizes = levels.groupBy("cohort").agg(F.sum("count").alias("size"))
    eligible = Lookup(
        sizes.filter((col("size") >= min_cohort_size) | (col("cohort") == "[]")),
        ["cohort"],
    )
    return (
        eligible.attach_to(levels)
        .groupBy("group")
        .agg(min_by("cohort", "level").alias("cohort"))
    )


def _compute_verdicts(
    documents: DataFrame, max_distance: float, min_cohort_size: int
) -> DataFrame:
    texts = documents.select(
        *row_key(*_GROUPING),
        "doc_id",
        _cohort_names().alias("cohorts"),
        coalesce_empty("text"),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    vector = when(~base_failed, array(*map(expr, _FEATURES)))
    features = store(
        text_statistics(texts).withColumns(
            {"base_failed": base_failed, "vector": vector}
        )
    )

    deduplicated = store(
        features.filter("NOT base_failed")
        .select("content_hash", "cohorts", "vector")
        .distinct()
    )
    cohort_by_group = Lookup(_assign_cohorts(deduplicated, min_cohort_size), ["group"])
    active_cohorts = Lookup(
        cohort_by_group.rows.select("cohort").distinct(), ["cohort"]
    )
    samples = active_cohorts.attach_to(
        deduplicated.select(explode("cohorts").alias("cohort"), "vector")
    )
    estimates = fit_robust_covariance(
        samples, list(_FEATURES.values()), _SPREAD_CORRELATIONS
    )

    with_cohort = cohort_by_group.attach_to(
        features.withColumn("group", col("cohorts")[0]), "left"
    )
    scored = estimates.attach_to(with_cohort, "left").withColumn(
        "distance", sqrt(squared_distance(len(_FEATURES)))
    )
    passed = ~col("base_failed") & (col("distance") <= max_distance)
    base_stats = STATISTICS[:5]
    extra_stats = STATISTICS[5:]
    return scored.select(
        *ROW_KEY,
        "doc_id",
        *base_stats,
        "base_failed",
        passed.alias("kept"),
        "distance",
        "cohort",
        *extra_stats,
    )


def evaluate_quality(
    documents: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_cohort_size: int = MIN_COHORT,
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics`` columns, ``base_failed``, ``kept``, ``distance`` and ``cohort`` per row.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if over half of its
    words are in repeated windows; its distance is then null. Any other text is kept if its Mahalanobis distance from
    the minimum covariance determinant estimate for its language and source is at most ``max_distance``, regardless
    of length. Groups with fewer than ``min_cohort_size`` texts fall back to the language, then to the whole corpus.

    Estimates use every text that passes the base rules; duplicates within a language and source count once and get
    the same result. A null language or source is treated as a regular value. Null and duplicate ids pass through,
    other columns are ignored, and empty input yields no rows.
    """
    return _compute_verdicts(documents, max_distance, min_cohort_size).drop(*ROW_KEY)


def drop_low_quality(
    documents: DataFrame,
    max_distance: float = MAX_DISTANCE,
    min_cohort_size: int = MIN_COHORT,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    return drop_rejected(
        documents,
        _compute_verdicts(documents, max_distance, min_cohort_size).filter("NOT kept"),
        *_GROUPING,
    )
