"""Remove boilerplate, defined as lines that appear on many sites, using only built-in Spark functions.

A single site can repeat a line any number of times, so the distinct site count is a better signal than frequency.
One HyperLogLog sketch per line estimates that count in a single aggregation, with bounded state regardless of the
number of sites. Lines whose estimate is too close to the threshold to be reliable are then counted exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    countDistinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from spindlewatch.llm.corpus import ROW_KEY, with_row_key, row_key
from spindlewatch.operators.joins import Lookup
from spindlewatch.sources.storage import materialize

MIN_SITES = 3
SKETCH_BITS = 12

_BLANKS = " \t\x0b\x0c\r"
_ERROR_MARGIN_SIGMAS = 6


def _explode_lines(documents: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, hashed after trimming surrounding whitespace."""
    lines = documents.select(
        *row_key(),
        "doc_id",
        documents[site_col].cast("string").alias("site"),
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = btrim("line", lit(_BLANKS))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_hash", xxhash64(trimmed))
        .drop("line")
    )


def find_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``line_hash``, ``first_doc_id``, ``n_sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    Each sketch has up to ``2 ** sketch_bits`` registers. Estimates within six standard errors of the threshold are
    replaced by exact counts. Null sites are not counted.
    """
    lines = _explode_lines(documents, site_col)
    # Hash the site names first because sketches ignore empty strings.
    sketch = hll_sketch_agg(
        when(col("site").isNotNull(), xxhash64("site")), sketch_bits
    )
    approx_counts = lines.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc_id"),
        hll_sketch_estimate(sketch).alias("n_sites"),
    )
    margin = math.ceil(
        min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    )
    candidates = materialize(approx_counts.filter(col("n_sites") >= min_sites - margin))

    is_confident = col("n_sites") >= min_sites + margin
    borderline = Lookup(candidates.filter(~is_confident).drop("n_sites"), ["line_hash"])
    by_line = borderline.attach_to(lines).groupBy("line_hash", "first_doc_id")
    exact_counts = by_line.agg(countDistinct("site").alias("n_sites"))
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return (
        candidates.filter(is_confident)
        .withColumn("is_exact", lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = True,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its boilerplate-free ``text`` and ``n_removed_lines``.

    With ``keep_first``, each line is retained in the lowest doc_id containing it, so one copy of a widely mirrored
    article remains. Text is split on line feeds; remaining lines, including blank ones, keep their content and
    order. Null text stays null, and text that is entirely boilerplate becomes empty. Rows with a null site do not
    contribute to site counts but are still cleaned. Null and duplicate ids, duplicate rows, texts of any length and
    extra columns of any name are all preserved. Empty input yields no rows.
    """
    boilerplate = find_boilerplate_lines(
        documents, min_sites, site_col, sketch_bits
    ).select("line_hash", "first_doc_id")
    matches = Lookup(boilerplate, ["line_hash"]).attach_to(
        _explode_lines(documents, site_col)
    )
    if keep_first:
        matches = matches.filter("doc_id IS DISTINCT FROM first_doc_id")
    # Materialize so that adaptive query execution can split join partitions skewed by heavily duplicated rows.
    removals = materialize(
        matches.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("removed"))
    )

    joined = with_row_key(documents).join(
        removals.hint("shuffle_hash"), ROW_KEY, "left"
    )
    with_lines = joined.withColumn(
        "lines", when(col("removed").isNotNull(), split("row.text", "\n"))
    )
    remaining = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    return with_lines.select(
        "row",
        coalesce(array_join(remaining, "\n"), "row.text").alias("text"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
    )
