"""Corpus table readers, shared column expressions and helpers for joining filter results back to documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from spindlewatch.operators.joins import Lookup
from spindlewatch.sources.tables import read_table

# Ids may be null or duplicated, so filter results are joined to documents on both id and content.
ROW_KEY = ["id_hash", "content_hash"]


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the documents table from ``data_dir``; ``extra_cols`` lists additional required columns."""
    return read_table(spark, data_dir, "documents", ("doc_id", "text", *extra_cols))


def read_pages(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the crawled pages table from ``data_dir``; ``extra_cols`` lists additional required columns."""
    return read_table(spark, data_dir, "pages", ("page_id", "url", *extra_cols))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return read_table(spark, data_dir, "benchmark", ("item_id", "text"))


def coalesce_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string, preserving the column name."""
    return coalesce(col(name), lit("")).alias(name)


def row_key(*extra_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns; ``extra_cols`` lists columns besides ``text`` that affect the filter result."""
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text", *extra_cols).alias("content_hash"),
    ]


def with_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(*row_key(*extra_cols), struct("*").alias("row"))


def drop_rejected(docs: DataFrame, rejected: DataFrame, *extra_cols: str) -> DataFrame:
    """Anti-join documents against ``rejected`` on ``ROW_KEY``, preserving all input columns."""
    return (
        Lookup(rejected.select(*ROW_KEY), ROW_KEY)
        .attach_to(with_row_key(docs, *extra_cols), "anti")
        .select("row.*")
    )


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host to ``?`` or ``#``; empty if none."""
    return _url_part(2)
