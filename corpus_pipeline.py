"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including arbitrary extra columns; see the operators' docstrings for edge cases.
Every stage accepts an empty DataFrame and returns an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spindlewatch.llm.corpus import read_benchmark, read_documents
from spindlewatch.llm.decontamination import drop_contaminated
from spindlewatch.llm.encoding import read_vocabulary
from spindlewatch.llm.jaccard_join import drop_near_duplicates
from spindlewatch.llm.jobs import PACKING_END_ID, TRAINING_VOCABULARY
from spindlewatch.llm.line_dedup import remove_boilerplate
from spindlewatch.llm.packing import split_into_pieces, pack_pieces
from spindlewatch.llm.quality import drop_low_quality
from spindlewatch.sources.storage import (
    ManagedFolders,
    new_scratch_folder,
    scratch_scope,
)


def keep_usual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates get the same result."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and recompute ``n_chars``.

    Documents containing only removed lines are dropped. All other rows are kept, even with null or empty text.
    """
    cleaned_df = remove_boilerplate(docs, keep_first=True).filter(
        r"n_removed_lines = 0 OR text RLIKE '\\S'"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per cluster of exact or near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by a benchmark item from ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position. Null text yields only the end token id."""
    return pack_pieces(
        split_into_pieces(docs, read_vocabulary(TRAINING_VOCABULARY), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", keep_usual),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final ``packing`` stage.

    Each intermediate result is written as Parquet, read by the next stage, and deleted once that stage finishes.
    """
    docs = read_documents(spark, sf_dir, "lang", "source")
    base_dir = output_dir or new_scratch_folder(spark)
    stage_outputs = ManagedFolders(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage_outputs.write(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
        stage_outputs.keep_latest(1)
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
