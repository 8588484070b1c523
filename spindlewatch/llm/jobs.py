"""Jobs that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spindlewatch.llm.corpus import read_benchmark, read_documents, read_pages
from spindlewatch.llm.decontamination import flag_contaminated
from spindlewatch.llm.encoding import read_vocabulary
from spindlewatch.llm.jaccard_join import similarity_classes
from spindlewatch.llm.language_id import identify_languages
from spindlewatch.llm.language_model import LanguageModel
from spindlewatch.llm.line_dedup import remove_boilerplate
from spindlewatch.llm.packing import split_into_pieces, pack_pieces
from spindlewatch.llm.quality import evaluate_quality
from spindlewatch.llm.token_counts import count_tokens
from spindlewatch.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from spindlewatch.llm.url_filter import apply_url_rules
from spindlewatch.llm.warc_reader import (
    list_archive_files,
    capture_inventory,
    read_captures,
)
from spindlewatch.llm.warc_writer import write_archives
from spindlewatch.operators.reshape import create_small_df
from spindlewatch.sources.storage import new_scratch_folder

# Crawl policy: (host, path, verdict) rules, plus a spam blocklist that applies when no rule matches.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SPAM_SITES = (
    "ads-track.example.com",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
)

COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_VOCABULARY = "word_bpe_49k.json"
RECORD_END_ID = 1
PACKING_END_ID = 0


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the crawl policy."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_pages(spark, data_dir),
        rules,
        create_small_df(spark, zip(SPAM_SITES), "host string"),
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in three or more sources from each document, keeping the first occurrence."""
    cleaned = remove_boilerplate(
        read_documents(spark, data_dir, "source"), keep_first=True
    )
    return cleaned.select("row.doc_id", "text", "n_removed_lines")


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document leaks."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), read_vocabulary(COUNTING_MODEL, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def export_token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ``token_records``, then read back each record's location and checksum."""
    folder = f"{output_dir or new_scratch_folder(spark)}/token_records"
    vocabulary = read_vocabulary(TRAINING_VOCABULARY, tokenizer_dir)
    write_token_records(
        read_documents(spark, data_dir), folder, vocabulary, RECORD_END_ID
    )
    return read_token_records(read_index(spark, folder), with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and decide whether to keep it, relative to its language and source."""
    return evaluate_quality(read_documents(spark, data_dir, "lang", "source"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences using the minimum bin slack heuristic."""
    vocabulary = read_vocabulary(TRAINING_VOCABULARY, tokenizer_dir)
    return pack_pieces(
        split_into_pieces(
            read_documents(spark, data_dir), vocabulary, PACKING_END_ID, with_ids=False
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return similarity_classes(read_documents(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``archives``, then read them back and list the captures."""
    folder = f"{output_dir or new_scratch_folder(spark)}/archives"
    write_archives(read_pages(spark, data_dir, "html"), folder)
    return capture_inventory(read_captures(list_archive_files(spark, folder)))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the labelled documents."""
    model = LanguageModel.fit(read_documents(spark, data_dir, "lang"))
    return identify_languages(read_pages(spark, data_dir, "html"), model)
