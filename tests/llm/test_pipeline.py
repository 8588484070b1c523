"""Test the corpus pipeline end to end and check the physical plans of the native operators."""

import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spindlewatch.llm import jobs
from spindlewatch.llm.encoding import read_vocabulary
from tests.llm.support import (
    BENCHMARK,
    to_arrow_table,
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
)

FOOTER = "all rights reserved by the usual people"
QUESTION = generate_text("question", 30, line_words=30)


def write_data_dir(spark, data_dir, rows):
    create_test_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        to_arrow_table([(1, QUESTION)], BENCHMARK), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    rows = [
        document(doc_id, f"{text}\n{FOOTER}", source=f"site{doc_id % 12}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        document(100 + site, clean_texts[5], source=f"mirror{site}")
        for site in range(12)
    ]
    # The low-quality and benchmark-contaminated documents are synthetic test data.
    rows += [
        document(200, generate_text("junk", 90).replace(" ", "### ")),
        document(201, f"{clean_texts[7]} one more word"),
    ]
    rows += [
        document(202, f"{generate_text('leak', 100)} {QUESTION}"),
        *edge_case_documents(),
    ]
    pieces = (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows))
        .where("piece = 0")
        .collect()
    )

    retained_edge_case_ids = [1011, 1100, 1101, 1101, None]
    assert sorted((piece.doc_id for piece in pieces), key=str) == sorted(
        [*clean_texts, *retained_edge_case_ids], key=str
    )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(jobs.TRAINING_VOCABULARY))
    pieces_by_doc_id = {p.doc_id: p for p in pieces}
    for doc_id, text in (clean_texts | {0: f"{clean_texts[0]}\n{FOOTER}"}).items():
        assert pieces_by_doc_id[doc_id].token_ids == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_strip_boilerplate_preserves_schema_and_updates_n_chars(spark):
    documents_df = create_test_df(
        spark,
        [
            document(site, f"text {site}\n{FOOTER}", source=str(site))
            for site in range(10)
        ],
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, documents_df, "unused")
    assert stripped_df.dtypes == documents_df.dtypes
    assert sorted(row.n_chars for row in stripped_df.collect()) == [6] * 9 + [
        7 + len(FOOTER)
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).count() == 0


@pytest.mark.parametrize("job", [jobs.dedup_lines, jobs.decontaminate])
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert (
        result_df.count() == pq.read_metadata(f"{small_dir}/documents.parquet").num_rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        str(result_df._jdf.queryExecution().executedPlan()),
    )
