"""Check that every corpus job with a reference SQL statement matches that statement's result."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spindlewatch.llm import jobs
from spindlewatch.statements import sql_statements
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    PAGES,
    to_arrow_table,
    document,
    edge_case_documents,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = sql_statements(["llm"])

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "http://net",
    "HTTP://A.Example.NET/en/x?u=://b.org/fr/",
]
EDGE_CASE_URLS += [
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://x.free-bets.example.com#/de/",
]
EDGE_CASE_URLS += ["http://example.net:80/", "http://É.org/fr/\n"]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, small_dir):
    """Extend the small tables with edge cases and with lines at and just below the site-count thresholds."""
    data_dir = tmp_path_factory.mktemp("corpus")
    footers = [
        document(
            2000 + n, " on ten sites\r" + "\non nine sites" * (n > 0), source=str(n)
        )
        for n in range(10)
    ]
    footers += [
        document(2100 + n, "on three sites" + "\non two sites" * (n > 0), source=str(n))
        for n in range(3)
    ]
    pages = [
        (9000 + i, *page)
        for i, page in enumerate(zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS, strict=True))
    ]
    extra_tables = {
        "documents": to_arrow_table(edge_case_documents() + footers, DOCUMENTS),
        "pages": to_arrow_table([*pages, pages[5]], PAGES),
    }
    for name, extra_table in extra_tables.items():
        base_table = pq.read_table(f"{small_dir}/{name}.parquet").cast(
            extra_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    expected = run_sql(corpus_dir, STATEMENTS[job])
    assert_same_rows(getattr(jobs, job)(spark, corpus_dir), expected)
