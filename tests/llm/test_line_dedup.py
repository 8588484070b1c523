"""Test boilerplate removal against a pure-Python count of distinct sites per line."""

from collections import defaultdict

import pytest

from spindlewatch.llm.jobs import dedup_lines
from spindlewatch.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm.support import (
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
    sorted_tuples,
)

WHITESPACE_CHARS = " \t\x0b\x0c\r"


def corpus():
    """Build documents where the line ``on N sites`` occurs on N sites and one site heavily repeats its own footer."""
    rows = [
        document(
            site,
            "\n".join(
                [
                    generate_text(site, 5),
                    "",
                    *(f" on {n} sites\r" for n in range(site + 1, 9)),
                ]
            ),
            source=name,
        )
        for site, name in enumerate(["", *"abcdefg"])
    ]
    rows += [
        document(100 + i, "own footer\nown footer\non 3 sites", source="a")
        for i in range(50)
    ]
    rows += [
        document(200, "on 8 sites", source="b"),
        document(None, "on 3 sites\non 4 sites\n", source=None),
    ] * 2
    return rows + edge_case_documents()


def reference_line_dedup(rows, min_sites, keep_first):
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _, source, _ in rows:
        for line in filter(
            None, (line.strip(WHITESPACE_CHARS) for line in (text or "").split("\n"))
        ):
            sites_by_line[line] |= {source} - {None}
            doc_ids_by_line[line] |= {doc_id} - {None}

    def should_keep(line, doc_id):
        return (
            len(sites_by_line[line]) < min_sites
            or keep_first
            and doc_id == min(doc_ids_by_line[line])
        )

    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(line.strip(WHITESPACE_CHARS), doc_id)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("session", "keep_first"), [("spark", False), ("strained_spark", True)]
)
def test_boilerplate_removal_matches_reference(request, session, keep_first):
    cleaned_df = remove_boilerplate(
        create_test_df(request.getfixturevalue(session), corpus()),
        4,
        keep_first=keep_first,
    )
    assert sorted_tuples(
        cleaned_df, "row.doc_id", "text", "n_removed_lines"
    ) == sorted_tuples(reference_line_dedup(corpus(), 4, keep_first))


def test_low_precision_sketch_falls_back_to_exact_counts_near_threshold(spark):
    rows = [
        document(site, "\n".join(map(str, range(site + 1, 601))), source=str(site))
        for site in range(600)
    ]
    boilerplate = find_boilerplate_lines(
        create_test_df(spark, rows), min_sites=300, sketch_bits=8
    ).toPandas()

    assert len(boilerplate) == 301
    exact_counts = sorted(boilerplate.n_sites[boilerplate.is_exact])
    assert (
        exact_counts == list(range(300, 300 + len(exact_counts)))
        and 50 < len(exact_counts) < 200
    )


def test_line_on_three_sites_is_kept_only_in_first_document(spark, tmp_path):
    # The notice and the articles are synthetic test data.
    notice = "All rights reserved."
    article = generate_text("mirrored", 24)
    rows = [
        document(n, f"{text}\n{notice}", source=str(n))
        for n, text in enumerate(["own", "on two", "on two"])
    ]
    rows += [document(10 + n, article, source=str(n)) for n in range(10)]
    create_test_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = [
        (0, f"own\n{notice}", 0),
        (1, "on two", 1),
        (2, "on two", 1),
        (10, article, 0),
    ]
    expected += [(10 + n, "", 2) for n in range(1, 10)]
    assert sorted_tuples(dedup_lines(spark, str(tmp_path))) == sorted_tuples(expected)


def test_empty_input(spark):
    assert remove_boilerplate(create_test_df(spark, [])).count() == 0
