"""Test text metrics and robust covariance against reference computations, and quality verdicts against labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spindlewatch.llm.jobs import quality_verdicts
from spindlewatch.llm.quality import drop_low_quality, evaluate_quality
from spindlewatch.llm.robust_covariance import fit_robust_covariance
from tests.llm.support import (
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
    sorted_tuples,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def table_text(seed):
    return generate_text(seed, 80).replace(" ", " | ")


def test_quality_metrics_match_reference(spark):
    half_repeated = " ".join(map(str, [*range(30), *range(100, 115), *range(100, 115)]))
    texts = [
        half_repeated,
        half_repeated[2:],
        generate_text(1, 49),
        generate_text(1, 50),
        "a a a a",
        "a b c",
        "a b c",
        "a b",
    ]
    rows = edge_case_documents() + [
        document(doc_id, text) for doc_id, text in enumerate(texts)
    ]
    verdicts = evaluate_quality(create_test_df(spark, rows, partitions=1)).collect()

    assert sorted_tuples(
        [row[name] for name in BASE_COLUMNS] for row in verdicts
    ) == sorted_tuples(reference_quality_metrics(*row[:2]) for row in rows)
    assert all(
        row.kept is False and row.distance is None
        for row in verdicts
        if row.base_failed
    )
    assert all(row.kept for row in verdicts if row.n_words > 60)


def test_robust_covariance_matches_exact_c_step_and_tolerates_one_third_outliers(
    strained_spark,
):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.6], [0.6, 1]], 4000)
    cohorts = {
        "clean": inliers,
        "spoilt": np.vstack([inliers, rng.normal([9, -9], 1, (2000, 2))]),
    }
    features = pa.Table.from_pylist(
        [
            {"cohort": name, "vector": v}
            for name, vectors in cohorts.items()
            for v in vectors
        ]
    )

    for estimate in fit_robust_covariance(
        strained_spark.createDataFrame(features), [0.01, 0.01]
    ).rows.collect():
        points = cohorts[estimate.cohort]
        whitening = np.reshape(estimate.whitening, (2, 2))
        distances = np.linalg.norm((points - estimate.centre) @ whitening.T, axis=1)
        nearest_half = points[np.argsort(distances)[: len(points) // 2 + 1]]
        covariance = np.linalg.inv(whitening.T @ whitening)
        assert estimate.centre == pytest.approx(nearest_half.mean(axis=0), abs=0.02)
        assert covariance == pytest.approx(
            np.cov(nearest_half.T) / (1 - np.log(2)), rel=0.08
        )
        assert (
            estimate.centre == pytest.approx([1, 2], abs=0.1)
            and (distances[4000:] > 6).all()
        )


def test_outliers_are_detected_per_source(spark):
    rows = [document(n, generate_text(n, 60 + 7 * n), source="blog") for n in range(60)]
    rows += [document(100 + n, table_text(n), source="tables") for n in range(60)]
    # The outliers are synthetic; their duplicates outnumber the source's regular documents.
    outliers = [
        document(100, table_text(0), source="blog"),
        document(300, generate_text(0, 60), source="tables"),
    ]
    outliers += [
        document(400 + n, generate_text("shout", 90).upper(), source="blog")
        for n in range(100)
    ]
    documents_df = create_test_df(spark, rows + outliers)

    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert sorted_tuples(
        filtered_df, "doc_id", "text", "lang", "source", "n_chars"
    ) == sorted_tuples(rows)


def test_rejects_excess_duplicate_lines_repetition_or_digits_but_allows_one_repeated_line(
    spark,
):
    rows = [document(n, generate_text(n, 200)) for n in range(60)]
    repeated_line = generate_text("refrain", 12)
    rows += [
        document(
            60,
            f"{repeated_line}\n{generate_text('verse', 44, line_words=22)}\n{repeated_line}",
        )
    ]
    # Synthetic low-quality texts: 90% duplicate lines, 45% repeated words, 50% digits, and the first two combined.
    passage = generate_text("passage", 45, line_words=45)
    numeric_text = " ".join(map(str, range(10_000, 10_100)))
    low_quality_texts = [
        "\n".join(["kalo"] * 19 + [generate_text("lines", 1500, line_words=1500)]),
        f"{passage} {generate_text('repeats', 110)} {passage}",
        f"{generate_text('digits', 100)} {numeric_text}",
        "\n".join(["kalo minetu"] * 19 + [generate_text("both", 76, line_words=76)]),
    ]
    verdicts_df = evaluate_quality(
        create_test_df(
            spark,
            rows
            + [document(100 + n, text) for n, text in enumerate(low_quality_texts)],
        )
    )
    assert sorted_tuples(verdicts_df.where("NOT kept"), "doc_id", "base_failed") == [
        (100 + n, False) for n in range(len(low_quality_texts))
    ]


def test_verdicts_match_quality_labels(spark, medium_dir):
    verdicts = (
        quality_verdicts(spark, medium_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    )
    retention_rates = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert retention_rates[0] < 0.02 and retention_rates[1] > 0.99


def test_empty_input_and_all_documents_rejected(spark):
    assert evaluate_quality(create_test_df(spark, [])).count() == 0
    assert (
        drop_low_quality(
            create_test_df(spark, [document(1, None), document(2, "short")])
        ).count()
        == 0
    )
