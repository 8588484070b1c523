"""Test language identification accuracy on held-out texts and the precedence of conflicting signals."""

import pandas as pd
import pytest

from spindlewatch.llm.language_id import identify_languages
from spindlewatch.llm.language_model import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES,
    document,
    create_test_df,
    generate_text,
    sorted_tuples,
)

ENGLISH = "the weather was rather warm and they thought that nothing would happen there"
GERMAN = "die Straße ist nicht schön und sie können sich auch keine Zeitung kaufen"


@pytest.fixture(scope="module")
def model(spark):
    rows = [document(1, f"{ENGLISH} " * 50, "en"), document(2, f"{GERMAN} " * 50, "de")]
    return LanguageModel.fit(
        create_test_df(
            spark, [*rows, document(3, None, "fr"), document(4, "unlabelled", None)]
        )
    )


def test_held_out_accuracy_using_text_only(spark, medium_dir):
    documents_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    pages_df = documents_df.where("doc_id % 2 = 1").selectExpr(
        "doc_id AS page_id", "string(null) AS url", "text AS html"
    )
    predictions = identify_languages(
        pages_df, LanguageModel.fit(documents_df.where("doc_id % 2 = 0"))
    ).toPandas()

    labels = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").lang
    assert (predictions.lang == labels[predictions.page_id].to_numpy()).mean() > 0.98


def test_text_takes_precedence_over_markup_with_url_as_fallback(strained_spark, model):
    background_pages = [
        (None, "http://wiki.kiel.org/", f'<html lang="de">{GERMAN}')
    ] * 20
    background_pages += [
        (None, "http://news.hull.org/", f'<html lang="en">{ENGLISH}')
    ] * 60
    cases = [
        ("http://news.hull.org/", f'<html lang="en"><p>{GERMAN}</p>', "de"),
        (
            None,
            f"<script>{ENGLISH * 9}</script><!-- {ENGLISH * 9} --><a title='{ENGLISH * 9}'>{GERMAN}",
            "de",
        ),
        (None, f"<nav>{ENGLISH * 9}</nav>{GERMAN}<footer class=a>{ENGLISH * 9}", "de"),
        ("http://user@WIKI.kiel.org:80/", "<p>404</p>", "de"),
        ("http://shop.kiel.org/", None, "de"),
        ("http://unseen.org/", "", "en"),
        ("http://unseen.at/", "", "de"),
        (None, "<HTML xml:lang='DE-ch'>", "de"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        (None, None, "en"),
    ]
    pages_df = create_test_df(
        strained_spark,
        background_pages + [(n, url, html) for n, (url, html, _) in enumerate(cases)],
        PAGES,
    )
    predictions_df = identify_languages(pages_df, model).dropna(subset="page_id")
    assert sorted_tuples(predictions_df, "page_id", "lang") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_unclosed_boilerplate_tags_do_not_drop_article_text(spark, model):
    # The malformed markup is synthetic test data.
    templates = [
        "<div><{tag}>menu</div><article>{text}",
        "<{tag} class=a>menu<p>{text}</p>",
        "<div><{tag}>menu</div><article>{text}</article><{tag}>{menu}</{tag}>",
        "<{tag}>{menu}<{tag}>{menu}</{tag}>{menu}</{tag}>{text}",
    ]
    menu = f"<a>{ENGLISH}</a>" * 3000
    bodies = [
        template.format(tag=tag, text=GERMAN, menu=menu)
        for template in templates
        for tag in ("nav", "ASIDE", "footer")
    ]
    bodies += ["<nav>" * 10_000 + GERMAN]
    pages = [
        (n, None, f'<html lang="en"><title>the weather</title>{body}')
        for n, body in enumerate(bodies)
    ]
    predictions_df = identify_languages(create_test_df(spark, pages, PAGES), model)
    assert sorted_tuples(
        predictions_df, "page_id", "lang", "text_lang"
    ) == sorted_tuples((n, "de", "de") for n in range(len(bodies)))


def test_prior_uses_leave_one_out_hierarchical_smoothing(spark, model):
    pages = [
        (1, "http://a.x.org/", ""),
        *[(2, "http://a.x.org/", GERMAN)] * 2,
        (3, "http://b.x.org/", ENGLISH),
    ]
    blank_page = (
        identify_languages(create_test_df(spark, pages, PAGES), model, strength=2)
        .where("page_id = 1")
        .first()
    )

    corpus_prior = (2.5 + 1) / (4 + 2)
    suffix_prior = (2 + 2 * corpus_prior) / (3 + 2)
    domain_prior = (2 + 2 * suffix_prior) / (3 + 2)
    assert (blank_page.lang, blank_page.text_lang, blank_page.confidence) == (
        "de",
        None,
        pytest.approx((2 + 2 * domain_prior) / (2 + 2)),
    )


def test_unknown_script_is_undetermined_and_domain_prior_excludes_other_domains(
    spark, model
):
    russian = "погода была довольно тёплой и никто не ждал дождя " * 50
    pages = [
        (1, "http://a.co.nz/", ""),
        (2, "http://b.co.nz/", GERMAN),
        *[(3, "http://a.co.nz/", russian)] * 20,
    ]
    predictions = {
        row.page_id: row
        for row in identify_languages(
            create_test_df(spark, pages, PAGES), model, strength=2
        ).collect()
    }

    assert (
        predictions[3].lang,
        predictions[3].text_lang,
        predictions[3].confidence,
    ) == ("und", "und", pytest.approx(1))
    corpus_prior = (1.5 + 1) / (2 + 2)
    assert (predictions[1].lang, predictions[1].confidence) == (
        "de",
        pytest.approx((1 + 2 * corpus_prior) / (1 + 2)),
    )


def test_edge_case_pages_ties_and_empty_input(spark, model):
    bodies = [
        *EDGE_CASE_TEXTS,
        "<" * 50_000,
        "<script>" * 10_000,
        "<html " * 10_000,
        generate_text(1, 100_000),
    ]
    predictions = identify_languages(
        create_test_df(spark, [(1, html, html) for html in bodies], PAGES), model
    ).collect()
    assert len(predictions) == len(bodies) and all(
        0.5 <= row.confidence <= 1 for row in predictions
    )

    blank_page_df = create_test_df(spark, [(1, None, None)], PAGES)
    assert model.languages == ("de", "en")
    assert sorted_tuples(
        identify_languages(blank_page_df, model), "lang", "confidence"
    ) == [("de", 0.5)]
    assert (
        identify_languages(blank_page_df, LanguageModel.fit(create_test_df(spark, [])))
        .first()
        .lang
        == "und"
    )
    assert identify_languages(create_test_df(spark, [], PAGES), model).count() == 0
