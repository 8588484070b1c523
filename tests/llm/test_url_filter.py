"""Test URL verdicts against brute-force rule matching, and the Bloom filter cascade against an exact set."""

from itertools import product

import pytest
from pyspark.sql.functions import array, explode

from spindlewatch.llm.bloom_cascade import BloomCascade
from spindlewatch.llm.jobs import URL_RULES
from spindlewatch.llm.url_filter import apply_url_rules
from spindlewatch.operators.reshape import create_small_df
from tests.llm.support import PAGES, create_test_df, sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"
HOSTS = [
    "net",
    "a.net",
    "EXAMPLE.net",
    "x.y.example.net",
    "badexample.net",
    "example.com",
    "spam.org",
    "w.spam.org",
]
HOSTS += [
    "org",
    "planet",
    "example.net:80",
    "example.net.",
    "user@example.com",
    "Ä.ORG",
    ".net",
    "",
    "a." * 3000,
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/de/x?q=/fr/",
    "/fr/#top",
    "?/en/",
    "#/fr/",
    "/fr/\n://b.net/" * 900,
]
URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    *(f"http://{host}{path}" for host, path in product(HOSTS, PATHS)),
]


def reference_url_verdict(url, rules, blocked_hosts):
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path

    def matches_domain(domain):
        return host == domain or host.endswith(f".{domain}")

    matching_rules = [
        (len(h + p), verdict, h + p)
        for h, p, verdict in rules
        if matches_domain(h) and path.startswith(p)
    ]
    _, verdict, rule = max(
        matching_rules,
        default=(
            0,
            "block" if any(map(matches_domain, blocked_hosts)) else "allow",
            None,
        ),
    )
    return host, path, rule, verdict


def test_verdicts_match_reference_without_joins(spark):
    rules = [*URL_RULES, ("example.com", "/de/", "allow"), ("planet", "", "block")]
    invalid_rules = [(None, "/", "block"), ("org", "fr", "block"), ("org", "/", None)]
    pages = [
        (None, URLS[-1], None),
        *((i // 2, url, "") for i, url in enumerate(URLS)),
    ] * 2
    blocklist_df = create_small_df(spark, [("Spam.org",), (None,)], "host string")
    verdicts_df = apply_url_rules(
        create_test_df(spark, pages, PAGES),
        create_small_df(spark, rules + invalid_rules, RULES_SCHEMA),
        blocklist_df,
    )

    expected = [
        (page_id, *reference_url_verdict(url, rules, ["spam.org"]))
        for page_id, url, _ in pages
    ]
    assert sorted_tuples(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == sorted_tuples(expected)
    assert "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_pages_and_empty_rules(spark):
    rules_df = create_small_df(spark, URL_RULES, RULES_SCHEMA)
    page_df = create_test_df(spark, [(1, "http://a.net/", "")], PAGES)
    assert apply_url_rules(create_test_df(spark, [], PAGES), rules_df).count() == 0
    assert sorted_tuples(
        apply_url_rules(page_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr("string(id % 30000) AS key")
    blocklist_df = spark.range(0, 40_000, 7).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(blocklist_df, universe_df)

    def get_matching_keys(levels):
        matches_df = universe_df.select(
            explode(BloomCascade(levels).listed_among(array("key")))
        )
        return {int(key) for key in matches_df.toArrow()["col"].to_pylist()}

    assert len(cascade.levels) >= 3
    assert (
        get_matching_keys(cascade.levels[:1])
        > get_matching_keys(cascade.levels)
        == set(range(0, 30_000, 7))
    )
    assert (
        sum(len(level.value[2]) for level in cascade.levels) < 2 * blocklist_df.count()
    )
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(blocklist_df, universe_df, max_bytes=100)
