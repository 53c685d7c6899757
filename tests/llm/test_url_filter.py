"""Tests for URL filtering by site rules and weighted terms. All URLs are synthetic."""

import random
import re

from hearthscore.llm.queries import SITE_RULES
from hearthscore.llm.url_filter import TERM_WEIGHTS, UrlRule, classify_urls
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import add_conflicting_columns

CASES = [
    (
        "http://WWW.Example.COM/en/xxx",
        "www.example.com",
        "/en/xxx",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.example.com/en/1?q=/#f",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://casino.example.com", "casino.example.com", "", None, "block"),
    ("x://net/es/y://com/", "net", "/es/y://com/", "net/es/", "block"),
    ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
    ("http://example.org?free/free", "example.org", "", None, "allow"),
    ("http://free-bets.example.org/", "free-bets.example.org", "/", None, "block"),
    (
        "http://sussex.example/specialist",
        "sussex.example",
        "/specialist",
        None,
        "allow",
    ),
    ("http://a.example/%43asino24", "a.example", "/%43asino24", None, "block"),
    ("cheap pills", "", "", None, "block"),
    ("free" * 50_000, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_site_rules_take_precedence_over_terms(spark):
    pages_df = add_conflicting_columns(
        spark.createDataFrame([case[:1] for case in CASES * 2], "url string")
    )
    classified_df = classify_urls(pages_df, SITE_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_rows(classified_df) == collect_sorted_rows(CASES * 2)
    assert classify_urls(pages_df.limit(0)).isEmpty()


def test_block_rule_wins_ties_and_term_weights_can_be_empty(spark):
    pages_df = spark.createDataFrame(
        [("http://a.example/",), ("http://casino/",)], "url string"
    )
    classified_df = classify_urls(
        pages_df, [UrlRule("block", "example"), UrlRule("allow", "example")], {}
    )
    assert [row.verdict for row in classified_df.collect()] == ["block", "allow"]


def test_terms_match_whole_alphabetic_tokens(spark):
    rng = random.Random(0)
    url_parts = [*TERM_WEIGHTS, *"-./7_" * 12, "x"]
    urls = ["".join(rng.choices(url_parts, k=8)) for _ in range(500)]
    for row in classify_urls(
        spark.createDataFrame(list(zip(urls)), "url string")
    ).collect():
        terms = sorted(set(re.findall("[a-z]+", row.url)) & TERM_WEIGHTS.keys())
        assert (row.terms, row.term_weight) == (
            terms,
            sum(map(TERM_WEIGHTS.get, terms)),
        )
