"""Tests for URL filtering on the sample pages and synthetic URLs."""

from __future__ import annotations

from tests.helpers import assert_rows_equal, make_df
from tests.llm.made_up import with_conflicting_columns
from tillhouse.llm.corpus import SITE_RULES, read_table
from tillhouse.llm.url_filter import SiteRule, UrlTermBlocklist, classify_urls

CASES = [
    ("https://shop.test/PORN/1", None, "block"),
    ("https://shop.test/?q=%70orn", None, "block"),
    ("warez", None, "block"),
    ("https://shop.test/" + "a/" * 100_000 + "keygen2", None, "block"),
    ("https://essex.test/adulthood/nutcracker-pornic", None, "allow"),
    ("https://health.test/sex-education", None, "allow"),
    ("https://casino.test/casino/casino", None, "allow"),
    ("https://shop.test/free-hot-tea", None, "allow"),
    ("https://casino.test/bonus", None, "block"),
    ("https://shop.test/free-cheap-hot-pills", None, "block"),
    ("https://a.org/fr/casino-poker", "org/fr/", "allow"),
    ("https://WWW.Example.NET/en/", "example.net/en/", "allow"),
    ("https://myexample.net/en/", "net/", "block"),
    ("https://example.net", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id long, url string", rows))


def test_site_rules_take_precedence_over_strict_and_soft_terms(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[0])]
    result_df = classify_urls(
        make_pages_df(spark, [(page_id, url) for page_id, (url, *_) in cases]),
        SITE_RULES,
    )
    assert_rows_equal(
        result_df.select("page_id", "rule", "verdict"),
        [(page_id, *outcome) for page_id, (_, *outcome) in cases],
    )


def test_blocks_topical_term_pairs_but_allows_generic_marketing_terms(spark):
    blocked = [
        "dating-cams",
        "bet-poker",
        "cheap-pills",
        "free-bets",
        "casino-win",
        "viagra",
        "sportsbook",
    ]
    allowed = [
        "sleeping-pills",
        "win-free-cheap-tea",
        "carbon-dating",
        "free-webcam",
        "free-alphabets",
        "specialist",
    ]
    pages = make_pages_df(
        spark, [(0, f"https://a.test/{name}") for name in blocked + allowed]
    )
    expected = [
        (f"/{name}", "block" if name in blocked else "allow")
        for name in blocked + allowed
    ]
    assert_rows_equal(classify_urls(pages).select("path", "verdict"), expected)


def test_term_blocklist_blocks_only_gambling_and_pharma_hosts_in_sample(spark, samples):
    result_df = classify_urls(read_table(spark, str(samples / "sf0.1"), "pages"))
    is_spam_host = result_df.host.isin(
        "m.casino-win.example.com",
        "free-bets.example.com",
        "www.cheap-pills.example.com",
    )
    assert_rows_equal(
        result_df.groupBy(is_spam_host, "verdict").count(),
        [(True, "block", 75), (False, "allow", 2425)],
    )


def test_overlapping_terms_are_all_reported(spark):
    blocklist = UrlTermBlocklist(
        frozenset({"bad-word"}), {"bad": 1, "word": 2, "or": 5}
    )
    result_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.test/bad-word")]), vocabulary=blocklist
    )
    assert_rows_equal(
        result_df.select("strict_terms", "soft_terms", "soft_weight"),
        [(["bad-word"], ["bad", "word"], 3)],
    )


def test_block_rule_wins_ties_and_blocklist_can_be_empty(spark):
    rules = [SiteRule("allow", "a.test"), SiteRule("block", "test", "/b/")]
    pages = make_pages_df(spark, [(1, "http://a.test/b/"), (2, "porn")])
    result_df = classify_urls(pages, rules, UrlTermBlocklist(frozenset(), {}))
    assert_rows_equal(
        result_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )
