"""Verdicts on addresses; all sites are made up for the test."""

import pytest

from contrail.llm.url_rules import RuleIndex, UrlRule, host_rules, judge_urls, split_url

RULES = [
    UrlRule("allow", "org/"), UrlRule("block", "shop.org/sale"), UrlRule("allow", "shop.org/sale/books"),
    UrlRule("block", "x/"), UrlRule("block", "casino"), UrlRule("allow", "casino*museum"), UrlRule("block", "free*bets"),
]


@pytest.mark.parametrize("url, parts", [
    ("https://A.Example.org/B?c#d", ("a.example.org", "/B")), ("x://É.org#/a", ("É.org", "")), ("a?u=http://b.org/c", ("b.org", "/c")),
    ("example.org/a", ("", "")), ("", ("", "")), (None, ("", "")),
])
def test_host_and_path(url, parts):
    assert split_url(url) == parts


@pytest.mark.parametrize("url, decided", [
    ("http://shop.org/", "org/"), ("http://a.shop.org/sales", "shop.org/sale"), ("http://shop.org/sale/books/1", "shop.org/sale/books"),
    ("http://workshop.org/sale", "org/"), ("http://shop.org", None), ("http://shop.org/SALE", "org/"), ("http://borg/", None),
    ("http://my-casino.com/a", "casino"), ("http://casinos.com/", None), ("http://news.com/casino", None),
    ("http://casino-art-museum.com/", "casino*museum"), ("http://free-best-bets.com", "free*bets"), ("http://bets-free.com", None),
])
def test_the_longest_fitting_rule_decides_whatever_word_it_is_filed_under(url, decided):
    words = {word for rule in RULES for word in rule.words}
    for counts in ({}, dict.fromkeys(words, 5) | {"org": 1}, {word: len(word) for word in words}):
        rule = RuleIndex(RULES, counts).judge(*split_url(url))
        assert (rule and rule.text) == decided


def test_only_rules_filed_under_a_word_of_the_address_are_tried():
    index = RuleIndex(RULES, {"org": 100, "shop": 3, "sale": 1, "casino": 2})
    assert {word: [rule.text for rule in rules] for word, rules in index.rules.items()} == {
        "org": ["org/"], "shop": ["shop.org/sale"], "sale": ["shop.org/sale/books"], "x": ["x/"], "casino": ["casino"],
        "museum": ["casino*museum"], "bets": ["free*bets"],
    }


def test_pages(spark):
    long = "http://free-" + "bets-" * 50_000 + ".com/"
    rows = [(1, "http://x/a", "r"), (1, "http://x/a", "r"), (2, None, "r"), (None, "http://porn.com", None), (3, long, "r")]
    frame = spark.createDataFrame(rows, "page_id long, url string, rule string")
    got = [(r.page_id, r.rule, r.pattern, r.verdict) for r in judge_urls(frame, [*RULES, *host_rules()]).collect()]
    assert got == [(1, "x/", None, "block")] * 2 + [(2, None, None, "allow"), (None, None, "porn", "block"), (3, None, "free*bets", "block")]
    assert judge_urls(frame.limit(0), RULES).collect() == []
