"""Judge web addresses by many rules, running only those that an address can match.

Each rule is a regular expression built from readable text. It is filed under one of its whole literal
words, the one that the fewest addresses hold. The words of an address then fetch the few rules filed
under them, and no other rule is tried.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_rows

WORD = re.compile("[a-z0-9]+")
TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# Words in host names of unwanted sites, and longer patterns that excuse them; '*' stands for up to 100 characters.
HOST_PATTERNS = {
    "block": "ads adserver adult bet bets betting casino casinos escort escorts gambling pills poker porn sex slots spam "
    "tracker viagra warez xxx payday*loan payday*loans".split(),
    "allow": "adult*education adult*learning anti*spam sex*education".split(),
}


@dataclass(frozen=True)
class UrlRule:
    """A verdict on addresses: by host and path, as in ``example.org/news/``, or by words of the host, as in ``free*bets``.

    A rule with a slash fits the host and all its subdomains, if the path starts with the rule's.
    """

    verdict: str
    text: str
    is_place: bool = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "is_place", "/" in self.text)

    @cached_property
    def regex(self) -> re.Pattern:
        """Matches ``host + path`` from its start."""
        if self.is_place:
            return re.compile(r"(?:[^/]*\.)?" + re.escape(self.text))
        words = "[^/]{0,100}".join(map(re.escape, self.text.split("*")))
        return re.compile(f"[^/]*(?<![a-z0-9]){words}(?![a-z0-9])")

    @property
    def words(self) -> list[str]:
        """Words that every matching address holds as a whole; the end of a path may be cut within one."""
        text = self.text.translate(TO_LOWER)
        if self.is_place:
            text = re.sub("[a-z0-9]+$", "", text)
        return WORD.findall(text) if "*" not in text else [text.split("*")[0], text.split("*")[-1]]


def host_rules(patterns: Mapping[str, Iterable[str]] = HOST_PATTERNS) -> list[UrlRule]:
    return [UrlRule(verdict, text) for verdict, texts in patterns.items() for text in texts]


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A to Z lower-cased, and path; both are empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups() if found else ("", "")
    return host.translate(TO_LOWER), path


def count_words(pages: DataFrame, words: set[str]) -> dict[str, int]:
    """How many addresses hold each of ``words``."""
    wanted = pages.sparkSession.createDataFrame([(word,) for word in sorted(words)], "word string")
    held = pages.select(F.explode(F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))).alias("word"))
    return dict(held.join(wanted, "word").groupBy("word").count().toLocalIterator())


class RuleIndex:
    """Rules by their rarest word; rules without a whole word are tried on every address."""

    def __init__(self, rules: Iterable[UrlRule], counts: Mapping[str, int]):
        self.rules: dict[str, list[UrlRule]] = defaultdict(list)
        for rule in rules:
            self.rules[min(rule.words, key=lambda word: (counts.get(word, 0), word), default="")].append(rule)

    def judge(self, host: str, path: str) -> UrlRule | None:
        """The rule that decides: one with a place before one with words only, then the longest.

        Of equally long ones the first in the alphabet counts, and a block before an allowance.
        """
        address = host + path
        words = {"", *WORD.findall(address.translate(TO_LOWER))}
        candidates = [rule for word in words if word in self.rules for rule in self.rules[word]]
        fitting = [rule for rule in candidates if rule.regex.match(address)]
        return min(fitting, key=lambda r: (not r.is_place, -len(r.text), r.text, r.verdict != "block"), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Per page its ``page_id``, ``host``, ``path``, the deciding place ``rule`` or ``pattern``, and the ``verdict``.

    Addresses that no rule fits are allowed, and so are missing, empty and incomplete ones, whose host and
    path are empty. ``rule`` and ``pattern`` are missing where they did not decide. Repeated pages each get
    their row, an empty table gives none, and other columns are not read.
    """
    rules = list(rules)
    index = RuleIndex(rules, count_words(pages, {word for rule in rules for word in rule.words}))

    def judge(page_id: int, url: str | None) -> tuple:
        host, path = split_url(url)
        rule = index.judge(host, path)
        place, pattern = (rule.text, None) if rule and rule.is_place else (None, rule and rule.text)
        return page_id, host, path, place, pattern, rule.verdict if rule else "allow"

    return map_rows(
        pages.select("page_id", "url"), judge, "page_id long, host string, path string, rule string, pattern string, verdict string"
    )
