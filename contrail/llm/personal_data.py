"""Personal data: certain formats by pattern, unclear ones by a classifier trained from weak labelers.

Names and national or local numbers have no certain format. Several labelers vote on each such
candidate: its shape, a name list, the words before it and other personal data close by. Expectation
maximisation estimates from all votes how far each labeler can be trusted, and its graded labels
train a logistic classifier on the candidate's features, which decides. Both work on counts of
equal vote and feature patterns, whose number does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import change_texts, map_partitions, map_rows, with_texts
from contrail.llm.spans import Span, digest, joined, leftmost, masked, unbroken

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("number", "person")
KINDS = BASE_KINDS + LEARNED_KINDS

EMAIL = unbroken(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "A-Za-z0-9._%+-")
ADDRESS = unbroken(r"[0-9]++(?:\.[0-9]++){3}", "0-9")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

NUMBER = re.compile(r"(?<![\w.+(-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![\w-])", re.A)
PERSON = re.compile(r"(?<!\w)[A-Z][a-z]{1,15} [A-Z][a-z]{1,20}(?!\w)")
STRICT_NUMBER = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}")
PLAIN_NUMBER = re.compile(r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}|[0-9]{1,3}(?: [0-9]{3})+")

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    "Alexander Alice Andrea Anna Anne Antonio Carlos Carmen Charles Claire Claudia Daniel David Elena Elizabeth Emma "
    "Eva Francisco Hans Isabel James Jan Javier Jean Jennifer John Jorge Jose Joseph Juan Julia Karen Klaus Laura "
    "Linda Lisa Louis Luis Manuel Maria Marie Mark Martin Mary Michael Miguel Monika Nicolas Nina Oliver Patricia Paul "
    "Pedro Peter Petra Philippe Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang".split()
)
# Words that announce personal data, and words that announce other numbers or names.
ANNOUNCING = re.compile(
    r"\b(?:phone|tel|telephone|mobile|fax|call|contact|ssn|social security|passport|account|patient|name|mr|mrs|ms|dr|"
    r"herr|frau|madame|monsieur|señor|señora|telefon|teléfono)\b[.:# ]*(?:\w+ )?$", re.I
)
OTHERWISE = re.compile(r"\b(?:version|page|isbn|issn|figure|table|chapter|price|street|road|avenue|university|in|the)[.: ]*$", re.I)

CONTEXT = 32
NEARBY = 80
ACCEPT = 0.9


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_data(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, payment cards that pass the Luhn test, and phone numbers with a plus."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in leftmost(EMAIL, text)]
    for m in leftmost(ADDRESS, text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


@dataclass(frozen=True)
class Candidate:
    """An unclear span with the labelers' votes (1 for, -1 against, 0 none) and its 0/1 features."""

    span: Span
    votes: tuple[int, ...]
    features: tuple[int, ...]


def candidates(text: str, certain: list[Span]) -> list[Candidate]:
    """Numbers and names outside the certain spans."""
    taken, out, at = sorted(certain, key=lambda span: span[1]), [], 0
    found = [("number", m) for m in NUMBER.finditer(text) if 7 <= len(_digits(m[0])) <= 15]
    found += [("person", m) for m in PERSON.finditer(text)]
    for kind, m in sorted(found, key=lambda x: x[1].start()):
        while at < len(taken) and taken[at][2] + NEARBY < m.start():
            at += 1
        near = at < len(taken) and taken[at][1] < m.end() + NEARBY
        begun = takewhile(lambda span: span[1] < m.end(), (taken[k] for k in range(at, len(taken))))
        if any(m.start() < end for _, _, end in begun):
            continue
        before = text[max(0, m.start() - CONTEXT) : m.start()]
        announced, otherwise = bool(ANNOUNCING.search(before)), bool(OTHERWISE.search(before))
        number = kind == "number"
        strict, plain = (bool(p.fullmatch(m[0])) if number else False for p in (STRICT_NUMBER, PLAIN_NUMBER))
        named = not number and m[0].split()[0] in GIVEN_NAMES
        out.append(Candidate(
            (kind, *m.span()),
            (strict - plain, 0 if number else 2 * named - 1, announced - otherwise, int(near)),
            (int(number), int(strict), int(plain), int(named), int(announced), int(otherwise), int(near)),
        ))
    return out


@dataclass
class SpanClassifier:
    """Estimated reliability of each labeler, and the weights of the classifier trained on their labels."""

    reliability: list[float] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)

    def accepts(self, candidate: Candidate) -> bool:
        if not self.weights:
            return False
        score = self.weights[0] + sum(w for w, x in zip(self.weights[1:], candidate.features) if x)
        return 1 / (1 + np.exp(-score)) >= ACCEPT


def fit_classifier(votes: np.ndarray, features: np.ndarray, counts: np.ndarray, steps: int = 50) -> SpanClassifier:
    """Expectation maximisation over vote patterns, then logistic regression on its graded labels."""
    if not len(counts):
        return SpanClassifier()
    trust, prior = np.full(votes.shape[1], 0.8), 0.2
    for _ in range(steps):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(trust / (1 - trust))
        label = 1 / (1 + np.exp(-odds))
        agreed = np.where(votes > 0, label[:, None], np.where(votes < 0, 1 - label[:, None], 0))
        cast = counts @ (votes != 0)
        # A labeler is never worse than chance nor beyond doubt; that also keeps the two classes apart.
        trust = np.clip(np.where(cast > 0, counts @ agreed / np.maximum(cast, 1), 0.8), 0.55, 0.97)
        prior = float(np.clip(counts @ label / counts.sum(), 0.01, 0.5))
    x, share = np.column_stack([np.ones(len(features)), features]), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton steps with a small ridge
        guess = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (guess - label)) + 1e-4 * weights
        bend = (x * (share * guess * (1 - guess))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return SpanClassifier(trust.tolist(), weights.tolist())


def train_classifier(documents: DataFrame) -> SpanClassifier:
    """Count the vote and feature patterns of all candidates in the corpus and fit the classifier on them."""

    def patterns(batches: Iterator[tuple]) -> Iterable[list]:
        texts = (text for (batch,) in batches for text in batch)
        counts = Counter((c.votes, c.features) for text in texts for c in candidates(text, certain_data(text)))
        yield [(list(votes), list(features), n) for (votes, features), n in counts.items()]

    found = (
        map_partitions(with_texts(documents).select("text"), patterns, "votes array<int>, features array<int>, n long")
        .groupBy("votes", "features").agg(F.sum("n").alias("n"))
        .collect()  # at most as many rows as there are patterns of a few votes and flags
    )
    found.sort()
    return fit_classifier(*(np.array([row[k] for row in found], float) for k in range(3)))


def personal_spans(text: str, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """Certain spans, and those that the classifier adds."""
    certain = certain_data(text)
    return certain, [c.span for c in candidates(text, certain) if classifier.accepts(c)]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: counts of certain personal data, a digest of their spans, and all spans.

    A missing text has none, an empty table gives an empty result. Repeated rows each get their
    row; only ``doc_id`` and ``text`` are read. Trains on all documents first, which reads them twice.
    """
    classifier = train_classifier(documents)

    def scan(doc_id: int, text: str) -> tuple:
        certain, learned = personal_spans(text, classifier)
        counts = [sum(span[0] == kind for span in certain) for kind in BASE_KINDS]
        return doc_id, *counts, digest(joined(certain, KINDS)), joined(certain + learned, KINDS), len(learned)

    return map_rows(
        with_texts(documents), scan,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
        "n_learned long",
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with their personal data replaced by its kind in brackets, and ``n_chars``, if there, counted anew."""
    classifier = train_classifier(documents)

    def mask(text: str) -> str:
        certain, learned = personal_spans(text, classifier)
        return masked(text, certain + learned) if certain or learned else text

    changed = change_texts(documents, mask)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed
