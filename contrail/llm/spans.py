"""Spans of text: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

Span = tuple[str, int, int]


def unbroken(body: str, letters: str) -> tuple[re.Pattern, re.Pattern]:
    """Patterns that find the leftmost matches of ``body`` in linear time.

    ``body`` begins with a run of ``letters``. A match begins where such a run does, or where the
    match before it ended, so runs that lead nowhere are tried once and not from each letter.
    """
    return re.compile(f"(?<![{letters}])(?:{body})"), re.compile(body)


def leftmost(patterns: tuple[re.Pattern, re.Pattern], text: str) -> Iterator[re.Match]:
    first, again = patterns
    found = first.search(text)
    while found:
        yield found
        found = again.match(text, found.end()) or first.search(text, found.end())


def joined(spans: list[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, comma-joined."""
    rank = {kind: k for k, kind in enumerate(kinds)}
    ordered = sorted(spans, key=lambda span: (span[1], rank[span[0]], span[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or each group of overlapping spans, replaced by its first kind in brackets."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])
