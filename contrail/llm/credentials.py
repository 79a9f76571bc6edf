"""Secret scan: certain credentials by pattern, and the weak parts of multipart credentials by their neighbours.

A 40-character key or a service address is no finding by itself: hashes, ids and links look
alike. It is reported when the parts that complete it stand in the same scope, a stretch of text
around an access identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import DataFrame

from contrail.llm.common import map_rows, with_texts
from contrail.llm.spans import Span, digest, joined

BASE_KINDS = ("assign", "access", "hex")
# Weak parts, reported only beside complementary ones.
LINKED_KINDS = ("key", "endpoint", "identifier")
KINDS = BASE_KINDS + LINKED_KINDS

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"(?<![A-Za-z])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+")

# Names of accounts and applications, which mean little without a secret.
IDENTIFIER = re.compile(
    r"""(?<![a-z])(?:(?:client|account|application|app|tenant|access_?key)_?id|user_?name|login)["']?\x20?[:=]\x20?["']?([a-z0-9@._-]{4,100})""",
    re.I | re.A,
)

# Code points on either side of an access identifier that belong to its scope.
SCOPE = 400


def certain_secrets(text: str) -> list[Span]:
    """Assignments with a value of 12 or more characters, access identifiers of 18 or more, hex runs of 16 or more."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def _meets(scopes: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the scopes, ordered and of one width, overlaps the interval."""
    k = bisect_left(scopes, start, key=lambda scope: scope[1])
    return k < len(scopes) and scopes[k][0] < end


def linked_parts(text: str, certain: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak candidates completed within a scope, the surroundings of an access identifier of any form.

    Keys are reported near an identifier, endpoints near both an identifier and a secret, and weak
    identifiers near a secret: a key, an assignment or a hex run.
    """
    weak = [m.span() for m in IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    strong = [(start, end) for kind, start, end in certain if kind == "access"]
    scopes = _merged(sorted((start - scope, end + scope) for start, end in weak + strong))
    if not scopes:
        return []
    keys = [m.span() for m in KEY.finditer(text)]
    keys = [span for span in keys if not re.fullmatch("[0-9a-f]+|[A-Za-z]+", text[slice(*span)]) and _meets(scopes, *span)]
    secrets = sorted([*keys, *((start, end) for kind, start, end in certain if kind != "access")])
    near = _merged([(start - scope, end + scope) for start, end in secrets])
    endpoints = [m.span() for m in ENDPOINT.finditer(text)] if near else []
    return [
        *(("key", *span) for span in keys),
        *(("endpoint", *span) for span in endpoints if _meets(scopes, *span) and _meets(near, *span)),
        *(("identifier", *span) for span in weak if _meets(near, *span)),
    ]


def _merged(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of intervals ordered by start, so that starts and ends both ascend."""
    out: list[tuple[int, int]] = []
    for start, end in intervals:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_credentials(documents: DataFrame) -> DataFrame:
    """Per document: counts of certain secrets, a digest of their spans, and all spans.

    A missing text has none. Repeated rows each get their row, an empty table none; only ``doc_id`` and ``text``
    are read. Texts are scanned where they lie, without a shuffle.
    """

    def scan(doc_id: int, text: str) -> tuple:
        certain = certain_secrets(text)
        counts = [sum(span[0] == kind for span in certain) for kind in BASE_KINDS]
        spans = certain + linked_parts(text, certain)
        return doc_id, *counts, digest(joined(certain, KINDS)), joined(spans, KINDS), len(spans) - len(certain)

    return map_rows(
        with_texts(documents), scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long",
    )
