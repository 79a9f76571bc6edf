"""Main text of web pages by two-pass block rules.

The first pass labels blocks by stop-word density, length and link density; short blocks often
stay open. The second gives each open block the label of its nearest decided neighbour, so
headings and one-line paragraphs follow the text around them.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_rows

# Elements whose whole content is no text, comments, and tags with their attributes.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|button|iframe|svg|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.S | re.I,
)
CONTAINERS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header main menu nav ol section table "
    "td th ul".split()
)
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li p pre summary tbody tfoot "
    "thead tr".split()
)
BOILERPLATE = frozenset("aside dialog footer form menu nav".split())
# Parts of class names and ids that mark boilerplate.
MARKED = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu modal "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split()
)
# Parts that go with them; inside an article, other parts show that a name is about the text ("related-work").
LAYOUT = frozenset(
    "area bar block body bottom box button buttons card container content entry footer form group header inner item items "
    "left links list outer panel post posts right row section slot thread top unit widget wrap wrapper".split()
)
LABELS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with "
    "au aux dans de des du elle en est et la le les ne pas par pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "como con del el es las lo los no para por se su una y".split()
)
WORD = re.compile(r"[^\W\d_]+")

LONG = 70
DENSE = 0.2
SPARSE = 0.05
LINKED = 0.5


@dataclass
class Block:
    """Text between two block tags, the characters of it in links, and whether it stands in the article."""

    article: bool
    text: str
    linked: int = 0
    good: bool | None = field(default=None)


def marks_boilerplate(label: str, article: bool) -> bool:
    """Whether a class, id or role names boilerplate: by any part of a name, or by all parts inside an article."""
    for name in label.lower().split():
        parts = set(re.findall("[a-z]+", name))
        if parts & MARKED and (not article or parts <= MARKED | LAYOUT):
            return True
    return False


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, without those inside boilerplate elements."""
    out: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # name, boilerplate, article
    links, linked, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            out.append(Block(stack[-1][2], text, linked))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1][1]:
            parts.append(text := html.unescape(raw))
            linked += len(text.strip()) if links else 0

    for tag in TOKEN.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            links = 0
            if name not in CONTAINERS:
                continue
            if not closing:
                _, hidden, article = stack[-1]
                marked = name not in ("body", "article", "main") and any(
                    marks_boilerplate(label.strip("\"'"), article) for label in LABELS.findall(tag[4])
                )
                hidden |= name in BOILERPLATE or marked or name == "header" and not article
                stack.append((name, hidden, article or name in ("article", "main")))
            elif any(name == opened for opened, _, _ in stack):
                while stack.pop()[0] != name:
                    pass
    add(page[at:])
    close()
    return out


def classify(found: list[Block]) -> None:
    """Set ``good`` of each block: first by its own words and links, then by its nearest decided neighbour.

    Long text with few stop words is boilerplate only on pages whose language is known, which shows in
    other long text with many. A page without an article element is judged as one.
    """
    density = []
    for block in found:
        known = [word in STOP_WORDS for word in WORD.findall(block.text.lower())]
        density.append(sum(known) / max(1, len(known)))
        if block.linked > LINKED * len(block.text):
            block.good = False
        elif len(block.text) >= LONG and density[-1] >= DENSE:
            block.good = True
    language_known = any(block.good for block in found)
    for block, share in zip(found, density):
        if block.good is None and not block.article and len(block.text) >= 2 * LONG and share < SPARSE:
            block.good = not language_known
    has_article = any(block.article for block in found)
    for article in (True, False):
        part = [block for block in found if block.article == article]
        if not any(block.good for block in part):
            # Links alone say nothing about the text around them.
            for block in part:
                if block.good is None:
                    block.good = article or not has_article
        before, after = _nearest(part), _nearest(part[::-1])[::-1]
        for block, (near, good), (next_near, next_good) in zip(part, before, after):
            if block.good is None:
                # Equally near neighbours of two kinds: in favour of the text.
                block.good = good if near < next_near else next_good if next_near < near else bool(good or next_good)


def _nearest(part: list[Block]) -> list[tuple[int, bool | None]]:
    """For each block, the distance to the last decided block so far and its label."""
    out, distance, good = [], len(part), None
    for block in part:
        if block.good is not None:
            distance, good = 0, block.good
        out.append((distance, good))
        distance = min(distance + 1, len(part))
    return out


def main_text(page: str) -> str:
    """The page's main text, one block a line."""
    found = blocks(page)
    classify(found)
    return "\n".join(block.text for block in found if block.good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page its ``page_id``, ``url``, main text and the text's length in code points.

    A missing or empty page, or one of boilerplate only, has the empty text. Unclosed tags and
    stray brackets are tolerated. Repeated rows each get their row, and an empty table none; other columns are
    not read.
    """

    def extract(page_id: int, url: str | None, page: str) -> tuple:
        text = main_text(page)
        return page_id, url, text, len(text)

    return map_rows(
        pages.select("page_id", "url", F.coalesce("html", F.lit(""))), extract,
        "page_id long, url string, text string, n_chars long",
    )
