"""Quality rules: compression ratios inside bands that depend on length, besides plain repetition counts.

Repetitive text compresses far better than prose, random characters far worse. Ratios are taken
over the whole text and over fixed chunks, so a long document with a junk half is found too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable

import zstandard
from pyspark.sql import DataFrame

from contrail.llm.common import filter_texts, map_batches, with_texts, words

# UTF-8 bytes up to which a band reaches, with the lowest and highest ratio of text that is kept.
BANDS = (
    (200, 0.0, 2.3),
    (400, 1.0, 2.4),
    (1_000, 1.15, 2.5),
    (2_000, 1.35, 2.6),
    (4_000, 1.4, 2.7),
    (10_000, 1.45, 2.85),
    (40_000, 1.5, 3.0),
    (float("inf"), 1.5, 3.2),
)
CHUNK_BYTES = 4_096
# Highest share of chunks outside their band.
MAX_ODD_CHUNKS = 0.25
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, odd_chunks double"
)
KEPT = 6  # the verdict's place in what is measured


def in_band(size: int, ratio: float, bands: tuple = BANDS) -> bool:
    _, lowest, highest = bands[bisect_left(bands, size, key=lambda band: band[0])]
    return lowest <= ratio <= highest


def repeated_words(found: list[bytes], window: int = WINDOW) -> int:
    """Words covered by a window of words that the text holds more than once, its first place included."""
    grams = list(zip(*(found[k:] for k in range(window))))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    covered = end = 0
    for start, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of :data:`SCHEMA` after ``doc_id``, for one text."""

    def ratio(data: bytes) -> float:
        return len(data) / len(compressor.compress(data))

    found, data = words(text), text.encode("utf-8", "surrogatepass")
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeats = repeated_words(found)
    failed = len(found) < 10 or 100 * repeats > 20 * len(found)
    chunks = [data[k : k + CHUNK_BYTES] for k in range(0, len(data), CHUNK_BYTES)]
    odd = sum(not in_band(len(x), ratio(x)) for x in chunks) / max(1, len(chunks))
    whole = ratio(data)
    return (
        len(found), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeats,
        failed, not failed and in_band(len(data), whole) and odd <= MAX_ODD_CHUNKS, whole, odd,
    )


def compression_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, compression ratio and verdict ``kept``.

    A document fails with fewer than ten words, with over a fifth of its words in repeated
    five-word windows, or with a ratio outside its band over the whole text or over too many
    chunks. A missing text counts as empty and fails. Repeated rows are judged one by one; no
    column but ``doc_id`` and ``text`` is read.
    """

    def judge(ids: list[int], texts: list[str]) -> Iterable[tuple]:
        compressor = zstandard.ZstdCompressor(level=3)
        return ((doc_id, *measure(text, compressor)) for doc_id, text in zip(ids, texts))

    return map_batches(with_texts(documents), judge, SCHEMA)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, that :func:`compression_verdicts` keeps."""

    def keep(texts: list[str]) -> list[bool]:
        compressor = zstandard.ZstdCompressor(level=3)
        return [measure(text, compressor)[KEPT] for text in texts]

    return filter_texts(documents, keep)
