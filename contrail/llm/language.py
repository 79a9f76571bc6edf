"""Language identification by hyperdimensional profiles.

Each letter has a random vector of signs. A trigram is the product of its letters' vectors,
rotated by their places; a text is the sum of its trigrams' vectors. Texts of one language point
in one direction, so a text takes the language whose summed vector is closest by cosine.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_batches, map_partitions

DIMENSIONS = 512
# Symbols: a word boundary, a to z, and the other letters spread over the rest.
SYMBOLS = 40
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")


@lru_cache(maxsize=1)
def trigram_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    """The vector of each trigram of symbols: the letters' sign vectors, rotated by place and multiplied."""
    letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    bound = first[:, None, None] * second[None, :, None] * letters[None, None]
    return bound.reshape(-1, dimensions)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the trigrams in a text, case and everything but letters left out, with their counts."""
    points = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(points == 32, 0, np.where((points >= 97) & (points < 123), points - 96, 27 + points % (SYMBOLS - 27)))
    codes = codes.astype(np.int64)
    grams = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
    counts = np.bincount(grams, minlength=1)
    present = np.flatnonzero(counts)
    return present, counts[present].astype(np.float32)


def _sum(present: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts @ trigram_vectors()[present].astype(np.float32)


def bundle(text: str) -> np.ndarray:
    """The text's vector: the sum of its trigrams' vectors, of length 1."""
    vector = _sum(*trigrams(text))
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A vector per language from rows with ``text`` and ``lang``; rows missing either, or without letters, do not count.

    Sums are taken inside partitions first; only one vector per language reaches the driver.
    """

    def sums(batches: Iterator[tuple]) -> Iterable[list]:
        totals: dict[str, np.ndarray] = {}
        for texts, langs in batches:
            for text, lang in zip(texts, langs):
                if LETTER.search(text):
                    present, counts = trigrams(text)
                    totals.setdefault(lang, np.zeros(SYMBOLS**3, np.float32))[present] += counts / counts.sum()
        for lang, total in totals.items():
            present = np.flatnonzero(total)
            yield [(lang, _sum(present, total[present]).tolist())]

    rows = (
        map_partitions(labelled.select("text", "lang").dropna(), sums, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos").agg(F.sum("col").alias("total"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("vector"))
        .collect()
    )
    learned = {row.lang: np.array([x.total for x in row.vector]) for row in rows}
    return {lang: vector / np.linalg.norm(vector) for lang, vector in sorted(learned.items())}


def identify_language(documents: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """Per document its closest language and the cosine, 0 at least.

    Texts that are missing or have no letter are ``und`` with score 0, as all are when no language
    was learned. On a tie the first language by name wins. Only ``doc_id`` and ``text`` are read.
    """
    names = list(languages)
    profiles = np.array([languages[name] for name in names], np.float32)

    def predict(ids: list[int], texts: list[str | None]) -> Iterable[tuple]:
        for doc_id, text in zip(ids, texts):
            if not names or not text or not LETTER.search(text):
                yield doc_id, UNDETERMINED, 0.0
                continue
            scores = profiles @ bundle(text)
            best = int(scores.argmax())
            yield doc_id, names[best], min(1.0, max(0.0, float(scores[best])))

    return map_batches(documents.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")
