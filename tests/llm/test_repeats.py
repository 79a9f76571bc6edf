"""Removed passages against a brute-force comparison of all passages."""

import random

import pytest

from contrail.llm import fingerprints
from contrail.llm.common import words
from contrail.llm.repeated_passages import remove_repeats


def brute_force(rows, passage):
    first = {}
    split = [(doc_id, words(text or "")) for doc_id, text in rows]
    for doc_id, found in split:
        for k in range(len(found) - passage + 1):
            gram = tuple(found[k : k + passage])
            first[gram] = min(doc_id, first.get(gram, doc_id))
    out = []
    for doc_id, found in split:
        gone = {
            k + j for k in range(len(found) - passage + 1) if first[tuple(found[k : k + passage])] < doc_id
            for j in range(passage)
        }
        out.append((doc_id, len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode()))
    return sorted(out)


def corpus(seed):
    """Documents cut from a few shared texts, with edits, copies and odd rows."""
    rng = random.Random(seed)
    sources = [[rng.choice("abcdefgh") + str(rng.randint(0, 9)) for _ in range(400)] for _ in range(4)]
    rows = []
    for k in range(60):
        text = [f"own{k}"] * rng.randint(0, 30)
        for _ in range(rng.randint(0, 4)):
            source, start = rng.choice(sources), rng.randint(0, 380)
            text += source[start : start + rng.randint(5, 130)]
        rows.append((k * 7 % 61, " ".join(text)))
    return [*rows, (100, None), (101, ""), (-5, rows[3][1]), (3, rows[8][1]), (3, rows[8][1]), (102, "x " * 500), (103, "x " * 49)]


@pytest.mark.parametrize("seed, range_words, chunk_bytes", [(1, 2_000_000, 8_000_000), (2, 300, 2_000), (3, 5_000, 1)])
def test_same_as_brute_force(spark, monkeypatch, seed, range_words, chunk_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_WORDS", range_words)
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", chunk_bytes)
    rows = corpus(seed)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, remove_repeats(frame).collect())) == brute_force(rows, 50)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
