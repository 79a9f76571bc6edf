"""Components of similar documents against a comparison of all pairs."""

import random

import pytest

from contrail.llm import fingerprints
from contrail.llm.common import words
from contrail.llm.components import connected_components
from contrail.llm.similarity_join import crossing, link_similar


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        found = words((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        grams = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
        sets[doc_id] = grams
    root = {doc_id: doc_id for doc_id in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return sorted((doc_id, len(sets[doc_id]), top(doc_id)) for doc_id in ids)


def corpus(seed, n=160):
    rng = random.Random(seed)
    bases = [[rng.choice("abcdef") + str(rng.randint(0, 20)) for _ in range(rng.randint(12, 150))] for _ in range(6)]
    rows = []
    for k in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(len(text))] = f"e{rng.randint(0, 9)}"
        rows.append((k * 37 % 1_009, " ".join(text[: len(text) - rng.randint(0, 6)])))
    odd = [None, "", "  ", "a b", "A b", "b a", "a b c d", "a b c d e", "a b c d e", "É é", "é é", "x " * 99, "x " * 5]
    return rows + [(2_000 - k, text) for k, text in enumerate(odd)]


@pytest.mark.parametrize("seed, range_words, chunk_bytes", [(1, 2_000_000, 8_000_000), (2, 500, 3_000), (3, 100, 1)])
def test_same_as_all_pairs(spark, monkeypatch, seed, range_words, chunk_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_WORDS", range_words)
    monkeypatch.setattr(fingerprints, "CHUNK_BYTES", chunk_bytes)
    rows = corpus(seed)
    frame = spark.createDataFrame([(k, text, "x") for k, text in rows], "doc_id long, text string, shared string")
    assert sorted(map(tuple, link_similar(frame).collect())) == brute_force(rows)


def test_linked_groups_are_not_compared_with_themselves(spark):
    linked = [(doc_id, shingle, 1) for doc_id in range(50) for shingle in (7, 8)]
    rows = crossing(spark.createDataFrame([*linked, (60, 8, 60), (61, 8, 60), (62, 9, 62)], "doc_id long, shingle long, component long"))
    found = rows.collect()
    assert sorted(r.doc_id for r in found) == [*range(50), 60, 61]
    assert {(r.shingle, r.home) for r in found} == {(8, 1)}


def test_repeated_rows_and_empty_table(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f"), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, link_similar(frame).collect())) == [(2, 2, 2), (4, 0, 4), (4, 2, 2), (4, 2, 2)]
    assert link_similar(frame.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(10, 40)]
    star = [(100 + k, 77) for k in range(30)] + [(77, 77), (5, 5)]
    random.Random(0).shuffle(path)
    found = connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(k, 10) for k in range(10, 41)] + [(77, 77)] + [(100 + k, 77) for k in range(30)]
    )
