"""Benchmark items planted with edits, against an edit distance over all places. All texts are made up."""

import random

from contrail.llm import decontamination
from contrail.llm.decontamination import ItemIndex, closest, drop_contaminated, find_contamination


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place : place + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 1)
    return words


def test_planted_items_are_found_and_others_left_alone(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 15)
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in "bcdfghklm" for b in "aeiou"]
    items = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 60))] for _ in range(40)]
    rows, expected = [], set()
    for k in range(300):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        if k % 2:
            item = rng.randrange(len(items))
            text[len(text) // 2 : len(text) // 2] = edited(rng, items[item], rng.randint(0, len(items[item]) // 5), vocabulary)
            expected.add((k, item))
        rows.append((k, " ".join(text).upper().replace(" ", ", ", 9), "x"))
    found = find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string, item_id string"),
        spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string"),
    ).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(expected - pairs) <= 0.02 * len(expected)
    split = {k: text.lower().replace(",", "").split() for k, text, _ in rows}
    for row in found:
        assert closest(items[row.item_id], split[row.doc_id]) <= row.edits <= len(items[row.item_id]) // 5


def test_odd_rows(spark):
    documents = spark.createDataFrame(
        [(1, None), (2, ""), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d"), (5, "... !")], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "D e!"), (4, "A b, c d e f"), (5, "d f")], "item_id long, text string")
    # Short items must be there unchanged, and drop no document.
    assert sorted(map(tuple, find_contamination(documents, benchmark).collect())) == [(3, 3, 0), (3, 3, 0), (3, 4, 0), (3, 4, 0)]
    assert [row.doc_id for row in drop_contaminated(documents, benchmark.where("item_id <> 4")).collect()] == [1, 2, 3, 3, 4, 5]
    assert [row.doc_id for row in drop_contaminated(documents, benchmark).collect()] == [1, 2, 4, 5]
    assert find_contamination(documents, benchmark.limit(0)).count() == 0
    assert find_contamination(documents.limit(0), benchmark).count() == 0


def test_items_that_share_a_phrase_are_not_compared_with_each_text_that_has_it(monkeypatch):
    compared = []
    monkeypatch.setattr(decontamination, "closest", lambda item, text: compared.append(item) or closest(item, text))
    phrase = "which of the following is most likely the reason for"
    index = ItemIndex.of([(k, f"{phrase} " + " ".join(f"w{k}x{j}" for j in range(3 + k % 30))) for k in range(1_000)])
    assert index.search([f"ask {phrase} nothing that any item has"] * 5) == set() and not compared
    assert index.search([f"ask {phrase} w3x0 w3x1 w3x2 other w3x4 w3x5"]) == {(0, 3, 1)}


def test_a_very_long_text():
    text = "some other words of a text " * 50_000
    assert ItemIndex.of([(1, "an item in a very long text")]).search([text + "an item in a very long text " + text]) == {(0, 0, 0)}
