"""Token lengths and packed sequences against plain computations."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.common import TokenEncoder
from contrail.llm.packing import CAPACITY, cross, pack_pieces, token_pieces
from contrail.llm.token_lengths import length_histogram, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "It's 12 o'clock, ÉCLAIR!", "word " * 9_000, "x<|endoftext|>y", "same", "same", "é İ"]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(k, text, "clash") for k, text in enumerate(TEXTS)], "doc_id long, text string, length string")


def test_pieces_hold_all_ids_in_order(documents):
    encode = Tokenizer.from_file(VOCABULARY).encode
    pieces = defaultdict(list)
    for row in sorted(pack_pieces(token_pieces(documents, VOCABULARY, keep_ids=True)).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == sum(p.length for p in pieces[row.doc_id]) and row.piece == len(pieces[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.length == len(row.ids) // 4
        pieces[row.doc_id].append(row)
    for k, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces[k]), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.length == CAPACITY for p in pieces[k][:-1])


def test_new_words_are_encoded_together():
    encoder = TokenEncoder(VOCABULARY)
    # Made up for the test: odd endings, special tokens and the character that divides new words.
    words = ["it's.", "x<|endoftext|>.", "caf\u00e9,", "\u00bb.", "a\u00bb.", "...", "7%", "don't!?", "a\x01", "\x01", "e\u0301.", "_a_", "<|endoftext|>"]
    texts = [*words, " ".join(words), *(f"q{chr(97 + k % 26)}{k}x{mark}" for k in range(500) for mark in ("", ".", "##"))]
    encode = Tokenizer.from_file(VOCABULARY).encode
    calls = []
    plain = encoder._encode
    encoder._encode = lambda some: calls.extend(some) or plain(some)
    found = encoder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [encode(text, add_special_tokens=False).ids for text in texts]
    # 1,500 different words; those that share a text with a divider of their own are encoded singly.
    assert len(calls) < 500


def test_sequences_are_gapless_and_few(spark):
    lengths = [1 + k * k % 1_999 for k in range(3_000)] + [CAPACITY] * 3
    rows = pack_pieces(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(range(len(lengths)))
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= CAPACITY
    assert len(sequences) == -(-sum(lengths) // CAPACITY)


def test_nothing_to_pack(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_crossover_keeps_each_item_once():
    import random

    lengths = [60, 40, 50, 50, 70, 30, 20]
    child = cross([[0, 1], [2, 3], [4, 5], [6]], [[0, 5], [1, 2], [3], [4, 6]], lengths, 100, random.Random(1))
    assert sorted(sum(child, [])) == list(range(7))
    assert all(sum(lengths[x] for x in held) <= 100 for held in child)


def test_crossover_needs_fewer_sequences_than_best_fit(monkeypatch):
    import random

    from contrail.llm import packing

    def sequences(lengths):
        elites = []
        for island in range(3):
            elites = [packing.evolve(lengths, 100, elites, seed=island)]
        return len(elites[0])

    cases = []
    for seed in range(40):
        # Triples that fill a sequence exactly, which best fit alone seldom puts together again.
        rng, lengths = random.Random(seed), []
        for _ in range(rng.randint(3, 12)):
            first = rng.randint(38, 49)
            second = rng.randint((100 - first) * 42 // 100, (100 - first) // 2)
            lengths += [first, second, 100 - first - second]
        cases.append(rng.sample(lengths, len(lengths)))
    best_fit = [len(packing.best_fit(range(len(x)), x, [], 100)) for x in cases]
    evolved = [sequences(x) for x in cases]
    monkeypatch.setattr(packing, "cross", lambda one, other, *_: other)
    without_crossover = [sequences(x) for x in cases]
    assert all(a <= b for a, b in zip(evolved, best_fit))
    assert sum(evolved) < sum(without_crossover) <= sum(best_fit)


def test_histogram_answers_every_limit(spark, documents):
    counts = token_counts(documents, VOCABULARY)
    lengths = [r.n_tokens for r in counts.collect()] + [3, 5_000, 5_000, 2_047, 2_048]
    rows = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).collect()
    assert sum(r.n_documents for r in rows) == len(lengths)
    for limit in (0, 1, 2, 4, 1_000, 2_047, 2_048, 2_049, 5_000, 9_000):
        row = next(r for r in rows if r.limit_from <= limit <= r.n_tokens)
        assert row.tokens_below + limit * row.documents_at_least == sum(min(n, limit) for n in lengths)
        assert row.quantile == pytest.approx(sum(n <= row.n_tokens for n in lengths) / len(lengths))
    assert length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0
