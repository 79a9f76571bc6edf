"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives
from contrail.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row_id string"


def compared_with_all(rows, anchors, positives=5, negatives=10):
    rows = {i: (label, [np.floor(256 * np.float32(x).astype(float)) for x in vector]) for i, vector, label in rows}
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scores = {i: int(sum(a * b for a, b in zip(vector, other))) for i, (_, other) in rows.items() if i != anchor}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in best if rows[i][0] == label][:positives]:
            top = scores[positive]
            fitting = [i for i in best if rows[i][0] != label and 30 * top <= 100 * scores[i] <= 90 * top]
            found |= {(anchor, positive, k + 1, i, top, scores[i]) for k, i in enumerate(fitting[:negatives])}
    return found


@pytest.mark.parametrize("block_bytes, first_look", [(8_000_000, 1_000), (3_000, 5)])
def test_equals_comparing_with_all(spark, monkeypatch, block_bytes, first_look):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "FIRST_LOOK", first_look)
    random = np.random.default_rng(1)
    # Groups of close vectors, some of them equal, under labels that do not follow the groups.
    centres = random.normal(size=(12, 7)) / 3
    rows = [(k, (centres[k % 12] + random.normal(size=7) * (k % 3) / 40).tolist(), int(random.integers(4))) for k in range(600)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = [tuple(row) for row in mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == compared_with_all(rows, range(0, 600, 20))


def test_odd_rows(spark):
    good = [(0, [1.0, 1.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2), (3, [0.9], 2), (4, [], 2)]
    odd = [
        (5, None, 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 2), (9, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1), good[2],
    ]
    got = mine_hard_negatives(spark.createDataFrame([(*row, "x") for row in good + odd], SCHEMA), F.col("vec_id") % 5 == 0)
    assert {tuple(row) for row in got.collect()} == compared_with_all(good, [0]) != set()


def test_an_empty_table_has_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
