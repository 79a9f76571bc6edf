"""Mine hard negatives for contrastive training with an inverted multi-index.

Two codebooks, one for each half of the vectors, divide the rows of an index block into cells. For an
anchor, a heap visits the cells in the order of their best possible score: the sum of both halves' bounds,
each the score of the half's centre plus what its radius allows. The search stops as soon as no cell
left can change the result, so it is exact; the codebooks only decide how early that is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from contrail.llm.common import map_batches
from contrail.session import stored

# Components are cut to steps of 1/256, so that scores are whole numbers and ties are exact.
STEPS = 256
# Vectors that the codebooks are fitted on, and centres of each half.
SAMPLE = 10_000
CENTRES = 8
# Size of an index block's vectors, and anchors that search it together.
BLOCK_BYTES = 8_000_000
ANCHORS_AT_ONCE = 250
# Rows that an anchor sees before it first looks whether they suffice.
FIRST_LOOK = 1_000

PACKED = "slot int, ids binary, labels binary, vectors binary, windows binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and finite components only; of rows with the same id, the least counts."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return (
        rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
        .select("vec_id", "row.label", "row.embedding")
    )


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    values = lists.combine_chunks()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(values), width))
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def packed(rows: DataFrame, width: int, count: int, size: int) -> DataFrame:
    """``rows`` packed in blocks of about ``size``, numbered from 0; ``windows`` holds each row's lists of two bounds."""

    def pack(table: pa.Table) -> pa.Table:
        vectors = np.floor(STEPS * as_matrix(table["embedding"], width))
        windows = table["windows"].combine_chunks().flatten().to_numpy()
        data = [table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, windows]
        return pa.table([table["slot"][:1], *([x.tobytes()] for x in data)], ["slot", "ids", "labels", "vectors", "windows"])

    slot = F.pmod(F.xxhash64("vec_id"), F.lit(blocks(count, size))).cast("int")
    return rows.select("*", slot.alias("slot")).groupBy("slot").applyInArrow(pack, PACKED)


def blocks(count: int, size: int) -> int:
    return max(1, -(-count // size))


def fit_codebook(sample: np.ndarray) -> np.ndarray:
    """Centres of ``sample`` by k-means; they start at evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(CENTRES, len(sample))).astype(int)]
    for _ in range(10):
        nearest = assign(sample, centres)
        centres = np.array([sample[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def assign(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


class Cells:
    """The rows of an index block by cell, with the radius of each half's clusters."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, codebooks: tuple[np.ndarray, np.ndarray]):
        self.codebooks = codebooks
        self.middle = codebooks[0].shape[1]
        ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        rows = np.frombuffer(vectors).reshape(len(ids), -1)
        halves = rows[:, : self.middle], rows[:, self.middle :]
        codes = [assign(half, book) for half, book in zip(halves, codebooks)]
        self.radii = []
        for half, book, code in zip(halves, codebooks, codes):
            radii = np.zeros(len(book))
            np.maximum.at(radii, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
            self.radii.append(radii)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[slice, float]]:
        """Cells as slices of the rows, with the best score that a later cell can have, largest first."""
        bounds, orders = [], []
        for half, book, radii in zip((anchor[: self.middle], anchor[self.middle :]), self.codebooks, self.radii):
            bound = book @ half + np.sqrt(half @ half) * radii
            orders.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (first, second), width = bounds, len(self.codebooks[1])
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = orders[0][i] * width + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1] or not heap:
                # Half a step covers rounding: scores are whole numbers.
                yield slice(self.starts[cell], self.starts[cell + 1]), -heap[0][0] + 0.5 if heap else -np.inf

    def meet(self, anchors: np.ndarray) -> None:
        """Take new anchors, a row each; none of their scores is known yet."""
        self.anchors = anchors
        self.scores = np.empty((len(anchors), len(self.rows)))
        self.known = set()

    def score(self, number: int, part: slice) -> np.ndarray:
        """Scores of an anchor in a cell; the first visit works them out for all anchors in one product."""
        if part.start not in self.known:
            self.known.add(part.start)
            self.scores[:, part] = self.anchors @ self.rows[part].T
        return self.scores[number, part]

    def best(self, number: int, windows: np.ndarray, wanted: int, allowed: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each window of scores an anchor's first ``wanted`` allowed rows as (id, score), by score, then id."""
        parts, scores, seen, look, found = [], [], 0, FIRST_LOOK, []
        for part, rest in self.visit(self.anchors[number]):
            if part.stop > part.start:
                parts.append(np.arange(part.start, part.stop))
                scores.append(self.score(number, part))
                seen += part.stop - part.start
            if parts and (seen >= look or rest == -np.inf):
                at, values = np.concatenate(parts), np.concatenate(scores)
                keep = allowed[at]
                at, values = at[keep], values[keep]
                found = [self._first(at, values, low, high, wanted) for low, high in windows]
                # A window is certain when it is full of better rows than those to come, or they all lie below it.
                if all(rest < low or len(rows) == wanted and rest < rows[-1][1] for rows, (low, _) in zip(found, windows)):
                    break
                look = 4 * seen
        return found

    def _first(self, at: np.ndarray, values: np.ndarray, low: float, high: float, wanted: int) -> list[tuple[int, int]]:
        inside = np.flatnonzero((values >= low) & (values <= high))
        if len(inside) > wanted:
            least = np.partition(values[inside], len(inside) - wanted)[len(inside) - wanted]
            inside = inside[values[inside] >= least]
        rows = sorted((-values[k], self.ids[at[k]]) for k in inside)[:wanted]
        return [(int(row), int(-score)) for score, row in rows]


def search(anchors: DataFrame, index: DataFrame, slots: int, codebooks: tuple, wanted: int, same_label: bool) -> DataFrame:
    """For each anchor and window the first ``wanted`` rows of the index with the same, or another, label."""

    def run(ids, labels, vectors, windows, row_ids, row_labels, row_vectors):
        for block in zip(ids, labels, vectors, windows, row_ids, row_labels, row_vectors):
            cells = Cells(*block[4:], codebooks)
            anchor_ids, anchor_labels = np.frombuffer(block[0], np.int64), np.frombuffer(block[1], np.int64)
            rows = np.frombuffer(block[2]).reshape(len(anchor_ids), -1)
            bounds = np.frombuffer(block[3]).reshape(len(anchor_ids), -1, 2)
            cells.meet(rows)
            for k, (anchor, label) in enumerate(zip(anchor_ids.tolist(), anchor_labels)):
                allowed = (cells.labels == label) & (cells.ids != anchor) if same_label else cells.labels != label
                for number, found in enumerate(cells.best(k, bounds[k], wanted, allowed)):
                    yield from ((anchor, number, row, score) for row, score in found)

    sent = anchors.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    pairs = sent.join(index.selectExpr("slot", "ids AS row_ids", "labels AS row_labels", "vectors AS row_vectors").hint("merge"), "slot")
    found = map_batches(pairs.drop("slot"), run, "anchor_id long, number int, row_id long, score long", rows=1)
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks anchors by them. A score is the
    inner product of the vectors in whole steps of 1/256. Negatives score between both ``window`` percentages of the
    positive's score, so that unlabelled copies of the anchor are left out. The best scores come first, equal
    ones by the smaller id; ``rank`` counts from 1.

    Rows without an id, label or vector, or with a missing or infinite component, take no part. Repeated
    ids count once. Vectors of different lengths compare as if the shorter one ended in zeros. An anchor
    without positives or fitting negatives has no row, and neither has an empty table. Other columns are not read.
    """
    low, high = window
    rows = stored(usable_vectors(vectors), "vectors")
    count, width, anchor_count = rows.agg(F.count("*"), F.max(F.size("embedding")), F.count_if(is_anchor)).first()
    width = max(2, width or 0)
    size = max(1, BLOCK_BYTES // (8 * width))
    some = rows.where(F.rand(seed=1) < min(1.0, 2 * SAMPLE / max(1, count))).limit(SAMPLE).select("embedding").toArrow()
    sample = np.floor(STEPS * as_matrix(some["embedding"], width)) if some.num_rows else np.zeros((1, width))
    codebooks = fit_codebook(sample[:, : width // 2]), fit_codebook(sample[:, width // 2 :])

    everything = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    index = stored(packed(rows.withColumn("windows", F.array().cast("array<double>")), width, count, size), "index")
    anchors = rows.where(is_anchor)
    slots = blocks(count, size)
    best = search(packed(anchors.withColumn("windows", everything), width, anchor_count, ANCHORS_AT_ONCE), index, slots, codebooks, positives, True)
    best = stored(best.select("anchor_id", "rank", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Every anchor has as many windows; those that it lacks positives for hold no score.
    none = F.array(F.lit(float("inf")), F.lit(float("-inf")))
    own = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct(
        "rank", F.array(F.ceil(F.col("positive_score") * low / 100), F.floor(F.col("positive_score") * high / 100)).cast("array<double>")
    ))).alias("own"))
    bounds = F.flatten(F.array(*[F.coalesce(F.try_element_at("own", F.lit(k + 1)), none) for k in range(positives)]))
    asked = anchors.join(own, "vec_id").withColumn("windows", bounds).drop("own")
    found = search(packed(asked, width, anchor_count, ANCHORS_AT_ONCE), index, slots, codebooks, negatives, False)
    return found.select(
        "anchor_id", (F.col("number") + 1).alias("place"), F.col("rank"), F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score")
    ).join(best.withColumnRenamed("rank", "place"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
