"""Find benchmark items in documents, edited copies included.

A random walk (the CGK embedding) turns a run of words into a longer one so that a few inserted,
deleted or changed words leave most places equal. Item-sized windows of the documents and the items
are then matched on a few sampled places, repeated with other walks and samples until nearly every
window within the allowed edits meets its item; the edit distance itself decides.

Windows are placed where a document shares a short run of words with an item. As edits leave at
least one such run of an item whole, this loses none.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import filter_texts, map_batches, with_texts
from contrail.llm.fingerprints import _mix, found_in

# Edited words per word of an item that still count as the item.
TOLERANCE = 0.2
# Shorter items are phrases that clean documents hold too: they are found, but drop no document.
LEAST_WORDS = 5
WALKS, SAMPLES, PLACES = 8, 5, 3
# Steps per word: a walk moves on at every other step, so longer ones would only write its end.
STRETCH = 1.9
RUN = 3
BLOCK_ITEMS = 20_000

PUNCTUATION = string.punctuation.encode()
_SEED = np.random.default_rng(5)
STEPS = _SEED.integers(0, 2**63, (WALKS, 64), np.int64).astype(np.uint64) | np.uint64(1)
DRAWS = _SEED.random((WALKS, SAMPLES, PLACES))


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, without case and ASCII punctuation, and the text it is from."""
    split = [text.lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split() for text in texts]
    every = list(chain.from_iterable(split))
    known = {word: xxhash.xxh3_64_intdigest(word) for word in set(every)}
    return (
        np.fromiter(map(known.__getitem__, every), np.uint64, len(every)),
        np.repeat(np.arange(len(texts)), [len(found) for found in split]),
    )


def allowed_edits(length: int) -> int:
    return int(TOLERANCE * length)


def whole_run(length: int) -> int:
    """Words in a row that the allowed edits leave whole somewhere in an item, 3 at most."""
    edits = allowed_edits(length)
    return min(RUN, (length - edits) // (edits + 1))


def opening_runs(items: list[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """For each item the places of the runs that open windows: as many of its rarest as edits cannot all break.

    Each edited word breaks ``width`` runs at most, so one more than that many is enough. Phrases that many
    items share are left out wherever an item has rarer ones.
    """
    every, counts = np.unique(np.concatenate(items), return_counts=True)
    for own in items:
        edits = allowed_edits(len(own) + width - 1)
        yield np.argsort(counts[np.searchsorted(every, own)], kind="stable")[: width * edits + 1]


def runs(numbers: np.ndarray, width: int) -> np.ndarray:
    out = numbers[: len(numbers) - width + 1]
    for k in range(1, width):
        out = _mix(out, numbers[k : len(numbers) - width + 1 + k])
    return out


def window_keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each window of ``numbers`` one key per repetition: places sampled from its random walks.

    At each step a walk writes the word it stands on, and a coin that depends on the step and the
    word decides whether it moves on. Past the window's end it writes 0.
    """
    keys, sizes = [], (STRETCH * lengths).astype(np.int64)
    last = len(numbers) - 1
    for walk in range(WALKS):
        at, written = np.zeros(len(starts), np.int64), np.zeros((int(sizes.max(initial=0)), len(starts)), np.uint64)
        for step in range(len(written)):
            word = np.where(at < lengths, numbers[np.minimum(starts + at, last)], np.uint64(0))
            written[step] = word
            coin = (word ^ np.uint64(step)) * STEPS[walk, step % 64]
            at += (coin >> np.uint64(63)).astype(np.int64)
        for sample in range(SAMPLES):
            key = np.full(len(starts), walk * SAMPLES + sample, np.uint64)
            for draw in DRAWS[walk, sample]:
                key = _mix(key, written[(draw * sizes).astype(np.int64), np.arange(len(starts))])
            keys.append(key)
    return np.array(keys)


def closest(item: list[int], text: list[int]) -> int:
    """Fewest edited words that turn ``item`` into some part of ``text``."""
    above = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        row = [k]
        for j, other in enumerate(text):
            row.append(min(above[j] + (word != other), above[j + 1] + 1, row[j] + 1))
        above = row
    return min(above)


@dataclass
class ItemIndex:
    """Items of a benchmark block with their runs of words and sampled keys."""

    names: list[int]
    numbers: list[list[int]]
    words: list[frozenset[int]]
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by width: sorted runs, their item and place
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> ItemIndex:
        numbers, item_of = symbols([text for _, text in items])
        lengths = np.bincount(item_of, minlength=len(items))
        starts = np.cumsum(lengths) - lengths
        kept = np.flatnonzero(lengths)
        own_runs: dict[int, dict[int, np.ndarray]] = {}
        for item in kept.tolist():
            own, width = numbers[starts[item] : starts[item] + lengths[item]], whole_run(int(lengths[item]))
            own_runs.setdefault(width, {})[item] = runs(own, width)
        by_width = {
            width: [
                (run, item, k)
                for (item, own), places in zip(found.items(), opening_runs(list(found.values()), width))
                for k, run in zip(places.tolist(), own[places].tolist())
            ]
            for width, found in own_runs.items()
        }
        keys = window_keys(numbers, starts[kept], lengths[kept])
        order = np.argsort(keys, axis=None)
        own_numbers = [numbers[a : a + n].tolist() for a, n in zip(starts, lengths)]
        return cls(
            [name for name, _ in items],
            own_numbers,
            list(map(frozenset, own_numbers)),
            {
                width: tuple(np.array(x, t) for x, t in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64)))
                for width, rows in by_width.items()
            },
            keys.ravel()[order],
            np.tile(kept, len(keys))[order],
        )

    def windows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the item-sized windows around each run that a text shares with an item."""
        found = [np.zeros((2, 0), np.int64)]
        lengths = np.array([len(x) for x in self.numbers])
        for width, (known, items, places) in self.runs.items():
            if len(numbers) < width:
                continue
            own = runs(numbers, width)
            at = np.flatnonzero(found_in(own, known))
            low, high = np.searchsorted(known, own[at]), np.searchsorted(known, own[at], "right")
            entry = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            found.append(np.stack([np.repeat(at, high - low) - places[entry], lengths[items[entry]]]))
        starts, sizes = np.unique(np.concatenate(found, axis=1), axis=1)
        return np.maximum(starts, 0), sizes

    def search(self, texts: list[str]) -> set[tuple[int, int, int]]:
        """(text, item, edits) for each item that a text holds within the allowed edits."""
        numbers, text_of = symbols(texts)
        if not len(numbers) or not len(self.keys):
            return set()
        starts, sizes = self.windows(numbers)
        pairs = set()
        for keys in window_keys(numbers, starts, sizes):
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            for window in np.flatnonzero(high > low).tolist():
                pairs.update((window, item) for item in self.owners[low[window] : high[window]].tolist())
        best: dict[tuple[int, int], int] = {}
        regions: dict[tuple[int, int], set[int]] = {}
        edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
        for window, item in pairs:
            own = self.numbers[item]
            slack = allowed_edits(len(own)) + 1
            # A window may begin in the text before: its middle tells which text it is about.
            middle = min(int(starts[window]) + len(own) // 2, len(numbers) - 1)
            for text in {int(text_of[starts[window]]), int(text_of[middle])}:
                low = max(int(starts[window]) - slack, int(edges[text]))
                high = min(int(starts[window]) + len(own) + slack, int(edges[text + 1]))
                if (text, item) in best and not best[text, item]:
                    continue
                if (low, high) not in regions:
                    regions[low, high] = set(numbers[low:high].tolist())
                # Each word that is missing takes an edit; most items that only share a phrase end here.
                if len(self.words[item] - regions[low, high]) >= slack:
                    continue
                edits = closest(own, numbers[low:high].tolist())
                if edits < slack:
                    best[text, item] = min(edits, best.get((text, item), edits))
        return {(text, item, edits) for (text, item), edits in best.items()}


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark's items in blocks of bounded size; missing texts are left out."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex.of(sorted(map(tuple, rows)))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for each benchmark item that a document holds.

    Up to a fifth of an item's words may be inserted, deleted or changed; case and punctuation do not
    count. Items under five words must be there unchanged. Items are searched in blocks of bounded size, each
    against all documents. Missing texts hold nothing, items without a word are not searched, repeated rows
    are found each, and without documents or items the result is empty. Other columns are not read.
    """

    def found(index: ItemIndex) -> DataFrame:
        def search(ids: list[int], texts: list[str]) -> Iterable[tuple]:
            return [(ids[text], index.names[item], edits) for text, item, edits in sorted(index.search(texts))]

        return map_batches(with_texts(documents), search, "doc_id long, item_id long, edits int")

    return reduce(DataFrame.unionByName, map(found, item_indexes(benchmark)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no item of five words or more by :func:`find_contamination`."""

    def clean(index: ItemIndex, texts: list[str]) -> list[bool]:
        held = {text for text, item, _ in index.search(texts) if len(index.numbers[item]) >= LEAST_WORDS}
        return [text not in held for text in range(len(texts))]

    for index in item_indexes(benchmark):
        documents = filter_texts(documents, partial(clean, index))
    return documents
