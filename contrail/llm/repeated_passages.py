"""Remove passages that an earlier document already has, found by fixed-block anchors.

Every document indexes its words in blocks that do not overlap. Any repeat of twice the block's
length holds at least one such block whole, so probing the index with every rolling window of a
block's length meets every repeat. Hits are then extended: all passages around them are compared as
a whole, and a maximal repeat is the union of those that match.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from contrail.llm.common import map_batches
from contrail.llm.fingerprints import (
    PARCEL, Chunk, HashRanges, as_chunks, found_in, grouped, received, with_replies,
)

PASSAGE = 50
ANCHOR, SHARED = 1, 2


def first_documents(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, sorted, and the smallest document id of each."""
    order, starts = grouped(hashes)
    if not len(starts):
        return hashes, ids
    return hashes[order][starts], np.minimum.reduceat(ids[order], starts)


def remove_repeats(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept``, its other words joined by one space.

    A word is removed if a passage of ``passage`` words over it also begins in a document with a smaller
    ``doc_id``; passages are compared as delivered, not as left by removals. A missing text has no
    words. Rows that share a ``doc_id`` never remove each other's words. Only ``doc_id`` and
    ``text`` are read.
    """
    block = passage // 2
    chunks = as_chunks(documents)
    ranges = HashRanges(chunks)

    def probe(numbers: list[int], ids: list[bytes], bodies: list[bytes]) -> Iterable[tuple]:
        for number, own, body in zip(numbers, ids, bodies):
            chunk = Chunk(own, body)
            hashes, whole = chunk.windows(block)
            at = np.flatnonzero(whole)
            order, starts = grouped(hashes[at])
            if not len(starts):
                continue
            at = at[order]
            holders = chunk.ids[chunk.doc[at]]
            anchors = np.bitwise_or.reduceat((chunk.place[at] % block == 0).astype(np.int64), starts)
            shared = np.minimum.reduceat(holders, starts) != np.maximum.reduceat(holders, starts)
            yield from ranges.parcels(number, hashes[at][starts], anchors * ANCHOR + shared * SHARED, exact=False)

    def hits(keys: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that are indexed by a document and held by another."""
        order, starts = grouped(keys)
        several = np.diff(np.append(starts, len(keys))) > 1
        either = np.bitwise_or.reduceat(flags[order], starts)
        hit = (either & ANCHOR > 0) & (several | (either & SHARED > 0))
        told = np.zeros(len(keys), bool)
        told[order] = np.repeat(hit, np.diff(np.append(starts, len(keys))))
        return told, np.zeros(len(keys), np.int64)

    def extend(
        numbers: list[int], ids: list[bytes], bodies: list[bytes], keys: list, values: list
    ) -> Iterable[tuple]:
        for number, own, body, *replies in zip(numbers, ids, bodies, keys, values):
            known, _ = received(*replies)
            if not len(known):
                continue
            chunk = Chunk(own, body)
            hashes, whole = chunk.windows(passage)
            hit = np.concatenate([[0], np.cumsum(found_in(ranges.filter_keys(chunk.windows(block)[0]), known))])
            near = hit[passage - block + 1 :][: len(hashes)] > hit[: len(hashes)]
            at = np.flatnonzero(whole & near)
            yield from ranges.parcels(number, *first_documents(hashes[at], chunk.ids[chunk.doc[at]]), exact=True)

    def earlier(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages that a document outside the chunk, before all of those inside, has too."""
        known, first = first_documents(keys, holders)
        first = first[np.searchsorted(known, keys)]
        return first < holders, first

    def cut(ids: list[bytes], bodies: list[bytes], keys: list, values: list) -> Iterable[tuple]:
        for own, body, *replies in zip(ids, bodies, keys, values):
            chunk = Chunk(own, body)
            hashes, whole = chunk.windows(passage)
            at = np.flatnonzero(whole)
            holders = chunk.ids[chunk.doc[at]]
            known, first = first_documents(hashes[at], holders)
            repeated = np.zeros(len(chunk.words) + 1, np.int64)
            repeated[1 + at] = found_in(hashes[at], received(*replies)[0]) | (
                first[np.searchsorted(known, hashes[at])] < holders if len(at) else False
            )
            starts = np.cumsum(repeated)
            covered = starts[1:] > starts[np.maximum(0, np.arange(len(chunk.words)) - passage + 1)]
            edges = np.cumsum(chunk.counts)
            for doc_id, line, n, end in zip(chunk.ids.tolist(), chunk.lines, chunk.counts.tolist(), edges.tolist()):
                gone = covered[end - n : end]
                removed = int(gone.sum())
                if removed:
                    line = b" ".join(word for word, out in zip(line.split(b" "), gone.tolist()) if not out)
                yield doc_id, n, removed, line.decode("utf-8", "replace")

    probes = map_batches(chunks.select("chunk", "ids", "body"), probe, PARCEL, rows=1)
    passages = map_batches(with_replies(chunks, probes, hits), extend, PARCEL, rows=1)
    return map_batches(
        with_replies(chunks, passages, earlier).drop("chunk"), cut,
        "doc_id long, n_words long, n_removed long, kept string", rows=1,
    )
