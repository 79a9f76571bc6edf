"""Near duplicates: all documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Each set is ordered from its rarest n-gram to its most frequent. Two similar sets share one of their
first few n-grams, so only documents that meet in such a prefix are compared. N-grams of a single
document can match nothing: they count in the order but are never joined on. Equal sets are
compared once, as one class.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_batches
from contrail.llm.components import connected_components
from contrail.llm.fingerprints import (
    PARCEL, Chunk, HashRanges, as_chunks, found_in, grouped, received, with_replies,
)
from contrail.session import stored

SHINGLE = 5
# Similar: PERCENT * size of the union <= 100 * size of the intersection.
PERCENT = 80
# Parts of the hash range whose n-grams are counted apart, to bound an overlap from above.
PARTS = 16


def shingle_sets(chunk: Chunk, width: int = SHINGLE) -> list[np.ndarray]:
    """Per document its distinct n-grams as sorted hashes; shorter documents have one, of all their words."""
    hashes, _ = chunk.windows(width)
    sets, at = [], 0
    for line, n in zip(chunk.lines, chunk.counts.tolist()):
        if n >= width:
            sets.append(np.unique(hashes[at : at + n - width + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(line, seed=n)] if n else [], np.uint64))
        at += n
    return sets


def ordered_sets(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document ``n_shingles``, and if it can have a partner: ``shared``, its n-grams that other
    documents have too, rarest first, ``parts``, their number by part of the hash range, and ``key``, equal for equal sets."""
    chunks = as_chunks(documents, lower=True)
    ranges = HashRanges(chunks)

    def count(numbers: list[int], ids: list[bytes], bodies: list[bytes]) -> Iterable[tuple]:
        for number, own, body in zip(numbers, ids, bodies):
            hashes, holders = np.unique(np.concatenate(shingle_sets(Chunk(own, body))), return_counts=True)
            yield from ranges.parcels(number, hashes, holders, exact=False)

    def frequent(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order, starts = grouped(keys)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(np.add.reduceat(holders[order], starts), np.diff(np.append(starts, len(keys))))
        return totals > 1, totals

    def order(ids: list[bytes], bodies: list[bytes], keys: list, values: list) -> Iterable[tuple]:
        for own, body, *replies in zip(ids, bodies, keys, values):
            known, totals = received(*replies)
            chunk = Chunk(own, body)
            for doc_id, found in zip(chunk.ids.tolist(), shingle_sets(chunk)):
                short = ranges.filter_keys(found)
                several = found_in(short, known)
                if not len(found) or 100 * int(several.sum()) < percent * len(found):
                    yield doc_id, len(found), None, None, None
                    continue
                shared = found[several]
                frequency = totals[np.searchsorted(known, short[several])]
                parts = np.bincount((shared >> np.uint64(60)).astype(np.int64), minlength=PARTS)
                yield (
                    doc_id, len(found), shared[np.lexsort((shared, frequency))].view(np.int64).tolist(), parts.tolist(),
                    xxhash.xxh3_128_hexdigest(found.tobytes()),
                )

    counts = map_batches(chunks.select("chunk", "ids", "body"), count, PARCEL, rows=1)
    return map_batches(
        with_replies(chunks, counts, frequent).drop("chunk"), order,
        "doc_id long, n_shingles long, shared array<long>, parts array<int>, key string", rows=1,
    )


def prefixes(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """A row for each n-gram by which a set can be found, with how many shared ones follow it, itself included."""
    least = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    size = F.size("shared")
    return sets.select(
        "doc_id", "n_shingles", "parts", size.alias("size"),
        F.posexplode(F.slice("shared", 1, F.greatest(F.lit(0), size - least + 1))).alias("place", "shingle"),
    ).select(
        "doc_id", "n_shingles", "parts", "shingle", (F.col("size") - F.col("place")).alias("rest"),
        (F.col("n_shingles") - F.col("size")).alias("alone"),
    )


def _may_link(percent: int = PERCENT):
    """Length, positional and suffix filter for two prefix rows ``x`` and ``y`` that meet in their first common n-gram or a later one."""
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    # similar means: overlap * (100 + percent) >= percent * (n + m)
    needed = percent * (n + m)
    by_part = F.aggregate(F.zip_with("x.parts", "y.parts", lambda a, b: F.least(a, b)), F.lit(0), lambda s, a: s + a)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * by_part >= needed)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) of similar sets, each compared once in full."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("shared").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), F.col("shared").alias("other"))
    both = F.size(F.array_intersect("one", "other"))
    return (
        pairs.distinct().join(one, "a").join(other, "b")
        .where((100 + percent) * both >= percent * (F.col("n") + F.col("m"))).select("a", "b")
    )


def crossing(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` whose n-gram lies in more than one component, with ``home``, the one that has most of its rows.

    Pairs of different components all have a row outside the home, so with only those rows on one
    side of a join, a large group is never compared with itself.
    """
    homes = stored(
        placed.groupBy("shingle", "component").agg(F.count("*").alias("members"))
        .groupBy("shingle").agg(F.max(F.struct("members", "component")).alias("most"), F.count("*").alias("components"))
        .where("components > 1").select("shingle", F.col("most.component").alias("home")),
        "homes",
    )
    return placed.join(homes, "shingle")


def link_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest document reachable by links.

    Words are lower-cased in A to Z. A missing or wordless text has no n-grams and no links. Rows
    that share a ``doc_id`` count as one document. Only ``doc_id`` and ``text`` are read.

    Large groups of near copies do not make all their pairs. First every document is compared with
    one centre for each n-gram of its prefix, the document with the fewest n-grams of its own. Then
    only pairs that these links leave in different components are compared, so none is lost; n-grams
    within one component are left out before.
    """
    every = stored(ordered_sets(documents, percent), "sets")
    able = every.where("key IS NOT NULL")
    classes = able.groupBy("key").agg(F.min("doc_id").alias("lowest"))
    sets = stored(
        able.join(classes, (able.key == classes.key) & (able.doc_id == classes.lowest), "left_semi")
        .dropDuplicates(["doc_id", "key"]),
        "classes",
    )
    index = stored(prefixes(sets, percent), "prefixes")
    centres = (
        index.groupBy("shingle")
        .agg(F.min(F.struct("alone", "doc_id", "n_shingles", "parts")).alias("y"), F.count("*").alias("members"))
        .where("members > 1").select("shingle", "y.doc_id", "y.n_shingles", "y.parts")
    )
    pair = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    met = F.col("x.shingle") == F.col("y.shingle")
    near = index.alias("x").join(centres.alias("y"), met & (F.col("x.doc_id") != F.col("y.doc_id")) & _may_link(percent))
    links = stored(_verified(near.select(*pair), sets, percent), "links")
    joined = connected_components(links)

    placed = index.join(joined, index.doc_id == joined.node, "left").select(
        index["*"], F.coalesce("component", "doc_id").alias("component")
    )
    # The overlap from here on is at most what follows in either set, at the first n-gram they share.
    positional = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    between = stored(crossing(placed), "crossing")
    # Rows of the home meet all others; those meet each other once.
    once = (F.col("x.component") == F.col("x.home")) | (F.col("x.component") < F.col("y.component"))
    apart = between.alias("x").join(
        between.where("component <> home").alias("y"), met & once & positional & _may_link(percent)
    )
    more = _verified(apart.select(*pair), sets, percent)
    components = connected_components(links.union(more))

    # Copies reach the component of their class; documents without partners are their own.
    copies = able.join(classes, "key").select("doc_id", "n_shingles", "lowest")
    linked = copies.join(components, copies["lowest"] == components.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "lowest").alias("component_id")
    )
    return linked.union(every.where("key IS NULL").select("doc_id", "n_shingles", F.col("doc_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, but only the smallest ``doc_id`` of each group of near duplicates.

    Documents without words have no group and stay. Of fully repeated rows one stays.
    """
    first = link_similar(documents).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
