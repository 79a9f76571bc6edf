"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

The genes are whole sequences, not single documents. A crossover injects well-filled sequences of
one parent into the other, drops the other's sequences that hold the same documents, and best-fits
the documents so displaced. Documents are dealt into blocks of a few thousand; each block evolves on
several islands, which swap their best solutions between epochs. A block stops as soon as it needs
no more sequences than its tokens alone require.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_batches, token_encoder, with_texts
from contrail.session import stored

CAPACITY = 4_096
# The vocabulary's id that ends each document.
END_ID = 1
BLOCK_PIECES = 8_192
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12

Bins = list[list[int]]  # the items of each sequence


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Each document's token ids and the end id, cut into pieces only where they exceed ``capacity``.

    Per piece: its place in the document, its length, a CRC-32 of its ids as little-endian unsigned
    32-bit numbers, and on request those bytes. A missing text has the end id only.
    """
    size = 4 * capacity

    def cut(doc_ids: list[int], texts: list[str]) -> Iterable[tuple]:
        for doc_id, found in zip(doc_ids, token_encoder(tokenizer).encode(texts)):
            found += END_ID.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(found), size)):
                ids = found[at : at + size]
                row = doc_id, piece, at // 4, len(ids) // 4, zlib.crc32(ids)
                yield (*row, ids) if keep_ids else row

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return map_batches(with_texts(documents), cut, schema)


def best_fit(items: Iterable[int], lengths: list[int], bins: Bins, capacity: int) -> Bins:
    """Add ``items``, longest first, each to the fullest of ``bins`` that has room, or else to a new one."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set where some bin has room r
    for k, held in enumerate(bins):
        room = capacity - sum(lengths[x] for x in held)
        by_room.setdefault(room, []).append(k)
        rooms |= 1 << room
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[k].append(item)
        else:
            room, k = capacity, len(bins)
            bins.append([item])
        by_room.setdefault(room - length, []).append(k)
        rooms |= 1 << (room - length)
    return bins


def cross(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """Inject about half of the well-filled sequences of ``one`` into ``other``."""
    full = [held for held in one if capacity - sum(lengths[x] for x in held) <= capacity // 256]
    injected = [list(held) for held in full if rng.random() < 0.5]
    taken = {item for held in injected for item in held}
    displaced: list[int] = []
    for held in other:
        if taken.isdisjoint(held):
            injected.append(list(held))
        else:
            displaced += [item for item in held if item not in taken]
    return best_fit(displaced, lengths, injected, capacity)


def evolve(lengths: list[int], capacity: int, elites: list[Bins], seed: int) -> Bins:
    """The best packing found from ``elites`` and freshly mixed ones: fewest sequences, then the fullest ones."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)

    def rank(bins: Bins) -> tuple[int, int]:
        return len(bins), -sum(sum(lengths[x] for x in held) ** 2 for held in bins)

    population = list(elites) or [best_fit(range(len(lengths)), lengths, [], capacity)]
    while len(population) < POPULATION and len(min(population, key=len)) > least:
        early = [item for item in range(len(lengths)) if rng.random() < 0.3]
        rest = set(range(len(lengths))) - set(early)
        population.append(best_fit(rest, lengths, best_fit(early, lengths, [], capacity), capacity))
    population.sort(key=rank)
    for _ in range(GENERATIONS):
        if len(population[0]) <= least:
            break
        one, other = rng.sample(population, 2)
        population = sorted([*population, cross(one, other, lengths, capacity, rng)], key=rank)[:POPULATION]
    return population[0]


def _genome(bins: Bins, items: int) -> bytes:
    places = np.empty(items, "<u4")
    for k, held in enumerate(bins):
        places[held] = k
    return places.tobytes()


def _bins(genome: bytes) -> Bins:
    bins: Bins = []
    for item, k in enumerate(np.frombuffer(genome, "<u4").tolist()):
        while len(bins) <= k:
            bins.append([])
        bins[k].append(item)
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there, without gaps from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are kept, so names of its own
    must not be ``sequence_id`` or ``offset``. Rows are dealt into blocks by their place in the table,
    so copies and equal lengths spread evenly. Blocks hold lengths only; the other columns, token ids
    among them, join their places by row at the end. An empty table gives an empty result.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    whole = pieces.where(F.col("length") >= capacity)
    rest = pieces.where(F.col("length") < capacity)
    n_blocks = -(-max(1, rest.count()) // BLOCK_PIECES)
    columns = [name for name in pieces.columns if name != "_row"]
    blocks = stored(
        rest.groupBy((F.col("_row") % n_blocks).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("_row", "length"))).alias("items")),
        "blocks",
    )
    lengths = blocks.select("block", F.col("items.length").alias("lengths"))

    def epoch(block: list[int], island: list[int], lengths: list[list[int]], genomes: list[list[bytes]]) -> Iterable[tuple]:
        for b, i, own, elites in zip(block, island, lengths, genomes):
            best = evolve(own, capacity, [_bins(x) for x in elites or ()], seed=1_000 * b + i)
            yield b, i, len(best), _genome(best, len(own))

    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    settlers = lengths.select("block", islands, "lengths", F.array().cast("array<binary>").alias("genomes"))
    for _ in range(EPOCHS):
        elites = stored(
            map_batches(settlers.repartition("block", "island"), epoch, "block long, island int, size int, genome binary"),
            "elites",
        )
        # Each island goes on with its own best and that of its neighbour.
        moved = elites.select(
            "block", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island"), "genome"
        )
        settlers = lengths.join(
            moved.groupBy("block", "island").agg(F.collect_set("genome").alias("genomes")), "block"
        ).select("block", "island", "lengths", "genomes")
    best = elites.groupBy("block").agg(F.min_by("genome", F.struct("size", "island")).alias("genome"))

    def place(block: list[int], genomes: list[bytes], lengths: list[list[int]]) -> Iterable[tuple]:
        for b, genome, own in zip(block, genomes, lengths):
            places = [(0, 0)] * len(own)
            for k, held in enumerate(_bins(genome)):
                at = 0
                for item in held:
                    places[item] = b << 32 | k, at
                    at += own[item]
            yield b, places

    placed = map_batches(
        best.join(lengths, "block").select("block", "genome", "lengths"), place,
        "block long, places array<struct<sequence_id: long, offset: long>>",
    )
    places = (
        blocks.join(placed, "block")
        .select(F.explode(F.arrays_zip("items", "places")).alias("x"))
        .select("x.items._row", "x.places.sequence_id", "x.places.offset")
    )
    packed = rest.join(places, "_row").select(*columns, "sequence_id", "offset")
    return packed.unionByName(
        whole.select(*columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
