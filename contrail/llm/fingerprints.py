"""Find word sequences that several documents share, without one shuffled row per word.

Documents are packed into chunks of about half a million words. A chunk sends the sorted hashes of its
word sequences, in a few packed parcels, to the partitions that own the hash ranges, and gets back
those that matter. A sequence repeated many times in a chunk is sent once, so one that a third of
all documents share costs no more than any other, and ranges shrink as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import map_partitions, with_texts, words
from contrail.session import stored

CHUNK_BYTES = 4_000_000
# Hashes that one range receives, at about so many words of the corpus.
RANGE_WORDS = 2_000_000
# Bits of a hash, beyond those that name its range, that filters compare.
FILTER_BITS = 34

Replies = tuple[np.ndarray, np.ndarray]  # sorted keys and their values


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers as compressed byte planes: small or similar ones take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def packed_sorted(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def as_chunks(documents: DataFrame, lower: bool = False) -> DataFrame:
    """The words of all documents in compressed chunks, written to the shared folder.

    A chunk is the documents' ids and their words, one document a line; ``lower`` lower-cases A to Z.
    """

    def build(batches: Iterator[tuple]) -> Iterable[list]:
        task, ids, lines, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def chunk() -> list:
            body = b"\n".join(lines)
            return [(
                task << 32 | number, body.count(b" ") + len(lines), np.array(ids, np.int64).tobytes(),
                zstandard.ZstdCompressor(level=3).compress(body),
            )]

        for doc_ids, texts in batches:
            for doc_id, text in zip(doc_ids, texts):
                line = b" ".join(words(text))
                ids.append(doc_id)
                lines.append(line.lower() if lower else line)
                size += len(line)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    ids, lines, size, number = [], [], 0, number + 1
        if ids:
            yield chunk()

    return stored(
        map_partitions(with_texts(documents), build, "chunk long, n_words long, ids binary, body binary"), "chunks"
    )


class Chunk:
    """The documents of a chunk with a hash for each word."""

    def __init__(self, ids: bytes, body: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.lines = zstandard.ZstdDecompressor().decompress(body).split(b"\n")
        self.counts = np.array([line.count(b" ") + 1 if line else 0 for line in self.lines], np.int64)
        split = b" ".join(line for line in self.lines if line).split(b" ") if self.counts.any() else []
        known = {word: k for k, word in enumerate(dict.fromkeys(split))}
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in known], np.uint64)
        self.words = hashes[np.fromiter(map(known.__getitem__, split), np.int64, len(split))]
        self.doc = np.repeat(np.arange(len(self.ids)), self.counts)
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words by first word, and which of them lie in one document."""
        n = len(self.words) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        out, done, block, size = None, 0, self.words, 1
        while size <= width:
            if width & size:
                part = block[done : done + n]
                out, done = part if out is None else _mix(out, part), done + size
            block, size = _mix(block[:-size], block[size:]), 2 * size
        return out, self.doc[:n] == self.doc[width - 1 :]


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two runs of words in this order."""
    both = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ (both >> np.uint64(29))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and where each distinct one begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, int)


def found_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``keys`` are among the ``ordered`` ones."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


class HashRanges:
    """How hashes are dealt to partitions: by their leading bits, as many as the corpus needs."""

    def __init__(self, chunks: DataFrame):
        total = chunks.agg(F.sum("n_words")).first()[0] or 0
        self.bits = max(0, int(total // RANGE_WORDS).bit_length())

    def filter_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Shorter keys for rounds in which a rare false match does no harm; they keep the order."""
        return hashes >> np.uint64(max(0, 64 - FILTER_BITS - self.bits))

    def parcels(self, chunk: int, hashes: np.ndarray, values: np.ndarray, exact: bool) -> list[tuple]:
        """Rows to send for distinct, sorted ``hashes`` with a value each."""
        keys = hashes if exact else self.filter_keys(hashes)
        cuts = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else []
        edges = [0, *np.searchsorted(hashes, cuts).tolist(), len(hashes)]
        return [
            (k, chunk, packed_sorted(keys[a:b]), packed(values[a:b].astype(np.int64)))
            for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a
        ]


PARCEL = "range int, chunk long, keys binary, values binary"
REPLY = "chunk long, keys binary, values binary"
Answer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_replies(chunks: DataFrame, parcels: DataFrame, answer: Answer) -> DataFrame:
    """``chunks`` with the answers to what they sent, as ``keys`` and ``values``, lists by range.

    ``answer`` takes all keys and values of a range and gives which of them to answer, and the answers.
    """

    def respond(table: pa.Table) -> pa.Table:
        parts = [(unpacked_sorted(k), unpacked(v).view(np.int64)) for k, v in zip(
            table["keys"].to_pylist(), table["values"].to_pylist()
        )]
        told, values = answer(np.concatenate([k for k, _ in parts]), np.concatenate([v for _, v in parts]))
        rows, at = [], 0
        for chunk, (keys, _) in zip(table["chunk"].to_pylist(), parts):
            part = slice(at, at := at + len(keys))
            if told[part].any():
                rows.append((chunk, packed_sorted(keys[told[part]]), packed(values[part][told[part]])))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], ["chunk", "keys", "values"])

    replies = parcels.groupBy("range").applyInArrow(respond, REPLY)
    lists = replies.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("keys", "values"))).alias("replies")
    )
    return chunks.join(lists, "chunk", "left").select(
        "chunk", "ids", "body", F.col("replies.keys").alias("keys"), F.col("replies.values").alias("values")
    )


def received(keys: list[bytes] | None, values: list[bytes] | None) -> Replies:
    """All answers to a chunk, by key."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    all_keys = np.concatenate([unpacked_sorted(x) for x in keys])
    order = np.argsort(all_keys, kind="stable")
    return all_keys[order], np.concatenate([unpacked(x).view(np.int64) for x in values])[order]
