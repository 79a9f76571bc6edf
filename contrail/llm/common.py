"""Helpers shared by the corpus operators: row-wise text functions, words, token ids."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows handed to Python at once; texts can be long, so far fewer than Spark's default.
ROWS_PER_BATCH = 250
# Words whose token ids a worker remembers (about 100 MB).
CACHED_WORDS = 500_000
# New words encoded as one text, and the character between them, which texts hardly ever have.
WORDS_PER_TEXT = 200
DIVIDER = "\x01"


def words(text: str, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space (space and U+0009 to U+000D); other spaces are part of a word.

    ``lower`` lower-cases A to Z.
    """
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def with_texts(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, with a missing text read as empty."""
    return frame.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def _slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_partitions(
    frame: DataFrame, function: Callable[[Iterator[tuple]], Iterable[list]], schema: str, rows: int = ROWS_PER_BATCH
) -> DataFrame:
    """Call ``function`` once per partition; it takes the columns of ``rows`` rows at a time, as lists,
    and gives lists of output rows. Nothing is shuffled."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (tuple(column.to_pylist() for column in batch.columns) for batch in _slices(batches, rows))
        for found in function(columns):
            values = zip(*found) if found else [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(values, arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)


def map_batches(
    frame: DataFrame, function: Callable[..., Iterable[tuple]], schema: str, rows: int = ROWS_PER_BATCH
) -> DataFrame:
    """Call ``function`` with the columns of ``rows`` rows at a time, as lists; it gives output rows."""
    return map_partitions(frame, lambda batches: (list(function(*columns)) for columns in batches), schema, rows)


def map_rows(frame: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """One output row for each input row, whose values are the arguments of ``function``."""
    return map_batches(frame, lambda *columns: map(function, *columns), schema)


def filter_texts(frame: DataFrame, keep: Callable[[list[str]], Iterable[bool]]) -> DataFrame:
    """The rows whose ``text`` (missing: empty) ``keep`` approves of, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, ROWS_PER_BATCH):
            yield batch.filter(pa.array(keep([text or "" for text in batch["text"].to_pylist()]), pa.bool_()))

    return frame.mapInArrow(run, frame.schema)


def change_texts(frame: DataFrame, change: Callable[[str], str]) -> DataFrame:
    """The rows with ``change`` applied to each ``text`` that is not missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, ROWS_PER_BATCH):
            place = batch.schema.get_field_index("text")
            texts = [text and change(text) for text in batch["text"].to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return frame.mapInArrow(run, frame.schema)


class TokenEncoder:
    """Token ids of texts by a vocabulary file of the ``tokenizers`` library, as little-endian 32-bit bytes.

    Vocabularies that drop white space encode each word by itself, so ids are looked up by
    word; for others the whole text is encoded. Most also encode the punctuation at a word's end by
    itself; then new words are encoded without it, as far fewer differ in their letters.
    """

    def __init__(self, path: str):
        # Spark already runs a task per core; threads of the library's own would add memory and no speed.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = self._encode(["a b", "a", "b", "A"])
        self.by_word, self.any_case = ids[0] == ids[1] + ids[2], ids[1] == ids[3]
        self.known: dict[bytes, bytes] = {}
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.divider = self._encode([DIVIDER])[0]
        self.endings = punctuation.encode() if self.by_word and self._splits_endings() else b""

    def _splits_endings(self) -> bool:
        """Whether each ASCII punctuation mark after a letter or digit is encoded apart from it."""
        splitter = self.tokenizer.pre_tokenizer
        pairs = [(letter, mark) for letter in "az09" for mark in punctuation]
        if splitter is None or any(len(splitter.pre_tokenize_str(letter + mark)) != 2 for letter, mark in pairs):
            return False
        return all(whole == letter + mark for whole, letter, mark in (self._encode([a + b, a, b]) for a, b in pairs))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(x.ids)}I", *x.ids) for x in found]

    def _encode_words(self, new: list[bytes]) -> Iterator[bytes]:
        """Ids of each word. Many go into one text, which costs less than a text each, with a divider between them."""
        for start in range(0, len(new), WORDS_PER_TEXT):
            some = [word.decode("utf-8", "surrogatepass") for word in new[start : start + WORDS_PER_TEXT]]
            ids = self._encode([f" {DIVIDER} ".join(some)])[0]
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == int.from_bytes(self.divider, "little")) * 4
            if len(self.divider) == 4 and len(ends) == len(some) - 1:
                yield from (ids[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)]))
            else:  # a word has the divider's id too
                yield from self._encode(some)

    def _learn(self, new: set[bytes]) -> None:
        known = self.known
        ended = {}  # words with punctuation after their last letter or digit, and their length without it
        for word in new:
            stem = word.rstrip(self.endings)
            # Special tokens, such as <|endoftext|>, are not split.
            if len(stem) < len(word) and stem[-1:].isalnum() and not any(map(word.__contains__, self.special)):
                ended[word] = len(stem)
        parts = new.difference(ended)
        parts.update(word[:n] for word, n in ended.items())
        parts.update(word[n:] for word, n in ended.items())
        missing = list(parts.difference(known))
        known.update(zip(missing, self._encode_words(missing)))
        for word, n in ended.items():
            known[word] = known[word[:n]] + known[word[n:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        # Fewer different words where case does not count; special tokens keep theirs.
        split = [words(text, lower=self.any_case and "<|" not in text) for text in texts]
        known, before = self.known, len(self.known)
        self._learn(set().union(*split).difference(known))
        encoded = [b"".join(map(known.__getitem__, found)) for found in split]
        if len(known) > CACHED_WORDS:  # early words are mostly the frequent ones
            for _ in range(len(known) - before):
                known.popitem()
        return encoded


@lru_cache(maxsize=2)
def token_encoder(path: str) -> TokenEncoder:
    """The encoder of a worker process, read from its file once."""
    return TokenEncoder(path)
