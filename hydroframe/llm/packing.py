"""Packing of tokenised documents into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows.  What is left
of each document is placed, longest first, in the open window with the least
room that still takes it.  A segment tree over the remaining capacities finds
that window in as many steps as the window length has binary digits.

Each task packs the rows it reads, a block of tokens at a time, and keeps its
open windows from block to block.  No token is shuffled, memory is bounded by a
block, and a task ends with few windows unfilled however many rows it had.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
#: What the vocabulary's tokens at the end of a word end with.
WORD_END = "</w>"
PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>")


#: A run of letters and then ASCII signs, which no normalisation joins to it.
PLAIN_WORD = re.compile(r"([^\W\d_]+)([\x00-\x7F]*)")


class WordTokenizer:
    """Token ids of a text as little-endian 32-bit words, remembered by word.

    For vocabularies of lower-case words that drop white space and never join
    tokens across it or across the end of a run of letters: the ids of a text
    are those of its words in order.  The memory of words is emptied when it
    holds about ``max_held`` bytes.
    """

    def __init__(self, vocabulary: str, max_held: int = 160_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self._ids: dict[str, bytes] = {}
        self._held = 0
        self._max_held = max_held

    def _remember(self, word: str, ids: bytes) -> None:
        self._ids[word] = ids
        self._held += 150 + len(word) + len(ids)

    def _learn(self, parts: list[str]) -> None:
        """Encode parts: those of letters alone in one call, told apart by the tokens that end a word."""
        words = [part for part in parts if part.isalpha()]
        ids = np.asarray(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) == len(words):
            data = ids.tobytes()
            for word, start, end in zip(words, [0, *ends[:-1].tolist()], ends.tolist(), strict=False):
                self._remember(word, data[4 * start:4 * end])
            parts = [part for part in parts if not part.isalpha()]
        for part, found in zip(parts, self._tokenizer.encode_batch_fast(parts, add_special_tokens=False), strict=True):
            self._remember(part, np.asarray(found.ids, dtype="<u4").tobytes())

    def encode(self, text: str) -> bytes:
        if self._held > self._max_held:
            self._ids.clear()
            self._held = 0
        words = text.replace("\n", " ").split(" ")
        parts = {word: _parts(word) for word in words if word not in self._ids}
        if parts:
            self._learn(list({part for own in parts.values() for part in own if part not in self._ids}))
        for word, own in parts.items():
            if word not in self._ids:
                self._remember(word, b"".join(map(self._ids.__getitem__, own)))
        return b"".join(map(self._ids.__getitem__, words))


def _parts(word: str) -> tuple[str, ...]:
    """The lower-cased letters and the signs after them, or the word as it is."""
    found = PLAIN_WORD.fullmatch(word)
    letters = found[1].lower() if found else ""
    if letters.isalpha() and "\u03a3" not in word:  # the case of a final sigma depends on its place
        return letters, found[2]
    return (word,)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(vocabulary)


class OpenWindows:
    """Windows with room left, found by the tightest fit."""

    def __init__(self, window: int):
        self.window = window
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int:
        """The least room of at least ``length`` that some open window has; 0 if none."""
        node = length + self._leaves
        if self._count[node]:
            return length
        while node > 1:
            if not node & 1 and self._count[node + 1]:
                node += 1
                break
            node >>= 1
        else:
            return 0
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into a window; its number and the piece's offset there."""
        room = self._tightest(length)
        if room:
            number = self._by_room[room].pop()
            self._change(room, -1)
        else:
            number, room = self._opened, self.window
            self._opened += 1
        if room > length:
            self._by_room[room - length].append(number)
            self._change(room - length, 1)
        return number, self.window - room


def _packed(pieces: list, windows: OpenWindows, first_id: int, with_ids: bool) -> dict[str, list]:
    """Place a block's pieces, longest first, and lay them out as columns."""
    out: dict[str, list] = defaultdict(list)
    for row, start, ids, total in sorted(pieces, key=lambda p: -len(p[2])):
        number, offset = windows.place(len(ids) // 4)
        out["row"].append(row)
        out["start"].append(start)
        out["length"].append(len(ids) // 4)
        out["ids_crc32"].append(zlib.crc32(ids))
        out["doc_tokens"].append(total)
        out["sequence_id"].append(first_id + number)
        out["offset"].append(offset)
        out["ids"].append(np.frombuffer(ids, dtype="<i4") if with_ids else None)
    return out


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                   window: int = 2048, end_id: int = 1, block_tokens: int = 2_000_000,
                   with_ids: bool = True) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``window`` tokens.

    ``vocabulary`` is the content of a tokenizers JSON file.  ``end_id`` follows
    each document's tokens.  Null and empty texts are a document of that one
    token; rows that repeat an id are packed as documents of their own; an empty
    input gives no pieces.  Other columns of ``docs`` are not looked at.

    Returns one row per piece: the id, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit words),
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and
    ``ids`` (null unless ``with_ids``).
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows = _tokenizer(vocabulary), OpenWindows(window)
        first_id = TaskContext.get().partitionId() << 36
        pieces: list = []
        names: list = []
        held = 0

        def emit() -> pa.RecordBatch:
            columns = _packed(pieces, windows, first_id, with_ids)
            rows = columns.pop("row")
            ids = columns.pop("ids")
            return pa.RecordBatch.from_arrays(
                [pa.array([names[r] for r in rows], type=names_type)]
                + [pa.array(v, type=pa.int64()) for v in columns.values()]
                + [pa.array(ids, type=pa.list_(pa.int32()))],
                names=["id", *columns, "ids"])

        names_type = None
        for batch in batches:
            names_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = tokenizer.encode(text or "") + end
                total = len(ids) // 4
                names.append(name)
                pieces += [(len(names) - 1, at, ids[4 * at:4 * (at + window)], total)
                           for at in range(0, total, window)]
                held += total
                if held >= block_tokens:
                    yield emit()
                    pieces, names, held = [], [], 0
        if pieces:
            yield emit()

    packed = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
              .mapInArrow(pack, f"id {id_type}, {PIECES}"))
    return packed.withColumnRenamed("id", id_column)


def read_vocabulary(folder: str | None = None) -> str:
    """The content of the word tokenizer's file in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the documents table lies in sequences of 2048."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, read_vocabulary(), with_ids=False).drop("ids")
