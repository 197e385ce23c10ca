"""Packing tokenised documents into training sequences with bounded space.

Every task keeps a fixed number of open sequences. A document that is longer
than a sequence fills whole sequences first; what remains goes into the open
sequence where it leaves the least room. When it fits nowhere, the fullest open
sequence is emitted and a new one opened. Sequences that are still open when a
task ends are merged, as wholes, by the same rule in a second pass over their
lengths alone, so no token moves again.
"""

from __future__ import annotations

import bisect
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

#: Open sequences a task keeps, and leftovers merged by one task of the second pass.
OPEN_SEQUENCES, MERGED_TOGETHER = 64, 20_000
#: Chunks of text whose ids a worker remembers, and the length from which a chunk is not remembered.
REMEMBERED, LONG_CHUNK = 600_000, 10_000
PIECE_FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                          ("doc_tokens", pa.int64()), ("bin", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, bin long, offset long, open boolean"


class TokenIds(dict):
    """Ids, as little-endian 32-bit bytes, of chunks of text; a chunk is white space and the word after it.

    A byte-level BPE with the usual split pattern never joins a word with the white space behind it, so the ids
    of a text are those of its chunks in a row. The same vocabulary drives ``tiktoken``, which is several times
    faster. A chunk that may hold a special token goes to ``tokenizers`` itself, as does a long one: ``tiktoken`` ends
    with a stack overflow on a million spaces in a row.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    CHUNKS = re.compile(r"\s*\S+|\s+$").findall

    def __init__(self, content: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.exact = Tokenizer.from_str(content)
        spec = json.loads(content)
        self.special = [t["content"] for t in spec["added_tokens"]]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        if len(chunk) >= LONG_CHUNK or any(s in chunk for s in self.special):
            ids = self.exact.encode(chunk, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(chunk)
        out = np.array(ids, "<u4").tobytes()
        if len(chunk) >= LONG_CHUNK:
            return out
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = out
        return out

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.CHUNKS(text)))


_loaded: dict[str, TokenIds] = {}


def token_ids(content: str) -> TokenIds:
    """The tokenizer of a worker, made once."""
    key = str(hash(content))
    if key not in _loaded:
        _loaded[key] = TokenIds(content)
    return _loaded[key]


class OpenSequences:
    """Best-fit placement into at most ``most`` open sequences of ``size`` tokens; holds the items of the open ones."""

    def __init__(self, size: int, most: int, numbers: Iterator[int]):
        self.size, self.most, self.numbers = size, most, numbers
        self.room: list[tuple[int, int]] = []  # (room, number), ascending
        self.items: dict[int, list[tuple]] = {}

    def place(self, length: int, item: tuple) -> list[tuple]:
        """Put ``item`` into a sequence; returns ``(*item, number, offset)`` of each item in a sequence that this closes."""
        done: list[tuple] = []
        at = bisect.bisect_left(self.room, (length, -1))
        if at < len(self.room):
            room, number = self.room.pop(at)
        else:
            if len(self.room) >= self.most:
                done += self.items.pop(self.room.pop(0)[1])
            room, number = self.size, next(self.numbers)
        self.items.setdefault(number, []).append((*item, number, self.size - room))
        if room == length:
            done += self.items.pop(number)
        else:
            bisect.insort(self.room, (room - length, number))
        return done

    def rest(self) -> list[tuple]:
        return [x for items in self.items.values() for x in items]


def _place_documents(content: str, size: int, most: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def batch(rows: list[tuple], is_open: bool) -> pa.RecordBatch:
        columns = [*zip(*rows, strict=True), [is_open] * len(rows)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE_FIELDS, strict=True)], schema=PIECE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(content)
        bins = OpenSequences(size, most, itertools.count(TaskContext.get().partitionId() << 32))
        rows, held = [], 0
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                ids = ids_of.of(text.as_py() or "") + end
                n = len(ids) // 4
                for start in range(0, n, size):
                    length = min(size, n - start)
                    rows += bins.place(length, (doc_id, start, length, ids[4 * start: 4 * (start + length)], n))
                held += len(ids)
                if held > 1 << 23 and rows:
                    yield batch(rows, False)
                    rows, held = [], 0
        if rows:
            yield batch(rows, False)
        if bins.room:
            yield batch(bins.rest(), True)

    return run


def _merge_leftovers(size: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, most, itertools.count(-1 - (TaskContext.get().partitionId() << 32), -1))
        names = ["bin", "sequence_id", "shift"]
        for b in batches:
            rows = [x for number, used in zip(*b.to_pydict().values(), strict=True) for x in bins.place(used, (number,))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)
        if bins.room:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*bins.rest(), strict=True)], names=names)

    return run


def packed_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of at most ``size`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``ids`` holds the piece's token ids as
    little-endian 32-bit integers, ``doc_tokens`` counts the document's ids with the closing ``end_id``. A null or
    empty text is the closing id alone. Repeated rows are packed each. Sequence ids are unique, not consecutive.
    """
    spark = docs.sparkSession
    with open(os.fspath(tokenizer_file), encoding="utf-8") as f:
        content = f.read()
    placed = materialize(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        _place_documents(content, size, OPEN_SEQUENCES, end_id), PIECES), "packed-pieces")
    left = placed.where("open").groupBy("bin").agg(F.sum("length").alias("used"))
    left = materialize(left, "leftovers")
    tasks = 1 + left.count() // MERGED_TOGETHER
    merged = materialize(left.repartition(tasks).sortWithinPartitions(F.desc("used"), "bin").mapInArrow(
        _merge_leftovers(size, 16 * OPEN_SEQUENCES), "bin long, sequence_id long, shift long"), "merged-leftovers")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
    full = placed.where("not open").select(*columns, F.col("bin").alias("sequence_id"), "offset")
    rest = placed.where("open").join(merged, "bin").select(*columns, "sequence_id", (F.col("offset") + F.col("shift")).alias("offset"))
    return full.unionByName(rest)
