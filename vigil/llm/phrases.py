"""Phrases whose words belong together, mined from word indexes of bounded size.

The words of one language are dealt into shards. A shard is indexed as a pair of
Burrows-Wheeler transforms over word numbers, one of its text and one of the text
read backwards, both sorted only as deep as phrases are long. A phrase is an
interval in each. Extending all intervals by the word before, or by the word behind,
is one pass over a transform and gives every longer phrase with its count; counts
are then summed across shards.

Most word pairs are rare, and a phrase cannot be more frequent than the shorter ones
in it. So pairs, then triples and so on are first counted over all shards in hashed
cells, and phrases with a part from a cell below the threshold are never extended. A
table of cells grows with the text up to ``MOST_CELLS``; beyond that it fills up, more
phrases are counted and the result stays the same.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.words import mixed, slices, words
from vigil.session import materialize

#: Words of a shard.
SHARD_WORDS = 1 << 19
#: Cells in one row of counts, words of text for each cell, and the most cells (a bit each: 64 MB).
PART_CELLS, WORDS_PER_CELL, MOST_CELLS = 1 << 16, 8, 1 << 29
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(10, 14)]] = True
_SHARD = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("ids", pa.binary()), ("n", pa.int64())])


def _texts(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``raw`` as strings."""
    length = ends - starts
    offsets = np.concatenate(([0], np.cumsum(length)))
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], length)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw[place]))


class Shard:
    """Words of one language on their way into a shard."""

    def __init__(self):
        self.size, self.bytes, self.parts = 0, 0, []

    def add(self, raw: np.ndarray, bounds: np.ndarray) -> None:
        raw = _LOWER[raw]
        ends_piece = _ENDS_PIECE[raw]
        w = words(np.where(ends_piece, np.uint8(32), raw), bounds)
        if len(w.hashes):
            passed = np.concatenate(([0], np.cumsum(ends_piece)))
            opens = np.ones(len(w.hashes), bool)
            opens[1:] = passed[w.starts[1:]] > passed[w.ends[:-1]]
            opens[w.first[:-1][np.diff(w.first) > 0]] = True
            self.parts.append((raw, w.hashes, w.starts + self.bytes, w.ends + self.bytes, opens))
            self.bytes += len(raw)
            self.size += len(w.hashes)

    def row(self, lang: str) -> pa.RecordBatch:
        """Different words, and the text as their numbers from 1, with a 0 before each piece and at the end."""
        raw, hashes, starts, ends, opens = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        _, at, ids = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.arange(len(ids)) + np.cumsum(opens)
        text = np.zeros(place[-1] + 2, "<u4")
        text[place] = ids + 1
        vocabulary = _texts(raw, starts[at], ends[at])
        lists = pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), vocabulary)
        return pa.RecordBatch.from_arrays([pa.array([lang]), lists, pa.array([text.tobytes()], pa.binary()), pa.array([len(ids)])], schema=_SHARD)


def shards(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """``lang, words, ids, n``: the texts of each language, dealt into shards where they lie; none is shuffled."""

    def run(batches):
        held: dict[str, Shard] = {}
        for b in batches:
            b = b.set_column(0, "lang", b.column(0).fill_null(UNKNOWN))
            b = b.take(pc.sort_indices(b.column(0)))
            langs = b.column(0).dictionary_encode()
            edges = np.flatnonzero(np.diff(langs.indices.to_numpy(), prepend=-1, append=-1))
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                lang = b.column(0)[first].as_py()
                for _, _, raw, bounds in slices(b.column(1).slice(first, last - first)):
                    shard = held.setdefault(lang, Shard())
                    shard.add(raw, bounds)
                    if shard.size >= shard_words:
                        yield held.pop(lang).row(lang)
                if sum(s.size for s in held.values()) >= 2 * shard_words:
                    largest = max(held, key=lambda k: held[k].size)
                    yield held.pop(largest).row(largest)
        for lang, shard in held.items():
            if shard.size:
                yield shard.row(lang)

    return docs.select(F.col(lang_col).cast("string"), text_col).mapInArrow(run, "lang string, words array<string>, ids binary, n long")


def _word_hashes(lang: str, vocabulary: pa.Array) -> np.ndarray:
    """Hashes of a shard's words that are the same in every shard of the language; 0 stands before them."""
    salt = np.uint64(zlib.crc32(lang.encode()) + 1) * np.uint64(0x9E3779B97F4A7C15)
    found = [words(raw, bounds).hashes for _, _, raw, bounds in slices(vocabulary)]
    return np.concatenate([np.zeros(1, np.uint64), *(mixed(h ^ salt) for h in found)])


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each phrase, given as a row of word hashes."""
    key = np.zeros(len(hashes), np.uint64)
    for column in hashes.T:
        key = mixed(key * np.uint64(0xD6E8FEB86659FD93) + column)
    return (key & np.uint64(cells - 1)).astype(np.int64)


class Tables:
    """Which cells hold ``least`` occurrences or more: one table for words and pairs, then one for each greater length."""

    def __init__(self, cells: int):
        self.cells, self.bits = cells, []

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        """False for phrases (rows of word hashes) of which a part is too rare."""
        n = hashes.shape[1]
        known = min(n, len(self.bits) + 1)
        table, out = self.bits[max(0, known - 2)], np.ones(len(hashes), bool)
        for k in range(n - known + 1):
            cell = _cells(hashes[:, k: k + known], self.cells)
            out &= (table[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return out

    def phrases(self, lang: str, vocabulary: pa.Array, ids: np.ndarray, most_words: int):
        """Phrases of a shard that may be frequent, by length: ``(word numbers, word hashes, counts)``."""
        h = _word_hashes(lang, vocabulary)
        known = self.may_be_frequent(h[:, None])
        known[0] = False
        ids = np.where(known[ids], ids, 0)
        ids = ids[np.append(True, (ids[1:] > 0) | (ids[:-1] > 0))]
        for phrase, count in shard_phrases(ids, most_words, lambda rows: self.may_be_frequent(h[rows])):
            yield phrase, h[phrase], count


def _shards_in(b: pa.RecordBatch):
    for lang, vocabulary, ids in zip(b.column("lang").to_pylist(), b.column("words"), b.column("ids"), strict=True):
        yield lang, vocabulary.values, np.frombuffer(ids.as_buffer(), "<u4").astype(np.int64)


def with_next_table(shard_rows: DataFrame, tables: Tables, least: int) -> Tables:
    """``tables`` and one more: for words and pairs if it has none yet, else for phrases with one word more."""
    cells, kind, width = tables.cells, np.min_scalar_type(least), min(tables.cells, PART_CELLS)
    shared = shard_rows.sparkSession.sparkContext.broadcast(tables)

    def counted(lang, vocabulary, ids):
        if shared.value.bits:
            *_, (_, hashes, count) = shared.value.phrases(lang, vocabulary, ids, len(shared.value.bits) + 2)
            return _cells(hashes, cells), count
        h = _word_hashes(lang, vocabulary)
        pair = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        found = np.concatenate([_cells(h[ids[ids > 0], None], cells), _cells(h[np.column_stack([ids[pair], ids[pair + 1]])], cells)])
        return found, np.ones(len(found), np.int64)

    def count(batches):
        for b in batches:
            for shard in _shards_in(b):
                found, n = counted(*shard)
                at, inverse = np.unique(found, return_inverse=True)
                n = np.minimum(np.bincount(inverse, n, len(at)), least).astype(kind)
                part = at // width
                edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(at))
                inner = (at % width).astype("<u2")
                spans = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]]), pa.array([inner[i:j].tobytes() for i, j in spans], pa.binary()),
                                                  pa.array([n[i:j].tobytes() for i, j in spans], pa.binary())], names=["part", "cells", "counts"])

    def add(batches):
        now, total = None, np.zeros(width, np.int64)

        def bits():
            return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(total >= least, bitorder="little").tobytes()])], names=["part", "bits"])

        for b in batches:
            for part, at, n in zip(b.column(0).to_pylist(), b.column(1), b.column(2), strict=True):
                if part != now:
                    if now is not None:
                        yield bits()
                    now, total = part, np.zeros(width, np.int64)
                total[np.frombuffer(at.as_buffer(), "<u2")] += np.frombuffer(n.as_buffer(), kind)
        if now is not None:
            yield bits()

    tasks = int(shard_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (shard_rows.mapInArrow(count, "part long, cells binary, counts binary").repartition(tasks, "part").sortWithinPartitions("part")
             .mapInArrow(add, "part long, bits binary").toArrow())
    table = np.zeros((cells // width, width // 8), np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"], strict=True):
        table[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    out = Tables(cells)
    out.bits = [*tables.bits, table.ravel()]
    return out


class Side:
    """A Burrows-Wheeler transform of word numbers, sorted by the first ``depth`` of each suffix."""

    def __init__(self, ids: np.ndarray, depth: int):
        bits = int(ids.max()).bit_length()
        following = [np.roll(ids, -k) for k in range(depth)]
        if bits * depth <= 63:
            key = following[0]
            for f in following[1:]:
                key = (key << bits) | f
            order = np.argsort(key)
        else:
            order = np.lexsort(following[::-1])
        before = ids[order - 1]
        # entries by the word before them: the place of an entry here is that of the suffix which begins with that word
        self.places = np.argsort(before, kind="stable")
        self.words = before[self.places]

    def extended(self, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """All intervals ``at: at + size`` with one more word: ``parent, word, at, size, smaller``.

        ``smaller`` counts the parent's entries with a smaller word, by which the interval of the other side moves.
        """
        owner = np.full(len(self.places), -1)
        filled = np.arange(size.sum()) + np.repeat(at - (np.cumsum(size) - size), size)
        owner[filled] = np.repeat(np.arange(len(at)), size)
        owner = owner[self.places]
        edges = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (self.words[1:] != self.words[:-1]))))
        count, parent = np.diff(edges, append=len(owner)), owner[edges]
        edges, count, parent = edges[parent >= 0], count[parent >= 0], parent[parent >= 0]
        order = np.argsort(parent, kind="stable")
        smaller = np.empty(len(order), np.int64)
        smaller[order] = np.cumsum(count[order]) - count[order] - (np.cumsum(size) - size)[parent[order]]
        return parent, self.words[edges], edges, count, smaller


def shard_phrases(ids: np.ndarray, most_words: int, wanted):
    """Phrases of 1 to ``most_words`` words as ``(word numbers, counts)`` for each length.

    ``wanted`` tells which of some phrases (rows of word numbers) to keep and extend. They grow to the left and to the right in turn.
    """
    depth = max(1, most_words - 1)
    sides = Side(ids, depth), Side(ids[::-1], depth)
    sizes = np.bincount(ids)
    begin = np.cumsum(sizes) - sizes
    word = np.flatnonzero(sizes[1:]) + 1
    phrase, size, at = word[:, None], sizes[word], [begin[word], begin[word]]
    yield phrase, size
    for n in range(2, most_words + 1):
        side = n % 2
        parent, word, new, count, smaller = sides[side].extended(at[side], size)
        real = np.flatnonzero(word > 0)
        word, before = word[real, None], phrase[parent[real]]
        phrase = np.concatenate([word, before] if side == 0 else [before, word], 1)
        good = wanted(phrase)
        phrase, real = phrase[good], real[good]
        other = at[1 - side][parent[real]] + smaller[real]
        at = [new[real], other] if side == 0 else [other, new[real]]
        size = count[real]
        yield phrase, size


def phrase_counts(shard_rows: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang, phrase, a`` of all words and phrases up to ``most_words`` words that occur ``least`` times or more."""
    total = shard_rows.agg(F.sum("n")).first()[0] or 0
    cells = 1 << 10
    while cells < min(MOST_CELLS, total // WORDS_PER_CELL):
        cells *= 2
    tables = Tables(cells)
    for _ in range(max(1, most_words - 2)):
        tables = with_next_table(shard_rows, tables, least)
    shared = shard_rows.sparkSession.sparkContext.broadcast(tables)

    def run(batches):
        for b in batches:
            for lang, vocabulary, ids in _shards_in(b):
                for phrase, _, count in shared.value.phrases(lang, vocabulary, ids, most_words):
                    for k in range(0, len(count), 100_000):
                        columns = [vocabulary.take(pa.array(c - 1)) for c in phrase[k: k + 100_000].T]
                        texts = pc.binary_join_element_wise(*columns, " ") if len(columns) > 1 else columns[0]
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(texts), pa.string()), texts, pa.array(count[k: k + 100_000])],
                                                         names=["lang", "phrase", "a"])

    return (shard_rows.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
            .where(F.col("a") >= least))


def collocations(docs: DataFrame, most_words: int = 4, least: int = 30, inside_percent: int = 80, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``most_words`` words without punctuation or a line break between them and occurs ``a`` times, at least
    ``least``. Of its cuts into two parts, which occur ``l`` and ``r`` times, the one with the lowest score
    2,000,000 a / (l + r), rounded down, counts. A phrase that a longer one contains in ``inside_percent`` per cent of its
    occurrences or more is left out. ``n`` is the number of words in the language.

    Rows without a language are ``und``; null and empty texts hold no words; repeated rows count each.
    """
    rows = materialize(shards(docs, lang_col, text_col, shard_words), "word-shards")
    frequent = materialize(phrase_counts(rows, most_words, least).withColumn("parts", F.split("phrase", " ")), "frequent-phrases")
    longer = frequent.where(F.size("parts") > 1).select("lang", "phrase", "a", "parts")

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    # a phrase that fills most of a shorter one does so in every phrase between the two, so one word more is enough to look at
    size = F.size("parts")
    around = (longer.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = longer.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))
    cuts = kept.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail"))
    known = frequent.select("lang", "phrase", "a")
    cuts = (cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = rows.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r", "n", "c.score")
