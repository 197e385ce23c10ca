"""Passages that several documents share, found with a sparse suffix array.

A full suffix array has an entry for every word. This one keeps only suffixes at
positions that the content selects: of any ``WINDOW`` neighbouring runs of
``ANCHOR`` words the one with the smallest hash. Equal passages of at least
``ANCHOR + WINDOW - 1`` words therefore keep a suffix at the same place in each.

Suffixes whose first words no other document has are dropped early, by a bounded
bit table that every task gets. The rest is sorted by the words that follow and,
among equals, by those before; ties are broken by document, so that a passage in
a third of all documents still spreads over tasks. Neighbours in that order are
compared and their match is extended to the right and to the left. As long
passages keep a suffix every few words, a bounded stretch on either side is all
that an entry carries.

The longest match of an entry need not be with a neighbour. Where neighbours leave
it open, each run of ``LEAST`` words around the anchor is looked up among all
entries with that anchor. Anchors at the ends of a task's range can go on in other
tasks; their runs are counted over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.words import mixed, ngrams, slices, words
from vigil.session import materialize

#: Words of an anchor, and neighbouring anchors of which the smallest stays: passages from 50 words on are found.
ANCHOR, WINDOW = 25, 26
LEAST = ANCHOR + WINDOW - 1
#: Words on either side of an anchor that an entry carries.
SIDE = 25
#: Bits of the table of shared anchors (8 MB), and entries that one task sorts and compares.
TABLE_BITS, TASK_ENTRIES = 1 << 26, 150_000
ENTRY = "key long, after binary, before binary, doc_id long, at int"
_ENTRY = pa.schema([("key", pa.int64()), ("after", pa.binary()), ("before", pa.binary()), ("doc_id", pa.int64()), ("at", pa.int32())])
#: Matches have no ``run``; runs that other tasks may hold have no ``other``, and no ``start`` where they are matched already.
MATCH_OR_RUN = "doc_id long, start int, end int, other long, run long"
_MATCH_OR_RUN = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("other", pa.int64()), ("run", pa.int64())])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _sliding(x: np.ndarray, width: int, smaller) -> np.ndarray:
    """``smaller`` over every ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = smaller(x[:-step], x[step:])
        have += step
    return x


def anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions in a slice's words and the hash of the ``ANCHOR`` words from there on."""
    grams = ngrams(hashes, ANCHOR)
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64), grams[:0]
    grams |= np.uint64(1)
    least = _sliding(grams, WINDOW, np.minimum)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least[text[: len(least)] != text[ANCHOR + WINDOW - 2:]] = 0  # windows across two texts choose nothing
    edge = np.zeros(WINDOW - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), WINDOW, np.maximum) == grams)
    return at, grams[at]


def shared_anchors(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The bit table of anchors that at least two documents have, and how often those occur."""
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64())])

    def run(batches):
        for b in batches:
            ids = b.column(0).fill_null(-1).to_numpy()
            for a, _, raw, bounds in slices(b.column(1)):
                w = words(raw, bounds)
                at, keys = anchors(w.hashes, w.first)
                owner = ids[a + np.searchsorted(w.first, at, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owner)], schema=schema)

    keys = docs.mapInArrow(run, "key long, doc_id long").groupBy("key").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    bit = F.shiftrightunsigned("key", 64 - TABLE_BITS.bit_length() + 1)
    rows = (keys.select(bit.alias("bit"), "n").groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask"), F.sum("n").alias("n")).toArrow())
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[rows["word"].to_numpy()] = rows["mask"].to_numpy()
    return table, sum(rows["n"].to_pylist())


def entries(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Suffixes that start with an anchor in ``table``, with the words around it as 32-bit hashes (0 past either end)."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    shift = np.uint64(64 - TABLE_BITS.bit_length() + 1)

    def run(batches):
        for b in batches:
            ids = b.column(0).fill_null(-1).to_numpy()
            for a, _, raw, bounds in slices(b.column(1)):
                w = words(raw, bounds)
                at, keys = anchors(w.hashes, w.first)
                bit = (keys >> shift).astype(np.int64)
                kept = (shared.value[bit >> 6] >> (bit & 63)) & 1 == 1
                at, keys = at[kept], keys[kept]
                text = np.searchsorted(w.first, at, "right") - 1
                begin, end = w.first[text], w.first[text + 1]
                small = (w.hashes >> np.uint64(32)).astype("<u4") | np.uint32(1)
                for k in range(0, len(at), 20_000):
                    part = slice(k, k + 20_000)
                    sides = []
                    for offsets in (ANCHOR + np.arange(SIDE), -1 - np.arange(SIDE)):
                        place = at[part, None] + offsets
                        inside = (place >= begin[part, None]) & (place < end[part, None])
                        sides.append(np.where(inside, small[np.clip(place, 0, len(small) - 1)], 0).astype(">u4"))
                    after, before = ([x.tobytes() for x in side] for side in sides)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(after, pa.binary()), pa.array(before, pa.binary()),
                                                      pa.array(ids[a + text[part]]), pa.array((at[part] - begin[part]).astype(np.int32))], schema=_ENTRY)

    return docs.mapInArrow(run, ENTRY)


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(1)


def _runs(key: np.ndarray, after: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every run of ``LEAST`` words that holds the anchor: words before it, entries that have such a run, and its hashes."""
    sums = []
    for side in (after, before):
        total = np.zeros((len(key), SIDE + 1), np.uint64)
        for k in range(SIDE):
            total[:, k + 1] = (total[:, k] + side[:, k]) * _FACTOR
        sums.append(total)
    for left in range(LEAST - ANCHOR + 1):
        right = LEAST - ANCHOR - left
        whole = np.flatnonzero((after[:, right - 1] != 0 if right else True) & (before[:, left - 1] != 0 if left else np.ones(len(key), bool)))
        yield left, whole, mixed(mixed(key[whole].view(np.uint64) + sums[0][whole, right]) + sums[1][whole, left] + np.uint64(left))


def matches(t: pa.Table, ranged: bool) -> pa.Table:
    """What entries of different documents share, from the least length on, and the runs that other tasks may hold if ``ranged``.

    All matches of an entry hold its anchor, so their union is one stretch and one row.
    """
    key, doc, at = (t[c].to_numpy() for c in ("key", "doc_id", "at"))
    after, before = (np.frombuffer(b"".join(t[c].to_pylist()), ">u4").reshape(len(t), SIDE) for c in ("after", "before"))
    start, end, partner = np.full(len(t), np.iinfo(np.int32).max), np.zeros(len(t), np.int64), np.full(len(t), np.iinfo(np.int64).max)
    # the order of the words behind, then of those before: either may hold the best partner next to an entry
    for first, then in ((t["after"], t["before"]), (t["before"], t["after"])):
        order = pc.sort_indices(pa.table({"k": t["key"], "x": first, "y": then, "d": t["doc_id"], "a": t["at"]}),
                                        sort_keys=[(c, "ascending") for c in "kxyda"]).to_numpy()
        k, d = key[order], doc[order]
        new = np.flatnonzero(np.concatenate(([True], (k[1:] != k[:-1]) | (d[1:] != d[:-1]), [True])))
        run = np.repeat(np.arange(len(new) - 1), np.diff(new))
        for other in (new[run] - 1, new[run + 1]):
            real = (other >= 0) & (other < len(k))
            real[real] = k[other[real]] == k[real]
            i, j = order[real], order[other[real]]
            right, left = _equal_words(after[i], after[j]), _equal_words(before[i], before[j])
            long = left + right + ANCHOR >= LEAST
            i, j, left, right = i[long], j[long], left[long], right[long]
            start[i] = np.minimum(start[i], at[i] - left)
            end[i] = np.maximum(end[i], at[i] + ANCHOR + right)
            partner[i] = np.minimum(partner[i], doc[j])
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    at_edge = ((key == key.min()) | (key == key.max())) & ranged
    unsure = (start > at - SIDE) | (end < at + ANCHOR + SIDE)
    # two entries are neighbours, so that their comparison decides
    chosen = np.flatnonzero(at_edge | (np.bincount(group, unsure)[group] > 0) & (size[group] > 2))
    chosen = chosen[np.argsort(doc[chosen], kind="stable")]
    found = []
    for left, whole, run in _runs(key[chosen], after[chosen].astype(np.uint64), before[chosen].astype(np.uint64)):
        if not len(whole):
            continue
        order = np.argsort(run, kind="stable")
        i, run = chosen[whole[order]], run[order]
        first = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
        length = np.diff(np.append(first, len(run)))
        low, high = doc[i[first]], doc[i[first + length - 1]]
        shared = np.repeat(low < high, length)
        j, other = i[shared], np.where(doc[i] == np.repeat(low, length), np.repeat(high, length), np.repeat(low, length))[shared]
        start[j] = np.minimum(start[j], at[j] - left)
        end[j] = np.maximum(end[j], at[j] - left + LEAST)
        partner[j] = np.minimum(partner[j], other)
        alone, both = ~shared & at_edge[i], first[(low < high) & at_edge[i[first]]]
        found.append((doc[i[alone]], at[i[alone]] - left, run[alone], np.ones(alone.sum(), bool)))
        for ends in (low, high):
            found.append((ends[np.searchsorted(first, both)], np.zeros(len(both), np.int64), run[both], np.zeros(len(both), bool)))
    hit = end > 0
    out = [pa.table([doc[hit], start[hit], end[hit], partner[hit], pa.nulls(hit.sum(), pa.int64())], names=_MATCH_OR_RUN.names).cast(_MATCH_OR_RUN)]
    if ranged and found:
        docs, begin, run, is_open = map(np.concatenate, zip(*found, strict=True))
        none = pa.nulls(len(docs), pa.int32())
        out.append(pa.table([pa.array(docs), pa.array(begin, pa.int32(), mask=~is_open), none, none.cast(pa.int64()), run.view(np.int64)], schema=_MATCH_OR_RUN))
    return pa.concat_tables(out)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of a document that other documents hold too: ``doc_id, start_word, end_word, n_words, other_doc_id``.

    Words are separated by white space and compared without regard to the case of A-Z. Each stretch is the union of its
    matches of at least 50 words; ``other_doc_id`` is the smallest document that was matched. What repeats inside one
    document only is not reported. Null, empty and short texts have no row; rows with one id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    table, size = shared_anchors(docs)
    suffixes, tasks = entries(docs, table), 1 + size // TASK_ENTRIES
    order = ["key", "after", "before", "doc_id", "at"]

    def compare(batches):
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from matches(pa.Table.from_batches(rows), tasks > 1).to_batches()

    ranged = (suffixes.repartitionByRange(tasks, *order) if tasks > 1 else suffixes.coalesce(1)).sortWithinPartitions(*order)
    compared = materialize(ranged.mapInArrow(compare, MATCH_OR_RUN), "suffix-matches")
    runs = compared.where("run is not null")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    across = runs.where("start is not null").join(shared, "run").select(
        "doc_id", "start", (F.col("start") + LEAST).alias("end"), F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"))
    found = compared.where("run is null").select("doc_id", "start", "end", "other").union(across).distinct()
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("opens", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("stretch", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "stretch").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other_doc_id"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id"))
