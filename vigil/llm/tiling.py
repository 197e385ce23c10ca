"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when tiles - runs of at least
``LEAST_TILE`` words that both share, each word used once - cover enough of the
item. Tiles may come in any order, so a passage whose sentences were moved
around is still caught.

Documents are joined with the benchmark on shared word runs (the seeds), which
happens against one bounded block of the benchmark at a time: the block goes to
every task and no document is shuffled. A pair whose seeds cannot reach the
threshold is dropped; for the others, running Karp-Rabin matching marks the
longest unmarked common runs, again and again with shorter runs, and the marked
share of the item decides. Only tiles that lie near each other in the document
count together, and a few common words are never enough: a short item has to be
there whole. An item too short for any tile is found where it is all that a
document says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import mixed, ngrams, slices, words

#: Words of the shortest tile, and the share of an item's words that tiles must cover.
LEAST_TILE, LEAST_COVER = 5, 0.4
#: Words that tiles must cover at least (all words of a shorter item), and the longest stretch of a document, in lengths of
#: the item, whose tiles count together.
LEAST_WORDS, STRETCH = 8, 3
#: Bytes of benchmark text (by its sum) that one block may hold.
BLOCK_BYTES = 8 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _windows(hashes: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of the unmarked runs of ``size`` words, and where they start."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up = np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, _FACTOR))))
    down = np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, _INVERSE))))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * up[:n])))
    taken = np.concatenate(([0], np.cumsum(~free)))
    at = np.flatnonzero(taken[size:] == taken[:-size])
    return mixed((sums[at + size] - sums[at]) * down[at]), at


def _longest_common(item: np.ndarray, text: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, least: int, most: int) -> int:
    """Length of the longest unmarked run, up to ``most`` words, that both sequences have; 0 when it is under ``least``."""
    low, high = least - 1, most
    while low < high:
        size = (low + high + 1) // 2
        if len(np.intersect1d(_windows(item, free_a, size)[0], _windows(text, free_b, size)[0])):
            low = size
        else:
            high = size - 1
    return low if low >= least else 0


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: ``(start in item, start in text, length)`` of each tile.

    Each round marks the longest runs that are left, from the front. Of the places in the text that hold a run, the first
    free one is taken and those before it are never looked at again, so repeated words do not multiply the work.
    """
    free_a, free_b = np.ones(len(item), bool), np.ones(len(text), bool)
    out: list[tuple[int, int, int]] = []
    size = min(len(item), len(text))
    while size := _longest_common(item, text, free_a, free_b, least, size):
        ha, at_a = _windows(item, free_a, size)
        hb, at_b = _windows(text, free_b, size)
        order = np.argsort(hb, kind="stable")
        lo, hi = np.searchsorted(hb[order], ha, "left"), np.searchsorted(hb[order], ha, "right")
        places, following = at_b[order], {}
        for k in np.flatnonzero(hi > lo).tolist():
            i, p = int(at_a[k]), following.get(lo[k], int(lo[k]))
            # tiles of one round are equally long, so one that overlaps a run covers one of its ends
            if free_a[i] and free_a[i + size - 1]:
                while p < hi[k] and not (free_b[places[p]] and free_b[places[p] + size - 1]):
                    p += 1
                if p < hi[k]:
                    j = int(places[p])
                    free_a[i: i + size] = free_b[j: j + size] = False
                    out.append((i, j, size))
                following[lo[k]] = p
    return out


class Block:
    """Benchmark items as word hashes, with an index from each seed to the items that hold it."""

    def __init__(self, ids: list, texts: list[str], seed: int = LEAST_TILE):
        self.ids, self.items, seeds, owners, places = [], [], [], [], []
        self.whole: dict[bytes, list[int]] = {}  # items without a seed, by their words
        for item_id, text in zip(ids, texts, strict=True):
            for _, _, raw, bounds in slices(pa.array([text], pa.large_string())):
                h = words(raw, bounds).hashes
                if len(h):
                    if len(h) < seed:
                        self.whole.setdefault(h.tobytes(), []).append(len(self.ids))
                    g = ngrams(h, seed)
                    seeds.append(g)
                    owners.append(np.full(len(g), len(self.ids)))
                    places.append(np.arange(len(g)))
                    self.ids.append(item_id)
                    self.items.append(h)
        joined = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.seeds = joined[order]
        self.owners = np.concatenate(owners)[order] if seeds else np.zeros(0, np.int64)
        self.places = np.concatenate(places)[order] if seeds else np.zeros(0, np.int64)
        self.seed = seed

    def matches(self, column: pa.Array, least_cover: float) -> Iterator[tuple[int, int, float, int, int]]:
        """``(row, item, share covered, tiles, longest tile)`` of each contaminated text in a column."""
        for at, _, raw, bounds in slices(column):
            w = words(raw, bounds)
            if self.whole:
                n = np.diff(w.first)
                for r in np.flatnonzero((n > 0) & (n < self.seed)).tolist():
                    for item in self.whole.get(w.hashes[w.first[r]: w.first[r + 1]].tobytes(), []):
                        yield at + r, item, 1.0, 1, int(n[r])
            if not len(self.seeds):
                continue
            grams = ngrams(w.hashes, self.seed)
            lo = np.searchsorted(self.seeds, grams)
            hits = np.flatnonzero(self.seeds[np.minimum(lo, len(self.seeds) - 1)] == grams)
            row = np.searchsorted(w.first, hits, "right") - 1
            inside = hits + self.seed <= w.first[row + 1]
            hits, row = hits[inside], row[inside]
            for r in np.unique(row):
                mine = hits[row == r]
                yield from self._tiled(int(at + r), w.hashes, mine, grams[mine], int(w.first[r]), int(w.first[r + 1]), least_cover)

    def _tiled(self, row, hashes, hits, grams, begin, end, least_cover):
        distinct = np.unique(grams)
        lo, hi = np.searchsorted(self.seeds, distinct, "left"), np.searchsorted(self.seeds, distinct, "right")
        index = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi, strict=True)])
        for item in np.unique(self.owners[index]):
            h = self.items[item]
            could = np.zeros(len(h), bool)
            mine = index[self.owners[index] == item]
            places, need = self.places[mine], max(least_cover * len(h), min(len(h), LEAST_WORDS))
            for k in range(self.seed):
                could[places + k] = True
            if could.sum() >= need:
                found = self._best_stretch(h, hashes[begin:end], hits[np.isin(grams, self.seeds[mine])] - begin, need)
                if found:
                    yield row, item, sum(found) / len(h), len(found), max(found)

    def _best_stretch(self, item, text, hits, need) -> list[int]:
        """Lengths of the tiles in the stretch of a text that covers most of an item; none when no stretch covers ``need`` words."""
        last = np.searchsorted(hits, hits + STRETCH * len(item) - self.seed, "right")
        words_to = np.cumsum(np.minimum(self.seed, np.diff(hits, prepend=hits[0] - self.seed)))
        most = np.minimum(len(item), words_to[last - 1] - words_to + self.seed)
        # a stretch that ends where the one before it does holds nothing new
        starts = np.flatnonzero((np.diff(last, prepend=0) > 0) & (most >= need))
        best, seen = [], set()
        for k in starts[np.argsort(-most[starts], kind="stable")].tolist():
            if most[k] <= sum(best):
                break
            near = np.unique(hits[k: last[k], None] + np.arange(self.seed))
            # between the parts goes a word that no item has, so that no tile crosses what was left out
            part = np.insert(text[near], np.flatnonzero(np.diff(near) > 1) + 1, 0)
            if part.tobytes() not in seen:
                seen.add(part.tobytes())
                found = [t[2] for t in tiles(item, part, self.seed)]
                if sum(found) >= max(need, sum(best) + 1):
                    best = found
        return best


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[Block]:
    """The benchmark in blocks of bounded size, without null texts."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(id_col, text_col).distinct()
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(n)) == k).collect()
        yield Block([r[0] for r in rows], [r[1] for r in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame, least_cover: float = LEAST_COVER,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs ``doc_id, item_id, cover, tiles, longest_tile`` of contaminated documents; clean documents have no row.

    Null and empty texts are clean. Repeated rows give repeated pairs. Either table may be empty.
    """
    spark, out = docs.sparkSession, None
    schema = "doc_id long, item_id long, cover double, tiles int, longest_tile int"
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            for b in batches:
                found = list(shared.value.matches(b.column(1), least_cover))
                ids = b.column(0).to_pylist()
                rows = [(ids[r], shared.value.ids[i], c, t, n) for r, i, c, t, n in found]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     names=["doc_id", "item_id", "cover", "tiles", "longest_tile"])

        part = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)
        out = part if out is None else out.unionByName(part)
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least_cover: float = LEAST_COVER, text_col: str = "text") -> DataFrame:
    """The clean documents with all their columns, in one pass for each block of the benchmark and without a shuffle."""
    for block in benchmark_blocks(benchmark):
        shared, at = docs.sparkSession.sparkContext.broadcast(block), docs.columns.index(text_col)

        def run(batches, shared=shared, at=at):
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                keep[[m[0] for m in shared.value.matches(b.column(at), least_cover)]] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
