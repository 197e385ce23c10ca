"""Exact Jaccard self-join of documents as sets of word n-grams, in metric space.

Jaccard distance is a metric, so what is known about the distance of two sets to
a third - a pivot - bounds their own. The join uses that three times:

1. Single shingles are the first pivots. Each set lies nearest to its own
   shingles, and the rarest of them (by counts over all documents) is its home
   region. The threshold bounds how many shingles of one set another may lack,
   which gives the window of further regions that get a copy. Two linked sets
   always meet in one; sets that share no region are farther apart than allowed.
2. All regions with one central document become a cell around it. How many
   shingles a set has in each of some hash classes moves by no more than the
   number of shingles in which two sets differ, so those counts (the profile)
   drop members that have no possible partner before any set is sent to a cell.
   A larger set has more classes, or chance differences would drown in its size.
3. Inside a cell documents are pivots: members go to the Voronoi region of the
   nearest one and, within twice the allowed distance, to others; regions are
   joined recursively, and only pairs that no pivot separates are compared.

A cell that is too large for one task first links everybody near its centre.
Only the rest still needs comparing, in blocks, with itself and with the members
near enough to the edge.

Equal sets are one member from the start, and each cell returns its links as a
forest, never as all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.words import mixed, shingle_sets, slices, words
from vigil.session import materialize

#: Hash cells in which shingles are counted over all documents.
COUNT_CELLS = 1 << 20
#: Hash classes of the smallest profile, and shingles for each class of larger ones.
LEAST_CLASSES, CLASS_SHINGLES = 64, 8
#: Members of a cell that one task joins.
LARGEST_CELL = 1500
#: Bits of the table that tells which documents' sets are needed (1 MB).
NEEDED_BITS = 1 << 23
#: Members of a region that are compared without more pivots, and pivots of a larger one.
SMALL_REGION, PIVOTS = 24, 6


def _cell_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def profile(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each hash class, up to 255; the classes are a power of two that follows the set's size."""
    classes = LEAST_CLASSES
    while classes * CLASS_SHINGLES < len(shingles):
        classes *= 2
    return np.minimum(np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes), 255).astype(np.uint8)


def have_partner(profiles: list[np.ndarray], size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets could be linked to another one, judged by their profiles.

    Two profiles of different length are compared at the shorter one's classes, to which the longer one folds.
    """
    keep, width = np.zeros(len(size), bool), np.array([len(p) for p in profiles])
    for classes in np.unique(width):
        rows = np.flatnonzero(width >= classes)
        # a folded count may pass 255 where the unfolded one did not, so both stop there
        folded = np.stack([np.minimum(profiles[r].reshape(-1, classes).sum(0, dtype=np.int32), 255) for r in rows])
        for i in np.flatnonzero(width[rows] == classes):
            a, b = size[rows[i]], size[rows]
            near = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
            near[i] = False
            near = np.flatnonzero(near)
            differ = np.abs(folded[near] - folded[i]).sum(1)
            near = near[differ * (100 + percent) <= (100 - percent) * (a + b[near])]
            if len(near):
                keep[rows[i]] = True
                keep[rows[near]] = True
    return keep


def _batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def shingle_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many documents' shingles fall into each of ``COUNT_CELLS`` cells, over all texts (4 MB)."""
    parts = 64
    width = COUNT_CELLS // parts

    def count(batches):
        total = np.zeros(COUNT_CELLS, np.uint32)
        for b in batches:
            for _, _, raw, bounds in slices(b.column(0)):
                sets = shingle_sets(words(raw, bounds), n)
                total += np.bincount(_cell_of(np.concatenate(sets)), minlength=COUNT_CELLS).astype(np.uint32)
        yield _batch(pa.schema([("part", pa.int32()), ("counts", pa.binary())]),
                     [range(parts), [total[k * width: (k + 1) * width].astype("<u4").tobytes() for k in range(parts)]])

    def add(key, table):
        total = np.zeros(width, np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), "<u4")
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "total": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    rows = (texts.mapInArrow(count, "part int, counts binary")
            .groupBy("part").applyInArrow(add, "part int, total binary").orderBy("part").collect())
    return np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(r.total, "<u4") for r in rows)])


def described_sets(docs: DataFrame, n: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``doc_id, size, key1, key2, profile, pivots``: the set's identity, class counts and first pivots, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()),
                        ("profile", pa.binary()), ("pivots", pa.list_(pa.int64()))])

    def run(batches):
        common = shared.value
        for b in batches:
            ids = b.column(0).to_pylist()
            for at, to, raw, bounds in slices(b.column(1)):
                rows = []
                for doc_id, s in zip(ids[at:to], shingle_sets(words(raw, bounds), n), strict=True):
                    size = len(s)
                    least_common = -(-size * percent // 100)
                    first = s[np.argsort(common[_cell_of(s)], kind="stable")[: size - least_common + 1]] if size else s
                    keys = np.array([s.sum(dtype=np.uint64), mixed(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                    rows.append((doc_id, size, keys[0], keys[1], profile(s).tobytes(), first.view(np.int64)))
                yield _batch(schema, list(zip(*rows, strict=True)))

    return docs.mapInArrow(run, "doc_id long, size long, key1 long, key2 long, profile binary, pivots array<long>")


def cells(members: DataFrame) -> DataFrame:
    """``centre, doc_id`` of every document in the cells of the regions it has a copy in; regions of one are left out.

    The centre is the member to which the region's shingle is the rarest: one with few shingles of its own.
    """
    rows = members.select("doc_id", F.posexplode("pivots").alias("rank", "pivot"))
    order = F.shiftleft(F.col("rank").cast("long"), 31) + (F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1)))
    centres = rows.groupBy("pivot").agg(F.min_by("doc_id", order).alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    centres = materialize(centres, "region-centres")
    return materialize(rows.join(centres, "pivot").select("centre", "doc_id").distinct(), "cells")


def with_possible_partner(placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The rows ``centre, doc_id`` whose profile is near enough to that of another member of the cell."""

    def run(key, t):
        ids, size = t["doc_id"].to_numpy(), t["size"].to_numpy()
        keep = have_partner([np.frombuffer(p.as_buffer(), np.uint8) for p in t["profile"]], size, percent)
        return pa.table({"centre": pa.array([key[0].as_py()] * int(keep.sum()), pa.int64()), "doc_id": ids[keep]})

    rows = placed.join(members.select("doc_id", "size", "profile"), "doc_id")
    return rows.groupBy("centre").applyInArrow(run, "centre long, doc_id long")


class Region:
    """Sets in one task, with what is already linked."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.percent, self.far = ids, percent, 1 - percent / 100 + 1e-9
        self.size = np.array([len(s) for s in sets])
        self.sets, self.parent = sets, np.arange(len(ids))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def roots(self, members: np.ndarray) -> np.ndarray:
        up = self.parent[members]
        while (self.parent[up] != up).any():
            up = self.parent[up]
        return up

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Jaccard distance of each member to a pivot; those near enough are linked to it."""
        s, joined = self.sets[pivot], np.concatenate([self.sets[m] for m in members])
        at = np.minimum(np.searchsorted(s, joined), len(s) - 1)
        ends = np.cumsum(self.size[members])
        hits = np.concatenate(([0], np.cumsum(s[at] == joined)))
        common = hits[ends] - hits[ends - self.size[members]]
        union = self.size[members] + len(s) - common
        for m in members[100 * common >= self.percent * union]:
            a, b = self.root(int(m)), self.root(pivot)
            if a != b:
                self.parent[max(a, b)] = min(a, b)
        return 1 - common / union

    def join(self, members: np.ndarray, known: np.ndarray | None = None) -> None:
        """Link all members within the threshold; ``known`` has their distances to earlier pivots."""
        known = np.zeros((0, len(members))) if known is None else known
        if len(members) < 2 or len(set(self.roots(members).tolist())) == 1:
            return
        if len(members) > SMALL_REGION:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            to = np.stack([self.distances(int(p), members) for p in pivots])
            known, nearest = np.concatenate([known, to]), to.min(0)
            inside = to <= nearest + 2 * self.far
            if inside.sum() < 1.5 * len(members) and inside.sum(1).max() < 0.9 * len(members):
                for region in inside:
                    self.join(members[region], known[:, region])
                return
        for i in range(len(members) - 1):
            rest = np.arange(i + 1, len(members))
            near = (np.abs(known[:, rest] - known[:, [i]]) <= self.far).all(0) if len(known) else np.ones(len(rest), bool)
            a, b = self.size[members[i]], self.size[members[rest]]
            near &= 100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)
            rest = members[rest[near]]
            rest = rest[self.roots(rest) != self.root(int(members[i]))]
            if len(rest):
                self.distances(int(members[i]), rest)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        up = self.roots(np.arange(len(self.ids)))
        own = up == np.arange(len(up))
        return self.ids[~own], self.ids[up[~own]]


def _join_cell(percent: int):
    def run(t):
        region = Region(t["doc_id"].to_numpy(), [np.frombuffer(x.as_buffer(), "<u8") for x in t["shingles"]], percent)
        region.join(np.argsort(region.size, kind="stable"))
        return pa.table(dict(zip("ab", region.links(), strict=True)))

    return run


def needed_sets(docs: DataFrame, needed: DataFrame, n: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``needed`` and a few more, read again from the texts without a shuffle."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(NEEDED_BITS))
    rows = (needed.select(bit.alias("bit")).distinct().groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).collect())
    table = np.zeros(NEEDED_BITS // 64, np.int64)
    table[[r.word for r in rows]] = [r.mask for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for b in batches:
            at = b.column(2).to_numpy()
            b = b.filter(pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1))
            ids = b.column(0).to_pylist()
            for first, to, raw, bounds in slices(b.column(1)):
                yield _batch(pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())]),
                             [ids[first:to], [s.tobytes() for s in shingle_sets(words(raw, bounds), n)]])

    return docs.select("doc_id", "text", bit.alias("bit")).mapInArrow(run, "doc_id long, shingles binary")


def _large_cells(rows: DataFrame, percent: int, largest: int) -> tuple[DataFrame, DataFrame]:
    """Links of large cells to their centres, and what is left to compare as rows with smaller cells' keys."""
    far = 1 - percent / 100
    centre = rows.where("doc_id = centre").select("centre", F.col("shingles").alias("middle")).dropDuplicates(["centre"])

    def measure(batches):
        for b in batches:
            gaps = []
            for s, m in zip(b.column("shingles"), b.column("middle"), strict=True):
                s, m = np.frombuffer(s.as_buffer(), "<u8"), np.frombuffer(m.as_buffer(), "<u8")
                common = len(np.intersect1d(s, m, assume_unique=True))
                union = len(s) + len(m) - common
                gaps.append(1 - common / union if 100 * common < percent * union else min(far, 1 - common / union))
            yield pa.RecordBatch.from_arrays([b.column("centre"), b.column("doc_id"), b.column("shingles"), pa.array(gaps, pa.float64())],
                                             names=["centre", "doc_id", "shingles", "gap"])

    measured = materialize(rows.join(centre, "centre").mapInArrow(measure, "centre long, doc_id long, shingles binary, gap double"), "large-cells")
    links = measured.where(F.col("gap") <= far).select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    outside = F.col("gap") > far
    edge = measured.where(outside).groupBy("centre").agg(F.min("gap").alias("edge"), F.ceil(F.count("*") / (largest / 2)).alias("outer"))
    left = measured.join(edge, "centre").where(F.col("gap") >= F.col("edge") - far - 1e-9)
    inner = left.where(~outside).groupBy("centre").agg(F.ceil(F.count("*") / (largest / 2)).alias("inner"))
    left = left.join(inner, "centre", "left").withColumn("inner", F.coalesce("inner", F.lit(0)))
    block = F.pmod(F.xxhash64("doc_id"), F.when(outside, F.col("outer")).otherwise(F.col("inner")))
    left = left.withColumn("block", block)
    others = F.sequence(F.lit(0).cast("long"), F.col("outer") - 1)
    with_outer = F.transform(others, lambda j: F.struct(F.when(outside, F.least("block", j)).otherwise(j).alias("i"),
                                                        F.when(outside, F.greatest("block", j)).otherwise(-1 - F.col("block")).alias("j")))
    with_inner = F.when(outside & (F.col("inner") > 0), F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("inner") - 1, F.lit(0))),
                        lambda j: F.struct(F.col("block").alias("i"), (-1 - j).alias("j")))).otherwise(F.array().cast("array<struct<i:bigint,j:bigint>>"))
    return links, left.select("centre", "doc_id", "shingles", F.explode(F.concat(with_outer, with_inner)).alias("pair")).select(
        "centre", "pair.i", "pair.j", "doc_id", "shingles")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                largest_cell: int = LARGEST_CELL) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their shingles in common are at least ``percent`` of those in either; the component is
    the smallest id that links reach. A text with fewer than ``n`` words has its whole sequence as one shingle. Null texts
    and texts without words have no shingle and no link. Rows with one id count as one document in components.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = shingle_counts(docs.select("text"), n)
    if not len(counts):
        counts = np.zeros(COUNT_CELLS, np.uint32)
    described = materialize(described_sets(docs, n, percent, counts), "described-sets")
    same = ["size", "key1", "key2"]
    equal = materialize(described.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "equal-sets")
    repeated = described.join(equal.select(*same, "first"), same, "left")
    members = repeated.where("size > 0 and (first is null or first = doc_id)").select("doc_id", "size", "profile", "pivots")
    placed = cells(members)
    large = materialize(placed.groupBy("centre").count().where(F.col("count") > largest_cell).select("centre"), "large-cell-names")
    small = with_possible_partner(placed.join(large, "centre", "left_anti"), described.select("doc_id", "size", "profile"), percent)
    wanted = materialize(small.withColumn("large", F.lit(False)).union(placed.join(large, "centre", "left_semi").select(
        "centre", "doc_id", F.lit(True))).distinct(), "cells-to-join")
    rows = wanted.join(needed_sets(docs, wanted.select("doc_id"), n), "doc_id")
    pairs = rows.where("not large").groupBy("centre").applyInArrow(_join_cell(percent), "a long, b long")
    if large.count():
        links, blocks = _large_cells(rows.where("large").select("centre", "doc_id", "shingles"), percent, largest_cell)
        pairs = pairs.union(links).union(blocks.groupBy("centre", "i", "j").applyInArrow(_join_cell(percent), "a long, b long"))
    found = materialize(components(pairs), "components")
    first = F.coalesce("first", "doc_id")
    return (repeated.select("doc_id", F.col("size").alias("n_shingles"), first.alias("node")).join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies, and of each component the one with the smallest id, with all columns."""
    found = near_copies(docs, n, percent, id_col, text_col)
    dropped = materialize(found.where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped")).distinct(), "near-copies")
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
