"""Near copies by 64-bit SimHash fingerprints, found with pigeonring filtering.

A fingerprint is laid out as a ring of ``SEGMENTS`` equal segments. When two of them
differ in at most ``budget`` bits, some segment begins a chain in which the first k
segments differ in at most k / ``SEGMENTS`` of the budget, for every k. The first
segments of such a chain are equal, so the fingerprints meet under that start and
those bits. Of the pairs that meet, most break the budget of a longer part of the
chain and are dropped before all their bits are compared.

Equal fingerprints are one from the start. Where too many different ones meet for
one task, the bits behind the equal segments are cut into blocks: as no more than
``budget`` blocks can differ, the fingerprints meet again under every choice of the
others. With enough blocks so few bits are left open that any group fits a task.
Each task returns its links as a forest, never as all pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.session import materialize

#: Segments of the ring, and the seed of the shingles' XXH64.
SEGMENTS, SEED = 16, 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 15
#: Fingerprints that one task compares under one key, and blocks tried in turn where more meet.
LARGEST_GROUP, BLOCKS = 4096, (5, 7, 11)


def fingerprint(text: str | None, n: int = 3) -> int:
    """Majority of each bit over the hashes of all ``n``-word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), min(n, len(words))
    total = len(words) - n + 1
    for at in range(0, total, COUNTED):
        part = words[at: at + COUNTED + n - 1]
        joined = b" ".join(part)
        ends = list(itertools.accumulate(len(w) + 1 for w in part))
        hashes = [xxhash.xxh64_intdigest(joined[a: b - 1], SEED) for a, b in zip([0, *ends], ends[n - 1:], strict=False)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print`` of every document, the fingerprint as a signed 64-bit integer."""

    def run(batches):
        for b in batches:
            found = np.fromiter((fingerprint(t.as_py(), n) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, print long")


def equal_segments(budget: int) -> int:
    """Segments at the start of a chain for which no difference is left in the budget."""
    return -(-SEGMENTS // budget) - 1 if budget else SEGMENTS


def chain_tests(budget: int) -> list[tuple[int, int]]:
    """``(bits below a part of the chain, differences it may have)``, the longest part for each number of differences."""
    longest = {SEGMENTS if d == budget else -(-SEGMENTS * (d + 1) // budget) - 1: d for d in range(1, budget + 1)}
    return [(64 // SEGMENTS * (SEGMENTS - k), d) for k, d in longest.items()]


class Group:
    """Fingerprints in one task, sorted by key, with what is linked already."""

    def __init__(self, turned: np.ndarray, budget: int):
        self.turned, self.tests, self.up = turned, chain_tests(budget), np.arange(len(turned))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.up[a], self.up[b]), np.maximum(self.up[a], self.up[b])
            open_ = low < high
            a, b = low[open_], high[open_]
            np.minimum.at(self.up, b, a)
            while (self.up[self.up] != self.up).any():
                self.up = self.up[self.up]

    def compare(self, last: np.ndarray) -> None:
        """Link all near fingerprints with the same key; ``last`` is the end of each one's key."""
        one, apart = np.flatnonzero(np.arange(len(last)) + 1 < last), 1
        while len(one):
            other = one + apart
            fresh = self.up[one] != self.up[other]
            a, b = one[fresh], other[fresh]
            for below, differences in self.tests:
                near = np.bitwise_count((self.turned[a] ^ self.turned[b]) >> np.uint64(below)) <= differences
                a, b = a[near], b[near]
            self.link(a, b)
            apart += 1
            one = one[one + apart < last[one]]


def _links(budget: int):
    """Links between the fingerprints of each key in rows sorted by key; a key's rows may span batches."""

    def linked(keys: np.ndarray, turned: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys))
        group = Group(turned, budget)
        group.compare(np.repeat(ends, np.diff(ends, prepend=0)))
        below = np.flatnonzero(group.up != np.arange(len(keys)))
        return pa.RecordBatch.from_arrays([pa.array(prints[below]), pa.array(prints[group.up[below]])], names=["a", "b"])

    def run(batches):
        held = None
        for b in batches:
            now = np.stack([c.to_numpy() for c in b.columns], 1)
            now = now if held is None else np.concatenate([held, now])
            # the last key may go on in the next batch
            same = (now[:, :3] == now[-1, :3]).all(1) if len(now) else np.zeros(0, bool)
            cut = len(now) - int(same.sum())
            if cut:
                yield linked(now[:cut, :3], now[:cut, 3].view(np.uint64), now[:cut, 4])
            held = now[cut:]
        if held is not None and len(held):
            yield linked(held[:, :3], held[:, 3].view(np.uint64), held[:, 4])

    return run


def _compared(rows: DataFrame, budget: int) -> DataFrame:
    """Links among rows ``start, choice, key, turned, print`` that agree in the first three."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["start", "choice", "key"]
    return (rows.repartition(tasks, *keys).sortWithinPartitions(*keys).select(*[F.col(k).cast("long") for k in keys], "turned", "print")
            .mapInArrow(_links(budget), "a long, b long"))


def _choices(blocks: int, bits: int, budget: int) -> list[int]:
    """Masks of all but ``budget`` of the ``blocks`` into which the lowest ``bits`` are cut."""
    edges = [round(k * bits / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(c) for c in itertools.combinations(parts, blocks - budget)]


def links(prints: DataFrame, budget: int = 3, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Links ``a, b`` that connect all of the different ``print`` values with at most ``budget`` differing bits."""
    width, equal = 64 // SEGMENTS, equal_segments(budget)
    below = 64 - width * equal

    def turned(start: int) -> Column:
        bits = width * start
        return F.shiftleft("print", bits).bitwiseOR(F.shiftrightunsigned("print", 64 - bits)) if bits else F.col("print")

    chains = F.array(*[F.struct(F.lit(k).alias("start"), turned(k).alias("turned")) for k in range(SEGMENTS)])
    rows = (prints.select("print", F.explode(chains).alias("c")).select(
        F.col("c.start"), F.lit(0).alias("choice"), F.shiftrightunsigned("c.turned", below).alias("key"), F.col("c.turned"), "print"))
    names = ["start", "choice", "key"]
    out = None
    for blocks in (*BLOCKS, None):
        if blocks is None:
            return out.union(_compared(rows, budget))
        crowded = materialize(rows.groupBy(*names).count().where(F.col("count") > largest_group).select(*names), "crowded-keys")
        if crowded.isEmpty():
            found = _compared(rows, budget)
            return found if out is None else out.union(found)
        found = _compared(rows.join(crowded, names, "left_anti"), budget)
        out = found if out is None else out.union(found)
        masks = F.array(*[F.lit(m) for m in _choices(blocks, below, budget)])
        open_bits = F.lit((1 << below) - 1)
        # the whole equal part stays in the key, next to the chosen blocks
        rows = (rows.join(crowded, names, "left_semi").select("start", "turned", "print").distinct()
                .select("start", F.posexplode(masks).alias("choice", "mask"), "turned", "print")
                .select("start", (F.col("choice") + 1000 * blocks).alias("choice"),
                        F.col("turned").bitwiseAND(F.col("mask").bitwiseOR(F.bitwise_not(open_bits))).alias("key"), "turned", "print"))


def near_copies(docs: DataFrame, n: int = 3, budget: int = 3, id_col: str = "doc_id", text_col: str = "text",
                largest_group: int = LARGEST_GROUP) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Fingerprints with at most ``budget`` (1 to 4) differing bits are linked, and the component is the smallest id that links
    reach. A text with fewer than ``n`` words has its whole sequence as one shingle. Texts without words and null texts
    have fingerprint zero, which is linked like any other. Rows without an id take part in links but name no component.
    """
    prints = materialize(with_fingerprints(docs, n, id_col, text_col), "fingerprints")
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    found = materialize(components(links(first.select("print"), budget, largest_group)), "fingerprint-components")
    nodes = first.join(found.withColumnRenamed("node", "print"), "print")
    least = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = nodes.join(least, "component").select("print", "component_id")
    alone = first.where("copies > 1").join(found, F.col("print") == F.col("node"), "left_anti").select("print", F.col("first").alias("component_id"))
    known = materialize(linked.union(alone), "fingerprint-classes")
    return prints.join(known, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))
