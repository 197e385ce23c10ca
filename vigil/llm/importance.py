"""Drawing the documents that look most like a target corpus.

Every text is described by its word runs, hashed into a fixed number of buckets.
A bucket's gain says how much more frequent it is in the target than in the
documents; a document's weight is the sum of its gains. Gumbel noise, fixed by a
seed and the document's id, turns the highest scores into a weighted draw without
replacement.

Buckets come from the CRC-32 of each run's UTF-8 bytes. That checksum is linear
over XOR: a byte's share in it depends only on the byte and on its distance from the
end. One table holds those shares, so the checksums of all runs in a batch are one
XOR reduction over their bytes, plus a constant for each length. Runs longer than
the table are reduced in blocks, and neighbouring blocks are folded pairwise.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.words import slices
from vigil.session import materialize

#: Distances from the end for which the shares of a byte are tabulated; the bytes of one block.
BLOCK = 64
#: Bytes of word runs whose checksums are taken at once.
REDUCED_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _byte_shares() -> np.ndarray:
    """``[distance from the end, byte]``: what the byte adds to a checksum."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    shares = [one]
    for _ in range(BLOCK - 1):
        shares.append(one[shares[-1] & 255] ^ (shares[-1] >> 8))
    return np.stack(shares)


_SHARES = _byte_shares()
_EMPTY = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _moved(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Checksum shares as they are with more bytes behind them; ``table[k]`` moves their k-th byte."""
    return table[0][sums & 255] ^ table[1][(sums >> 8) & 255] ^ table[2][(sums >> 16) & 255] ^ table[3][sums >> 24]


def _folded(blocks: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One share for each run from those of its blocks, ``blocks[first: first + count]``."""
    out = np.zeros(len(first), np.uint32)
    width = 1 << np.ceil(np.log2(count)).astype(np.int64)
    for w in np.unique(width):
        runs = np.flatnonzero(width == w)
        owner = np.repeat(np.arange(len(runs)), count[runs])
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count[runs]) - count[runs], count[runs])
        square = np.zeros((len(runs), w), np.uint32)
        square[owner, inner + np.repeat(w - count[runs], count[runs])] = blocks[first[runs][owner] + inner]
        table = _SHARES[BLOCK - 1: BLOCK - 5: -1]
        while square.shape[1] > 1:
            square = _moved(square[:, ::2], table) ^ square[:, 1::2]
            table = _moved(table, table)
        out[runs] = square[:, 0]
    return out


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:end]``; no span may be empty."""
    out = np.zeros(len(starts), np.uint32)
    at = 0
    done = np.cumsum(ends - starts)
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + REDUCED_BYTES, "right")))
        length = ends[at:to] - starts[at:to]
        count = -(-length // BLOCK)
        last = np.cumsum(count)
        # blocks are counted from the end, so only the first one of a run can be short
        size = np.full(last[-1], BLOCK)
        size[last - count] = length - BLOCK * (count - 1)
        begin = np.cumsum(size) - size
        inner = np.arange(length.sum()) - np.repeat(begin, size)
        place = np.arange(length.sum()) + np.repeat(starts[at:to] - (np.cumsum(length) - length), length)
        blocks = np.bitwise_xor.reduceat(_SHARES[np.repeat(size, size) - 1 - inner, data[place]], begin)
        out[at:to] = blocks[last - 1]
        long = np.flatnonzero(count > 1)
        if len(long):
            out[at + long] = _folded(blocks, (last - count)[long], count[long])
        kinds, kind = np.unique(length, return_inverse=True)
        out[at:to] ^= np.array([_EMPTY[n] if n <= BLOCK else zlib.crc32(bytes(n)) for n in kinds.tolist()], np.uint32)[kind]
        at = to
    return out


def word_runs(raw: np.ndarray, bounds: np.ndarray, most_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, text, words)``: all runs of 1 to ``most_words`` words with one space between, and words for each text."""
    texts = len(bounds) - 1
    if not len(raw):
        none = np.zeros(0, np.int64)
        return raw, none, none, none, np.zeros(texts, np.int64)
    raw = _LOWER[raw]
    inside = _IN_WORD[raw]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(raw))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    kept = np.append(inside, False)
    kept[ends] = True  # one separator behind each word
    place = np.cumsum(kept) - kept
    data = np.where(inside, raw, 32).astype(np.uint8)[kept[:-1]]
    first = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(texts), np.diff(first))
    begin, stop = place[starts], place[starts] + ends - starts
    runs = [(begin[: len(begin) - n + 1][same], stop[n - 1:][same], text[n - 1:][same])
            for n in range(1, most_words + 1) for same in [text[: len(text) - n + 1] == text[n - 1:]] if len(text) >= n]
    return data, *(np.concatenate([r[k] for r in runs]) if runs else np.zeros(0, np.int64) for k in range(3)), np.diff(first)


def bucket_counts(texts: DataFrame, buckets: int, most_words: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for _, _, raw, bounds in slices(b.column(0)):
                data, starts, ends, _, _ = word_runs(raw, bounds, most_words)
                total += np.bincount(checksums(data, starts, ends) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "runs"])

    rows = texts.mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["runs"].to_numpy()
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its smoothed share in the target over that in the documents."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, most_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; no text is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def run(batches):
        for b in batches:
            for at, to, raw, bounds in slices(b.column(1)):
                data, starts, ends, text, n_words = word_runs(raw, bounds, most_words)
                found = shared.value[checksums(data, starts, ends) % len(shared.value)]
                total = np.concatenate(([0], np.cumsum(found[np.argsort(text, kind="stable")])))
                last = np.cumsum(np.bincount(text, minlength=to - at))
                weight = total[last] - total[np.concatenate(([0], last[:-1]))]
                yield pa.RecordBatch.from_arrays([b.column(0)[at:to], pa.array(n_words), pa.array(np.bincount(text, minlength=to - at)),
                                                  pa.array(weight)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most_words: int = 1, buckets: int = 10_000,
              seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn: those with the highest scores,
    which ``rank`` counts from 1, smaller ids first among equals. All others have no rank. Words are runs of letters,
    digits and non-ASCII characters. A null text has none. A row without an id draws its noise as if its id were empty
    text and comes first among equals; repeated rows are drawn each. Without a target text all target counts are zero.
    """
    gain = gains(bucket_counts(docs.select(text_col), buckets, most_words), bucket_counts(target.select(text_col), buckets, most_words))
    rows = materialize(weighted(docs, gain, most_words, id_col, text_col), "importance-weights")
    drawn = rows.where(F.col("n_words") >= least_words).count() * percent // 100
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = rows.withColumn("score", (F.col("weight") + noise).cast("long"))
    # one global order without one global task: sorted ranges are numbered on their own, then moved by the rows before them
    order = [(F.col("n_words") < least_words).asc(), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    ordered = materialize(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "importance-order")
    ordered = ordered.withColumn("range", F.shiftright("place", 33))
    sizes = ordered.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(F.broadcast(before), "range").select(
        "doc_id", "n_features", "weight", "score", F.when((F.col("n_words") >= least_words) & (rank <= drawn), rank).alias("rank"))
