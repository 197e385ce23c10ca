"""Weighted draws towards a target corpus, compared with a plain version."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from vigil.llm import importance


def runs(text, most):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i: i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)], len(words)


def plain(rows, target, most=1, buckets=10_000, percent=10, least=20):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in runs(t, most)[0])

    s, t = counts(x for _, x in rows), counts(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    out, eligible = {}, []
    for d, x in rows:
        features, words = runs(x, most)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in features)
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[d] = [len(features), weight, score, None]
        if words >= least:
            eligible.append((-score, d))
    for k, (_, d) in enumerate(sorted(eligible)[: percent * len(eligible) // 100]):
        out[d][3] = k + 1
    return {d: tuple(v) for d, v in out.items()}


def test_checksums_of_spans():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 300_000).astype(np.uint8)
    length = np.concatenate([np.arange(1, 300), [64 * 64, 64 * 64 + 1, 200_000]])
    starts = rng.integers(0, 100_000, len(length))
    assert importance.checksums(data, starts, starts + length).tolist() == [
        zlib.crc32(data[a: a + n].tobytes()) for a, n in zip(starts, length, strict=True)]


def test_documents_equal_plain_version(spark, documents, data_root):
    df, rows = documents
    target = spark.read.parquet(os.path.join(data_root, "sf0.01", "benchmark.parquet"))
    got = importance.resampled(df, target).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == plain(rows, [r.text for r in target.collect()])


def test_odd_rows_and_longer_runs(spark):
    rows = [(1, None), (2, ""), (3, "-- !"), (4, "É" * 5000 + " Ab-c9 ab"), (5, "a b c " * 30), (6, "b\x00a, C\x7f" * 20), (7, "a b c " * 30)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, weight int, rank int")
    target = spark.createDataFrame([("a b",), (None,), ("A b",)], "text string")
    got = importance.resampled(df, target, percent=70, most_words=3, buckets=50)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain(rows, ["a b", None, "a b"], 3, 50, 70)
    repeated = importance.resampled(df.where("doc_id = 5").union(df.where("doc_id = 5")), target.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in repeated) == [1, 2]
    assert importance.resampled(df.limit(0), target).count() == 0
