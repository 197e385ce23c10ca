"""Near copies by fingerprint, compared with all pairs."""

import re

import numpy as np
import pytest
import xxhash

from vigil.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + n]).encode(), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def classes(prints, budget):
    """The smallest index that links reach, for each fingerprint."""
    up = list(range(len(prints)))

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for i, a in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ a) <= budget).tolist():
            x, y = sorted((root(i), root(j)))
            up[y] = x
    return [root(i) for i in range(len(prints))]


def test_documents_equal_brute_force(spark, documents):
    df, rows = documents
    rows = sorted(rows)
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    want = {d: (f"{int(p):016x}", rows[c][0]) for (d, _), p, c in zip(rows, prints, classes(prints, 3), strict=True)}
    got = fingerprints.near_copies(df).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want


@pytest.mark.parametrize("budget, largest", [(1, 4096), (2, 4096), (3, 4096), (4, 4096), (3, 20), (3, 3)])
def test_links_of_close_fingerprints(spark, budget, largest):
    """Clusters around few centres, also where every group is too crowded for one task."""
    rng = np.random.default_rng(budget)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    prints = np.repeat(centres, 40)
    for _ in range(7):
        prints ^= np.where(rng.random(len(prints)) < 0.6, np.uint64(1) << rng.integers(0, 64, len(prints), np.uint64), np.uint64(0))
    prints = np.unique(np.concatenate([prints, rng.integers(0, 1 << 63, 100, np.uint64), [np.uint64(0), np.uint64(2**64 - 1)]]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = fingerprints.links(df, budget, largest).collect()
    at = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    up = np.arange(len(prints))
    for a, b in found:
        assert np.bitwise_count(prints[at[a]] ^ prints[at[b]]) <= 64
        one, other = sorted((up[at[a]], up[at[b]]))
        up[up == other] = one
    assert up.tolist() == classes(prints, budget)


def test_odd_rows(spark):
    rows = [(5, None, "a"), (3, "", "b"), (9, " \t\n", None), (None, "x", "c"), (7, "X", "d"), (7, "X", "d"), (8, "one two", None), (4, "w " * 200_000, "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in fingerprints.near_copies(df).collect())
    want = [f"{plain_fingerprint(t):016x}" for t in ("x", "one two", "w w w")]
    assert got == [(0, want[0], 7), (3, "0" * 16, 3), (4, want[2], 4), (5, "0" * 16, 3), (7, want[0], 7), (7, want[0], 7), (8, want[1], 8), (9, "0" * 16, 3)]
    assert fingerprints.near_copies(df.limit(0)).count() == 0
