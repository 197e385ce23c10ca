"""Phrase mining, compared with a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vigil.llm import phrases


def plain(rows, least=30, most=4, percent=80, top=2000):
    """The result for rows ``(text, lang)``, straight from the definition."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i: i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found, around = [], Counter()
        frequent = {p: a for p, a in f.items() if a >= least}
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i: i + n]] = max(around[p[i: i + n]], a)
        for p, a in frequent.items():
            if len(p) > 1 and 100 * around[p] < percent * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, sizes[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_documents_equal_plain_count(spark, documents):
    df, _ = documents
    want = plain([(r.text, r.lang) for r in df.collect()])
    assert sorted(map(tuple, phrases.collocations(df).collect())) == want


@pytest.mark.parametrize("most_words, shard_words", [(4, 50), (4, 100_000), (2, 300), (5, 300)])
def test_made_up_texts(spark, most_words, shard_words):
    rng = np.random.default_rng(shard_words)
    signs = [" ", "  ", "\t", ". ", ",", "\n", " é", " \x0c", " B"]
    rows = [("".join(f"{chr(97 + int(w))}{signs[int(s)]}" for w, s in zip(rng.integers(0, 4, n), rng.choice(9, n, p=[.6, *[.05] * 8]), strict=True)), lang)
            for n, lang in zip(rng.integers(0, 60, 200).tolist(), ["en", None, "x", "en"] * 50, strict=True)]
    rows += [(None, "en"), ("", None), (" . ", "only signs"), ("A b " * 2000, "en"), ("one two three", "z")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    got = phrases.collocations(df, most_words, 4, top=30, shard_words=shard_words).collect()
    assert sorted(map(tuple, got)) == plain(rows, 4, most_words, top=30)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
