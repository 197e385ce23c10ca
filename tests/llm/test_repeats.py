"""Shared passages against a comparison of every run of 50 words."""

import random

import brute
import pytest

from vigil.llm import repeats


def covered(df):
    out = {}
    for r in repeats.repeated_passages(df).collect():
        assert r.n_words == r.end_word - r.start_word >= 50 and r.other_doc_id != r.doc_id
        span = set(range(r.start_word, r.end_word))
        assert not out.get(r.doc_id, set()) & span
        out.setdefault(r.doc_id, set()).update(span)
    return out


def test_passages_match_brute_force(documents):
    df, rows = documents
    assert covered(df) == brute.repeated_words(rows)


def test_passages_at_odd_places(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TASK_ENTRIES", 7)
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10**9)}"
    passage, longer = [word() for _ in range(50)], [word() for _ in range(300)]
    rows = [(i, " ".join([word() for _ in range(rng.randrange(80))] + passage + [word() for _ in range(rng.randrange(80))])) for i in range(30)]
    rows += [(100, " ".join(longer)), (101, "x " + " ".join(longer[:200]).upper() + " y"), (102, " ".join(longer[151:])), (103, " ".join(passage[:49])),
             (104, "same line here " * 100), (105, None), (106, ""), (107, " ".join(longer[100:149]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute.repeated_words(rows)
    assert set(want) == {*range(30), 100, 101, 102} and covered(df) == want
    assert covered(df.limit(0)) == {}


@pytest.mark.parametrize("entries_per_task", [40, 150_000])
def test_whole_copies_among_shortened_ones(spark, monkeypatch, entries_per_task):
    monkeypatch.setattr(repeats, "TASK_ENTRIES", entries_per_task)
    rng, rows = random.Random(3), []
    word = lambda: f"w{rng.randrange(10**9)}"
    for size in (50, 50, 50, 50, 55, 55, 60, 70):
        notice = [word() for _ in range(size)]
        for k in range(150):
            cut = rng.randrange(1, size - 30)
            kept = notice if k < 3 else notice[cut:] if k % 2 else notice[:-cut]
            rows.append((len(rows), " ".join([word() for _ in range(30)] + kept + [word() for _ in range(30)])))
    rng.shuffle(rows)
    want = brute.repeated_words(rows)
    assert covered(spark.createDataFrame(rows, "doc_id long, text string")) == want
