"""Personal data against plain patterns, and the tagger on documents it has not seen. All addresses and numbers are made up for the tests."""

import brute
import numpy as np
import pytest

from vigil.llm import personal

TEXTS = ["a@b.c_d@e.f @x.y z@ q@w", "1.2.3.4.5.6.7.8.9 300.1.1.1 001.002.003.255 1.2.3", "4111 1111-1111 1111 4111111111111112 41111  11111111111",
         "+1 (945) 555-5337 +12 +1 234567 +4 ((((((", "é😀 me.you+x@host-1.example.org, +49 30.1234-567", None, "", "no digits", "x" * 60_000 + "@a.b " + "7" * 50_000,
         "same@host.org same@host.org", "4111111111111111@a.b"]


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    """Learned from two thirds of a table; ids that 3 divides are held out."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("text is not null")
    return personal.train(docs.where("doc_id % 3 <> 0")), [r.text for r in docs.where("doc_id % 3 = 0 and text rlike '[0-9@]'").select("text").collect()]


def test_base_spans_match_plain_patterns(spark, documents):
    df, rows = documents
    df = df.select("doc_id", "text").unionByName(spark.createDataFrame([(-1 - k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string"))
    want = {d: brute.personal(t) for d, t in [*rows, *((-1 - k, t) for k, t in enumerate(TEXTS))]}
    got = personal.personal_report(df, None).collect()
    assert len(got) == len(rows) + len(TEXTS)
    for r in got:
        assert ([r.n_email, r.n_ip, r.n_card, r.n_phone], r.base_sha256) == want[r.doc_id], r.doc_id
        assert r.n_added == 0 and len(r.spans.split(",")) == max(1, sum(want[r.doc_id][0]))


def test_tagger_adds_respelled_data(tagger):
    model, texts = tagger
    rng, found, all_of = np.random.default_rng(4), np.zeros(4), np.zeros(4)
    for text in texts:
        spans = personal.base_spans(text)
        if len(spans) == 1:
            kind, a, b = spans[0]
            new = personal.respelled(kind, text[a:b], rng)
            changed = text[:a] + new + text[b:]
            if not personal.base_spans(changed):
                all_of[kind] += 1
                found[kind] += (kind, a, a + len(new)) in personal.added_spans(changed, [], personal.tagged_spans([changed], model)[0])
    assert all_of.min() >= 10 and (found >= 0.9 * all_of).all(), (found, all_of)


def test_tagger_leaves_other_text_alone(tagger):
    model, texts = tagger
    added = [personal.added_spans(t, personal.base_spans(t), s) for t, s in zip(texts, personal.tagged_spans(texts, model), strict=True)]
    assert sum(map(len, added)) <= 0.01 * len(texts)


def test_spans_cross_windows_whole(spark, tagger):
    model, _ = tagger
    before = "in the morning they wrote to her and then to him but the answer came back only after a week, so they wrote again and sent the letter to this address in the other town of the"
    rows = [(k, before[: 100 + k] + " someone.else @ mail.example.org is here") for k in range(70)]
    got = personal.personal_report(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    right = sum(r.spans == f"email:{101 + r.doc_id}:{101 + r.doc_id + len('someone.else @ mail.example.org')}" for r in got)
    assert right >= 0.9 * len(rows)


def test_reconciled_spans_against_all_pairs():
    rng = np.random.default_rng(6)
    for _ in range(300):
        found = [(bool(rng.integers(2)), int(rng.integers(2)), a, a + int(rng.integers(1, 12))) for a in rng.integers(0, 60, rng.integers(0, 25)).tolist()]
        want = []
        for cut, kind, a, b in sorted(found, key=lambda s: (s[0], s[2] if s[0] else s[2] - s[3])):
            near = [k for k, s in enumerate(want) if s[2] < b and a < s[3]]
            if not near:
                want.append((cut, kind, a, b))
            elif cut and len(near) == 1 and want[near[0]][:2] == (True, kind):
                want[near[0]] = (True, kind, want[near[0]][2], max(b, want[near[0]][3]))
        assert personal.reconciled(found) == sorted((s[1:] for s in want), key=lambda s: s[1])


def test_long_addresses_are_cut_for_training():
    text = "y" * 300 + "1" + "z" * 300 + "@host.example.org and 10.0.0.1"
    pieces = list(personal._pieces(text))
    assert len(pieces) == 2 and all(len(piece) == len(tags) for piece, tags in pieces)
    x, y = personal.windows_to_learn(pieces, np.random.default_rng(1), 200)
    assert x.shape == y.shape == (personal.WINDOW, 200)


def test_tables_without_personal_data(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "plain text"), (3, "1 2 3")], "doc_id long, text string")
    assert personal.train(df) is None and personal.train(df.limit(0)) is None
    assert sorted((r.doc_id, r.n_email, r.spans) for r in personal.personal_report(df, None).collect()) == [(1, 0, ""), (1, 0, ""), (2, 0, ""), (3, 0, "")]
    assert personal.personal_report(df.limit(0), None).count() == 0
