"""Tiling, packing, language, chat and archive operators. Dialogues and benchmark items here are made up for the tests."""

import hashlib
import os
import time
import zlib
from collections import defaultdict

import numpy as np

from vigil.llm import language, packing, perspectives, tiling, warc

DOCS = "doc_id long, text string, item_id string, bin long"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_reordered_passages_are_caught(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    words = item.split()
    moved = " ".join(["and", *words[8:], "then", *words[:8], "end"])
    rows = [(1, "clean text " * 50, "a", 1), (2, moved.upper(), None, None), (3, None, None, None), (4, "", "b", 2),
            (5, " ".join(words[:6]) + " and nothing else", "c", 3), (6, "x " * 30_000 + item + " y" * 30_000, "d", 4), (6, item, "d", 4),
            (7, " Too\nshort ", None, None), (8, "this is too short", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, round(r.cover, 2), r.tiles) for r in tiling.contaminated(docs, benchmark).collect())
    assert got == [(2, 7, 1.0, 2), (6, 7, 1.0, 1), (6, 7, 1.0, 1), (7, 9, 1.0, 1)]
    kept = tiling.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 8]
    assert tiling.contaminated(docs, benchmark.limit(0)).count() == 0 == tiling.contaminated(docs.limit(0), benchmark).count()


def test_common_phrases_are_no_leak(spark):
    parts = [" ".join(f"{name}{k}" for k in range(5)) for name in "abcdefgh"]
    apart = (" " + "filler " * 500).join(parts[:5])
    benchmark = spark.createDataFrame([(1, "what is the capital of Spain"), (2, " ".join(parts))], "item_id long, text string")
    rows = [(1, "What is the capital of France?"), (2, "so what is the capital of spain then"), (3, apart), (4, " and then ".join(parts[4::-1])),
            (5, apart + " " + " so ".join(parts[:4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.cover, r.tiles) for r in tiling.contaminated(docs, benchmark).collect()}
    assert got == {(2, 1): (1.0, 1), (4, 2): (0.625, 5), (5, 2): (0.625, 5)}
    assert sorted(r.doc_id for r in tiling.without_contaminated(docs, benchmark).collect()) == [1, 3]


def test_tiles_are_greedy_and_disjoint():
    rng = np.random.default_rng(5)
    for _ in range(60):
        a, b = (rng.integers(0, 4, rng.integers(1, 60)).astype(np.uint64) for _ in range(2))
        found = tiling.tiles(a, b, 3)
        used_a, used_b = np.zeros(len(a), int), np.zeros(len(b), int)
        for i, j, n in found:
            assert (a[i: i + n] == b[j: j + n]).all() and n >= 3
            used_a[i: i + n] += 1
            used_b[j: j + n] += 1
        assert used_a.max(initial=0) <= 1 and used_b.max(initial=0) <= 1
        for i in range(len(a) - 2):  # nothing of the least length is left
            for j in range(len(b) - 2):
                assert (a[i: i + 3] != b[j: j + 3]).any() or used_a[i: i + 3].any() or used_b[j: j + 3].any()


def greedy_tiles(a, b, least):
    """Lengths of the tiles by the textbook rule: mark the longest free common run, the first of equals, until none is left."""
    free_a, free_b, out = [True] * len(a), [True] * len(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return out
        free_a[i: i + n] = free_b[j: j + n] = [False] * n
        out.append((i, j, n))


def test_tiles_equal_the_textbook_rule():
    rng = np.random.default_rng(6)
    for _ in range(80):
        a, b = (rng.integers(0, 3, rng.integers(0, 22)).astype(np.uint64) for _ in range(2))
        assert tiling.tiles(a, b, 3) == greedy_tiles(a.tolist(), b.tolist(), 3)


def test_repeated_words_cost_no_more_than_others():
    def seconds(n):
        began = time.process_time()
        assert tiling.tiles(np.full(n, 7, np.uint64), np.full(3 * n, 7, np.uint64)) == [(0, 0, n)]
        return time.process_time() - began

    seconds(1000)
    assert seconds(16_000) < 64 * max(seconds(1000), 0.002)


def test_packed_pieces_hold_every_token_once(spark, documents):
    from tokenizers import Tokenizer

    df, rows = documents
    exact = Tokenizer.from_file(VOCABULARY)
    odd = [(-1, "a  b\n\n <|endoftext|>x don't  "), (-2, None), (-3, "\u3000\x1c x\x85y  z"), (-4, "é" * 5000),
           (-5, "a" + " " * 1_200_000 + "b"), (-6, "\n" * 1_200_000), (-7, "x" * 1_200_000)]
    df = df.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    want = {d: [*exact.encode(t or "", add_special_tokens=False).ids, 1] for d, t in [*rows, *odd]}
    pieces, used = defaultdict(list), defaultdict(list)
    for r in packing.packed_pieces(df, VOCABULARY).collect():
        assert r.length == len(r.ids) // 4 and r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        used[r.sequence_id].append((r.offset, r.length))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in pieces.items()} == want
    for s in used.values():
        assert [o for o, _ in sorted(s)] == [sum(n for _, n in sorted(s)[:k]) for k in range(len(s))]
        assert sum(n for _, n in s) <= 2048
    tokens = sum(map(len, want.values()))
    assert 2048 * len(used) < 1.03 * tokens + 2048
    assert packing.packed_pieces(df.limit(0), VOCABULARY).count() == 0


def test_languages_of_held_out_documents(spark, documents):
    df, _ = documents
    model = language.train(df.where(~language.is_held_out()))
    got = language.with_language(df, model)
    assert got.columns == [*df.columns, "lang_pred", "score"]
    rows = [r for r in got.withColumn("held_out", language.is_held_out()).collect()]
    assert all((r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)) and 0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == r.lang for r in rows if r.held_out and r.lang and r.text]
    assert sum(judged) >= 0.97 * len(judged)


def test_texts_without_letters_have_no_language(spark):
    df = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 — 34!", "de"), (4, "the cat and the dog", "en"), (5, "ein Hund und eine Katze", "de"),
                                (6, "Ж", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.with_language(df, language.train(df)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "en" and got[5][0] == "de" and got[6][0] in ("de", "en")
    assert {r.lang_pred for r in language.with_language(df, language.train(df.limit(0))).collect()} == {"und"}


def test_each_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi é😀"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (2, 0, None, "x"),
            (None, None, " ", "y"), (3, 0, "system", "alone")] + [(4, k, "ab"[k % 2], str(k)) for k in range(200)]
    got = {(r.conv_id, r.perspective, r.part): r for r in perspectives.perspectives(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (2, "unknown", 0), (None, "unknown", 0), *((4, s, p) for s in "ab" for p in range(4))}
    ann = got[1, "ann", 0]
    assert ann.rendered == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é😀<|im_end|>\n"
                            "<|im_start|>user name=bob\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.rendered[a:b] for a, b in ann.learned] == ["Hi é😀<|im_end|>", "<|im_end|>"]
    assert sum(len(got[4, "a", p].learned) for p in range(4)) == 100


def test_crowded_turns_are_split(spark):
    rows = [(None, None if k % 2 else 3, "ab"[k % 3 % 2], f"text {k:04}") for k in range(1000)] + [(1, 500 * k, "a", str(k)) for k in range(3)]
    got = perspectives.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7)).collect()
    assert sorted((r.part, r.turns) for r in got if r.conv_id is None and r.perspective == "a") == [(p, 64) for p in range(15)] + [(15, 40)]
    said = "".join(r.rendered for r in sorted(got, key=lambda r: r.part) if r.conv_id is None and r.perspective == "b")
    order = sorted(rows[:1000], key=lambda r: (r[1] or -1, r[2], r[3]))
    assert [line.removesuffix("<|im_end|>") for line in said.split("\n") if line.startswith("text")] == [r[3] for r in order]
    assert [(r.part, r.turns) for r in got if r.conv_id == 1] == [(0, 3)]


def test_archives_round_trip(spark, data_root):
    big = "<p>é</p>" * 400_000
    rows = [(1, "http://a", big), (2, "http://b\r\nX: y", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (6, "u", "z" * 1000), (7, "u", "z" * 1000),
            (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 100)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).selectExpr("page_id + 100 as page_id", "url", "html")
    df = df.unionByName(pages)
    groups = defaultdict(list)
    for r in df.collect():
        groups[(r.html or "").encode()].append(r.page_id)
    want = {}
    for payload, ids in groups.items():
        for i in ids:
            again = len(payload) >= 1000 and i != max(ids)
            want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", max(ids) if again else None)
    got = warc.archive_round_trip(df).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want
    assert warc.archive_round_trip(df.limit(0)).count() == 0
    clashing = df.limit(3).selectExpr("*", "1 as holder", "2 as payload", "3 as full_digest", "4 as full_bytes", "5 as n")
    assert warc.archive_round_trip(clashing).count() == 3


def test_chunks_carry_running_digests(spark, scratch):
    text = "0123456789" * 250_000
    df = spark.createDataFrame([(1, "u", text)], "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(df, os.path.join(scratch, "archives"))).orderBy("chunk_no").collect()
    assert len(chunks) == 3 and b"".join(c.chunk for c in chunks) == text.encode() and [c.last for c in chunks] == [False, False, True]
    assert chunks[1].digest_so_far == hashlib.sha1(text.encode()[: chunks[1].bytes_so_far]).hexdigest()
