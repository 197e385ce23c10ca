"""The corpus pipeline on a small table whose right outcome is known."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    def text(k, n=80):
        return " ".join(f"word{'abcdefghij'[i % 10]}{k}x{i}" for i in range(n))

    item = text("bench", 30)
    rows = [(1, text(1), "en", "s", 1), (2, text(1) + " ", "en", "s", 1), (3, text(3), "en", None, None), (4, text(3) + " more", None, "s", 1),
            (5, text(5) + " " + item, "en", "s", 1), (6, "12 345", "en", "s", 1), (7, None, "en", "s", 1), (8, text(8, 9000), "de", "s", 1), (8, text(8, 9000), "de", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    want = [[1, 2, 3, 4, 5, 8, 8], [2, 3, 4, 5, 8], [2, 3, 5, 8], [2, 3, 8]]
    for (name, stage), kept in zip(corpus_pipeline.STAGES[:-1], want, strict=True):
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns and sorted(r.doc_id for r in after.collect()) == kept, name
        docs = after
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {2, 3, 8}


def test_documents_without_labels_stay(spark, scratch):
    rows = [(1, "the cat and the dog", None), (2, "12 345", None), (3, None, None), (4, "Ж", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_known_language(spark, docs, scratch)
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_columns_with_names_of_the_prediction_stay(spark, scratch):
    rows = [(1, "the cat and the dog", "en", 5, "x", True), (2, "ein Hund und eine Katze", "de", 6, "y", None), (3, "12", None, 7, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string, row boolean")
    kept = corpus_pipeline.with_known_language(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [tuple(r) for r in rows[:2]]


def test_missing_labels_are_predicted(spark, scratch):
    rows = [(1, "the cat and the dog", "en"), (2, "ein Hund und eine Katze", "de"), (3, "the dog and the cat", None), (4, "eine Katze und ein Hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_known_language(spark, docs, scratch)
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}
