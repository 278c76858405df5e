"""Held-out accuracy and odd rows of language identification."""

import os

import numpy as np

from civicstat.llm.language_id import document_languages_query, gram_counts, train, with_language


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages_query(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"),
            (None, "und die Katze der Hund", None), (4, "", "en"), (4, "", "en"), (5, "12 !?_", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").withColumnRenamed(
        "score", "lang").selectExpr("*", "'x' as score")
    model = train(docs)
    assert model.languages == ["de", "en"]
    out = with_language(docs, model)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    found = {(r.text or ""): (r.lang_pred, r.score) for r in out.collect()}
    assert found["the cat and the dog"][0] == "en" and found["und die Katze der Hund"][0] == "de"
    assert found[""] == found["12 !?_"] == ("und", 0.0)
    nothing = train(docs.limit(0))
    assert {r.lang_pred for r in with_language(docs, nothing).collect()} == {"und"}


def test_batches_equal_plain_naive_bayes(spark, monkeypatch):
    docs = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chat et le chien", "fr")],
        "text string, lang string")
    model = train(docs)
    texts = ["a", "cat", "", "² ½ ③", "\n", "der Katze " * 300, "déjà 漢", "x", "the chien", "5 ª", "le"]
    for lookups in (1 << 20, 60, 3):
        monkeypatch.setattr("civicstat.llm.language_id.LOOKUPS", lookups)
        for text, (lang, sure) in zip(texts, model.predict(texts)):
            if not any(c.isalpha() for c in text):
                assert (lang, sure) == ("und", 0.0)
                continue
            scores = model.prior + gram_counts(text) @ model.columns
            odds = np.exp(scores - scores.max())
            assert lang == model.languages[int(odds.argmax())] and np.isclose(sure, 1 / odds.sum())


def test_long_texts_are_counted_whole(monkeypatch):
    text = "abc déf 漢字 " * 50
    whole = gram_counts(text)
    monkeypatch.setattr("civicstat.llm.language_id.CHUNK", 37)
    assert np.array_equal(gram_counts(text), whole)
    assert whole.sum() == 3 * (len(text) + 2) - 3
