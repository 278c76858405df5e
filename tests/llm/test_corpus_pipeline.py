"""The stages in order over a small folder of tables."""

import os

import corpus_pipeline


GOOD = "The committee met on Tuesday and agreed to publish the report before the end of the month. "


def test_every_stage_takes_odd_rows_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [(1, None, None, "web"), (None, GOOD, "en", None), (2, "", "en", "web"), (3, GOOD * 3000, "en", "web"),
            (4, GOOD + "one\ntwo", None, None), (4, GOOD + "one\ntwo", None, None), (5, GOOD * 2, "en", "b")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "length(text) as n_chars", "7 as score", "'x' as ids", "0 as id", "0 as size", "1 as copies")
    known = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "doc_id + 100 as doc_id", "text", "lang", "source", "n_chars", "7 as score", "'x' as ids", "0 as id",
        "0 as size", "1 as copies").where("doc_id < 400")
    for docs in (odd.unionByName(known), odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = corpus_pipeline.work_table(stage(spark, docs, folder), "odd-stage")
            n = out.count()
            if name != "tokens":
                assert out.columns == docs.columns, name
            if name in ("lines", "tokens"):
                assert n == docs.count(), name
            assert n <= docs.count() * (3 if name == "mix" else 1), name
            if name == "near duplicates" and n:
                kept = out.where("doc_id < 10 or doc_id is null").collect()
                assert sorted(r.doc_id or 0 for r in kept if (r.text or "").strip()) == [0, 3, 4]


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.work_table(stage(spark, docs, folder), "test-stage")
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert first.count() > counts[0] == counts[1] > counts[2] > 0.6 * first.count()
    assert docs.select("doc_id").distinct().count() <= counts[2]
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "source", "ids"] and tokens.count() == counts[3]
