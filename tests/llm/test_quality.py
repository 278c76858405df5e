"""Held-out accuracy and odd rows of the quality classifier."""

import os

from civicstat.llm.quality import document_quality_query, shape, train, with_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality_query(spark, folder).join(labels, "doc_id").where("held_out").collect()
    rejected = [r for r in found if r.quality == 0]
    kept = [r for r in found if r.quality == 1]
    right = sum(r.predicted == 0 for r in rejected), sum(r.predicted == 1 for r in kept)
    print("rejected", right[0], len(rejected), "kept", right[1], len(kept))
    assert len(rejected) > 50 and right[0] >= 0.9 * len(rejected)
    assert right[1] >= 0.97 * len(kept)


def test_odd_rows(spark):
    good, bad = "Some words in a line of text.", "BUY!! NOW!! NOW!! NOW!!"
    rows = [(i, good if i % 2 else bad, i % 2) for i in range(20)] + [(None, good, 0), (50, None, 1),
                                                                     (51, good, None), (3, good, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").selectExpr("*", "'x' score")
    model = train(docs.drop("quality"), docs.select("doc_id", "quality"))
    out = with_quality(docs, model)
    assert out.columns == ["doc_id", "text", "quality", "score"]
    scores = {r.text: r.score for r in out.collect()}
    assert 0 <= scores[bad] < 0.3 < scores[good] <= 1 and 0 <= scores[None] <= 1
    one_label = train(docs, docs.where("quality = 1").select("doc_id", "quality"))
    assert {r.score for r in with_quality(docs, one_label).collect()} == {1.0}
    nothing = train(docs.limit(0), docs.limit(0))
    assert {r.score for r in with_quality(docs, nothing).collect()} == {0.5}


def test_shapes():
    assert [shape(w) for w in ("The", "THE!!", "word,", "12:30", "été|")] == ["B", "A!!", "a,", "0:0", "a|"]
