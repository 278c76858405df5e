"""Order MinHash: neighbours against a plain sort, likeness against edits and moves."""

import random

import numpy as np

from civicstat.llm import order_minhash
from civicstat.llm.order_minhash import compare_with_next, edited_text, fingerprint, likeness


def made_up_words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_likeness_follows_edits_and_order():
    words = made_up_words(600, 1)
    own = fingerprint(" ".join(words))
    few, many = list(words), list(words)
    few[100] = few[400] = "x"
    for i in range(0, 600, 10):
        many[i] = "x"
    moved = words[300:] + words[:300]
    near = [likeness(own, fingerprint(" ".join(w))) for w in (words, few, many, made_up_words(600, 2))]
    assert near[0] == 1 and near[1] > 0.8 and 0.2 < near[2] < near[1] and near[3] < 0.05
    # The same k-mers in another order share only tuples from within a half.
    assert 0.3 < likeness(own, fingerprint(" ".join(moved))) < 0.75


def test_repeats_and_short_texts_count():
    assert likeness(fingerprint("a b c " * 5), fingerprint("a b c " * 50)) < 0.5
    assert likeness(fingerprint("a"), fingerprint("a")) == 1 == likeness(fingerprint(""), fingerprint(" "))
    assert likeness(fingerprint("a"), fingerprint("b")) == 0


def test_long_texts_are_read_whole(monkeypatch):
    text = " ".join(made_up_words(3000, 3))
    whole = fingerprint(text)
    monkeypatch.setattr(order_minhash, "CHUNK", 71)
    assert np.array_equal(fingerprint(text), whole)


def test_next_rows(spark):
    rows = [(i * 3, " ".join(made_up_words(i % 40, i))) for i in range(300)]
    rows += [(None, "null id"), (1 << 60, None), ((1 << 60) + 1, "é 漢字 last"), (9, "b"), (9, "a"), (9, "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    ordered = sorted(((-1 if i is None else i, t or "") for i, t in rows))
    want = []
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = edited_text(t, following)
        a, b, c = map(fingerprint, (t, edited, following))
        want.append((i, len(t), edited, a.tobytes().hex(), b.tobytes().hex(), likeness(a, b), likeness(a, c)))
    got = [(-1 if r[0] is None else r[0], *r[1:]) for r in compare_with_next(docs).collect()]
    assert sorted(got) == sorted(want)
    assert compare_with_next(docs.limit(0)).collect() == []
    assert [r.near_next for r in compare_with_next(docs.where("block = 1").limit(1)).collect()] == [1.0]


def test_many_partitions_and_extreme_ids(spark):
    ids = [-(1 << 63), -5, 0, 1, 2, 3, 10, 11, (1 << 63) - 2, (1 << 63) - 1]
    docs = spark.createDataFrame([(i, f"text number {n} of all") for n, i in enumerate(ids)],
                                 "doc_id long, text string")
    had = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        got = {r.doc_id: r.edited for r in compare_with_next(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", had)
    texts = [f"text number {n} of all" for n in range(len(ids))]
    assert got == {i: edited_text(t, texts[(n + 1) % len(ids)])
                   for n, (i, t) in enumerate(zip(ids, texts))}
