"""Text links against the Jaccard similarity of all pairs."""

import random

from civicstat.llm import jaccard_join
from civicstat.llm.jaccard_join import (
    choose_prefixes,
    drop_near_duplicates,
    forest,
    link_texts,
    prefixes,
    shingles,
)


def plain(rows, threshold=0.8):
    """Links and components from all pairs of rows ``(id, text)``."""
    sets = []
    for _, text in rows:
        w = (text or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [[j for j, b in enumerate(sets) if j != i and a & b and len(a & b) >= threshold * len(a | b)]
             for i, a in enumerate(sets)]
    root = [i for i, _ in rows]
    changed = True
    while changed:
        new = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
        changed, root = new != root, new
    return sorted((i, len(x), r) for (i, _), x, r in zip(rows, links, root))


def made_up_rows():
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [words(rng.randrange(1, 200)) for _ in range(150)]
    for n in (1, 1, 2, 3, 5, 60):
        base = words(300)
        for _ in range(n):
            near = list(base)
            for _ in range(rng.randrange(5)):
                near[rng.randrange(300)] = "x"
            texts += [base, near]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(9000, ""), (9001, None), (9002, "a b"), (9003, "a  b")]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, cls int")
    want = plain(rows)
    assert sorted(map(tuple, link_texts(docs).select("doc_id", "n_links", "component_id").collect())) == want
    monkeypatch.setattr(jaccard_join, "TILE_SIZE", 20)
    monkeypatch.setattr(jaccard_join, "CHUNK", 64)
    assert sorted(map(tuple, link_texts(docs).select("doc_id", "n_links", "component_id").collect())) == want
    monkeypatch.setattr(jaccard_join, "TILE_SIZE", 2000)
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 3000)
    monkeypatch.setattr(jaccard_join, "SENT_BYTES", 5000)
    assert sorted(map(tuple, link_texts(docs).select("doc_id", "n_links", "component_id").collect())) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # Of the two texts without words, 9000 and 9001, the first stays.
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, r in want if i == r and i != 9001]


def test_odd_rows(spark):
    rows = [(None, "one two three"), (None, "one two three"), (5, "one two three"), (5, "other words"),
            (7, "other words"), (7, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_links, r.component_id, r.kept) for r in link_texts(docs).collect())
    assert got == [(0, 2, 5, True), (0, 2, 5, True), (5, 2, 5, True), (5, 2, 5, True),
                   (7, 2, 5, False), (7, 2, 5, False)]
    assert link_texts(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "one two three", 1), (5, "one two three", 2), (5, "one two three", 3),
            (5, "one  two three", 4), (5, "other words", 5), (3, "other words", 6), (5, "", 7),
            (5, None, 8), (8, "", 9), (6, "alone", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, " ".join((r.text or "").split())) for r in kept.collect())
    assert got == [(0, "one two three"), (3, "other words"), (5, ""), (5, "one two three"), (6, "alone")]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_forest_reaches_the_recall():
    for threshold, recall in ((0.8, 0.9995), (0.95, 0.9995), (0.5, 0.9), (1.0, 0.99)):
        levels = forest(threshold, recall)
        assert len(levels) == 2 and levels[0][0] < levels[1][0]
        for length, trees in levels:
            assert (1 - threshold ** length) ** trees <= (1 - recall) / 2
    assert forest(0.8, 0.9995) == [(3, 12), (5, 21)]
    assert forest(0.1, 0.999999)[0][0] == 1


def test_texts_choose_their_prefix(spark):
    """Near copies meet at short prefixes, texts that share a long passage at long ones."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(100_000)}" for _ in range(n)]
    passage, base = words(110), words(200)
    texts = [passage + words(90) for _ in range(120)]
    for _ in range(20):
        near = list(base)
        near[rng.randrange(200)] = "x"
        texts.append(near)
    levels = forest(0.8, 0.9995)
    rows = [(i, prefixes(shingles(" ".join(t)), levels).tolist()) for i, t in enumerate(texts)]
    meeting = spark.createDataFrame([(i, t, k) for i, keys in rows for t, k in enumerate(keys)],
                                    "cls long, tree int, key long")
    asked = {(r.cls, r.tree >= 12) for r in choose_prefixes(meeting, 12).where("asks").collect()}
    assert {long for i, long in asked if i >= 120} == {False}
    # Of the texts with the passage, those that few others meet at short prefixes stay there.
    assert len({i for i, long in asked if i < 120 and long}) > 60


def test_near_copies_at_the_threshold_are_found(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        base = [f"w{rng.randrange(100_000)}" for _ in range(204)]
        near = list(base)
        for at in range(10, 210, 50):  # 4 words changed: 180 of 220 runs shared, a similarity of 0.82
            near[at] = "x"
        texts += [" ".join(base), " ".join(near)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert link_texts(docs).where("n_links = 1").count() >= 796
