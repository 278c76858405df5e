"""Source mixing against targets worked out by repeated sharing, and systematic sampling."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from civicstat.llm.source_mix import mix_sources, take_mix, word_count


def shared_by_weight(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets found by capping and sharing the excess anew until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "é", "Z", None]), rng.randrange(1, 400))
            for i in range(6000)]
    rows += [(None, "tiny", 3), (7, "tiny", None), (8, "none", 0), (9, "b", 50), (9, "b", 50)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(df.withColumn("target", F.lit("clash")).withColumn("block", F.lit("other")))
    assert got.columns == ["doc_id", "source", "size", "block", "source_size", "target", "copies"]
    found = got.collect()
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size or 0
        taken[r.source] += (r.size or 0) * r.copies
        assert 0 <= r.copies <= 3
    want = shared_by_weight(sizes)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(400, 0.01 * want[s]), s
    order = lambda rs: sorted(map(str, rs))
    assert order(mix_sources(df.repartition(5)).collect()) == order(mix_sources(df).collect())


def test_takes_whole_rows_as_often_as_the_mix_says(spark):
    rows = [(i, f"w{i} " * 5, s, None) for i, s in enumerate(["a"] * 80 + ["b"] * 10 + ["c"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    out = take_mix(docs)
    assert out.columns == docs.columns
    per_source = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    # 500 words by weights 5, 2 and 1 are 312.5, 125 and 62.5 words of documents of 5.
    assert per_source["a"] in (62, 63) and per_source["b"] == 25 and per_source["c"] in (12, 13)
    assert take_mix(docs.limit(0)).collect() == []


def test_the_mix_does_not_depend_on_partitions(spark):
    # Rows that agree in id and size but not in text.
    rows = [(i // 40, f"{i:04d} word", "ab"[i % 3 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [sorted(map(str, take_mix(docs.repartition(n, "text")).collect())) for n in (1, 3, 7)]
    assert taken[0] == taken[1] == taken[2]


def test_word_count(spark):
    texts = [None, "", "  ", "a", " a\tb\x0bc\n", "a\u00a0b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(word_count()).collect()] == [0, 0, 0, 1, 3, 1]
