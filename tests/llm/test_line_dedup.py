"""Line dedup against a plain count of every line."""

import random
from collections import defaultdict

import numpy as np

from civicstat.llm import line_dedup
from civicstat.llm.line_dedup import drop_repeated_lines

SPACES = " \t\n\r\x0b\x0c"


def plain(rows):
    """Expected texts by counting every line's documents."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(SPACES).translate(lower)
    number = lambda i: float("inf") if i is None else i
    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(number(i))
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(held[key(x)]) < 2
                or min(held[key(x)]) == number(i)]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def made_up_rows(n):
    rng = random.Random(4)
    lines = [f"{w} line of text" for w in "abcdefghijklmnopqrst"] + [
        "", " ", "short", "  A Line Of Text ", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "ééééé", " a line of text",
        "a line of text\r"]
    rows = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.5 else f"own line {rng.random()}"
                          for _ in range(rng.randrange(8)))) for i in range(n)]
    return rows + [(None, "a line of text\nnull id here"), (n, None), (3, "own row, same id"),
                   (3, "own row, same id"), (n + 1, "own row, same id\nown row, same id")]


def order(rows):
    return sorted(tuple((x is None, x or 0) if not isinstance(x, str) else x for x in r)
                  for r in rows)


def test_equals_plain_count(spark):
    rows = made_up_rows(400)
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows],
                                 "doc_id long, text string, lines string, n_lines int")
    out = drop_repeated_lines(docs.repartition(7))
    assert out.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    got = out.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert order(map(tuple, got)) == order(plain(rows))
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    full = np.full(line_dedup.FILTER_BITS // 8, 255, dtype=np.uint8)
    monkeypatch.setattr(line_dedup, "repeated_line_filter", lambda rows: full)
    rows = made_up_rows(60)
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert order(map(tuple, got)) == order(plain(rows))
