"""Circles and ancestors against plain walks up the parents."""

import random

from civicstat.operators.hierarchies import below_marked, cut_circles


def ancestors(parent, i):
    seen = []
    while (i := parent.get(i)) is not None and i not in seen:
        seen.append(i)
    return seen


def test_circles_and_ancestors(spark):
    rng = random.Random(4)
    made_up = {1: {i: rng.randrange(60) for i in range(0, 60, 2)},       # trees below circles
               2: {i: i + 1 for i in range(37)},                         # one long chain
               3: {i: (i + 1) % 12 for i in range(12)} | {20: 3, 21: 20},  # one circle with a tail
               4: {1: 2, 2: 1, 5: 6, 6: 7, 7: 5}}
    rows = [(y, i, p) for y, parent in made_up.items() for i, p in parent.items() if i != p]
    table = spark.createDataFrame(rows, "y int, id long, parent long")
    want = {(y, i, p) for y, i, p in rows
            if i not in (above := ancestors(made_up[y], i)) or i != min(above)}
    cut = cut_circles(table, ["y"])
    assert {(r.y, r.id, r.parent) for r in cut.collect()} == want

    marked = {(y, i) for y in made_up for i in range(60) if rng.random() < 0.15}
    trees = {y: {i: p for z, i, p in want if z == y} for y in made_up}
    below = {(y, i) for y, i, _ in want if any((y, a) in marked for a in ancestors(trees[y], i))}
    parents = spark.createDataFrame([(*r, (r[0], r[2]) in marked) for r in sorted(want)],
                                    "y int, id long, parent long, marked boolean")
    assert {(r.y, r.id) for r in below_marked(parents, ["y"]).collect()} == below


def test_no_parents(spark):
    none = spark.createDataFrame([], "id long, parent long, marked boolean")
    assert cut_circles(none.drop("marked")).collect() == []
    assert below_marked(none).collect() == []
