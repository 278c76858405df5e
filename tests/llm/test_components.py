"""Connected components against a plain union of sets."""

import random

import numpy as np

from civicstat.llm.components import block_roots, connected_components


def plain(links):
    root = {}
    for a, b in links:
        root.setdefault(a, a), root.setdefault(b, b)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5001 + i) for i in range(300)]
    links += [(1, 2), (1, 2), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component for r in found} == plain([x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_block_roots():
    rng = np.random.default_rng(2)
    linked = rng.random((40, 50)) < 0.015
    left, right = rng.permutation(100)[:40], np.arange(100, 150)
    a, b = block_roots(linked, left, right)
    want = plain([(int(left[i]), int(right[j])) for i, j in zip(*np.nonzero(linked))])
    assert a.tolist() == [want.get(int(x), int(x)) for x in left]
    assert b.tolist() == [want.get(int(x), int(x)) for x in right]
