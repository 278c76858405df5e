"""Embedding links against all cosines."""

import numpy as np
import pyarrow as pa

from civicstat.llm import embedding_dedup
from civicstat.llm.embedding_dedup import Cells, block_links, link_vectors, spherical_k_means


def plain(ids, x, threshold=0.9):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    root = ids.copy()
    while True:
        new = np.minimum(root, np.where(linked, root, ids.max() + 1).min(axis=1))
        if (new == root).all():
            return {int(i): (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
        root = new


def test_all_links_are_found_in_many_small_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 40)
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", 30)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 16))
    near = x[rng.integers(0, 500, 400)] + rng.normal(size=(400, 16)) * rng.uniform(0.1, 0.6, (400, 1))
    hot = np.repeat(x[:1], 100, axis=0)
    hot_near = x[1] + rng.normal(size=(120, 16)) * 0.05
    x = np.concatenate([x, near, hot, hot_near, x[5:9] * 7])
    ids = rng.permutation(len(x))
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, x)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert got == plain(ids, x)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [None, 1.0]), (7, [inf, 1.0]), (8, []), (9, [1.0]), (10, [1e300, 0.0]), (None, [1.0, 0.0]),
            (2, [2.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(((r.vec_id or 0), r.n_links, r.component_id, r.kept) for r in link_vectors(df).collect())
    alone = [(i, 0, i, True) for i in range(3, 10)]
    assert got == [(0, 4, 1, True), (1, 4, 1, True), (2, 4, 1, False), (2, 4, 1, False), *alone,
                   (10, 4, 1, False)]
    assert link_vectors(df.limit(0)).collect() == []


def test_cells_do_not_depend_on_the_rows_at_a_time(monkeypatch):
    x = np.random.default_rng(1).normal(size=(300, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cells = Cells(spherical_k_means(x, 12), 0.9)
    home, present = cells.assign(x)
    assert present[np.arange(300), home].all() and present.sum() > 300
    monkeypatch.setattr(embedding_dedup, "CELLS_AT_A_TIME", 100)
    again = cells.assign(x)
    assert (again[0] == home).all() and (again[1] == present).all()
    assert [len(a) for a in cells.assign(x[:0])] == [0, 0]


def test_more_vectors_do_not_mean_more_cells_to_visit(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 10)
    monkeypatch.setattr(embedding_dedup, "spherical_k_means",
                        lambda x, k: asked.append(k) or spherical_k_means(x, k))
    x = np.random.default_rng(2).normal(size=(600, 6))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = plain(np.arange(600), x)
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()} == want
    # Blocks of about 20 vectors need more cells.
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", 120)
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()} == want
    assert asked == [16, 30]


def test_blocks_are_compared_piece_by_piece(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", 7)
    x = np.random.default_rng(4).normal(size=(60, 3))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    for own in (np.zeros(60, dtype=np.int64), np.arange(60) % 2):
        rows = pa.table({"cls": np.arange(60), "copies": np.ones(60, dtype=np.int64), "vector": x.tolist(),
                         "own": own, "a": np.zeros(60, dtype=np.int64), "b": np.full(60, own.max())})
        found = block_links(rows, 0.9).to_pydict()
        between = linked & ((own[:, None] != own) | (own.max() == 0))
        assert (np.bincount(found["cls"], found["links"], 60) == between.sum(axis=1)).all()
