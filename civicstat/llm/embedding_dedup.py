"""Near-duplicate embeddings: spherical k-means cells, exact cosines within and between them.

Each vector has a home cell, that of its nearest centroid, and visits every
other cell in which a partner could live: if two vectors are alike enough to
link, each visits the other's home. So all links are found, whatever the
centroids are. Cells are few and their number does not grow with the table
until their blocks reach a bounded size, so that a vector is sent to few
places. Blocks are compared piece by piece with matrix products. They return
each vector's number of links and the smallest id it reaches, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import read_table, work_table
from civicstat.llm.components import block_roots, class_groups

# Cells, and vectors per cell on average at least.
CELLS = 16
CELL_SIZE = 500
# Numbers in the vectors of one block at most, about; bounds a worker's memory.
BLOCK_VALUES = 1 << 21
# Vectors on each side of a matrix product.
TILE_SIZE = 2000
# Vectors on which centroids are fitted, about; links do not depend on them.
SAMPLE_SIZE = 20_000
# Pairs of a vector and a cell that are compared at a time; bounds memory only.
CELLS_AT_A_TIME = 1 << 22


def unit_vectors(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 without overflow for very long or short ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def spherical_k_means(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Unit centroids of the unit vectors ``x``."""
    centroids = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(steps):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1)
                                  for part in np.array_split(x, len(x) // 4096 + 1)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


class Cells:
    """Assigns unit vectors to cells so that no link of ``threshold`` or more is lost."""

    def __init__(self, centroids: np.ndarray, threshold: float):
        self.centroids = centroids
        # For linked x and y with homes i and j, the amounts by which each
        # prefers its own home to the other's add up to (x - y) . (ci - cj), at
        # most their distance times the centroids'. So neither exceeds that.
        self.distance = math.sqrt(max(0, 2 - 2 * threshold))

    def assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's home, and for every cell whether it is at home or visits there.

        Distances are computed for the homes at hand, since a table of all pairs
        of cells would outgrow a worker.
        """
        step = max(1, CELLS_AT_A_TIME // len(self.centroids))
        parts = [self._assign(x[i:i + step]) for i in range(0, max(1, len(x)), step)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = x @ self.centroids.T
        home = near.argmax(axis=1)
        homes, at = np.unique(home, return_inverse=True)
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.centroids[homes] @ self.centroids.T))
        reach = apart * self.distance + 1e-9
        return home, near.max(axis=1, keepdims=True) - near <= reach[at]


def block_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Rows ``(cls, links, root)`` for the vectors that link between two blocks, or within one.

    Single precision finds the vectors that may link, double precision decides.
    """
    ids, copies = rows["cls"].to_numpy(), rows["copies"].to_numpy()
    own, within = rows["own"].to_numpy(), rows["a"][0] == rows["b"][0]
    x = unit_vectors(rows["vector"])
    rough = x.astype(np.float32)
    # More than the rounding errors of a single-precision cosine add up to.
    low = threshold - (x.shape[1] + 8) * 2.0 ** -23
    left = np.flatnonzero(own == rows["a"][0].as_py())
    right = left if within else np.flatnonzero(own == rows["b"][0].as_py())
    found = [pa.table({c: pa.array([], pa.int64()) for c in ("cls", "links", "root")})]
    for i in range(0, len(left), TILE_SIZE):
        for j in range(i if within else 0, len(right), TILE_SIZE):
            a, b = left[i:i + TILE_SIZE], right[j:j + TILE_SIZE]
            near = rough[a] @ rough[b].T
            if within and i == j:
                np.fill_diagonal(near, -2)
            some = np.flatnonzero(near.max(axis=1) >= low)
            if not len(some):
                continue
            a, b = a[some], b[(near[some] >= low).any(axis=0)]
            linked = x[a] @ x[b].T >= threshold
            if within:
                linked &= a[:, None] < b
            links = np.concatenate([linked @ copies[b], copies[a] @ linked])
            roots = np.concatenate(block_roots(linked, ids[a], ids[b]))
            some = links > 0
            found.append(pa.table({"cls": np.concatenate([ids[a], ids[b]])[some],
                                   "links": links[some], "root": roots[some]}))
    return pa.concat_tables(found)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.9) -> DataFrame:
    """Rows ``(id, n_links, component_id, kept)``, one for each row of ``vectors``.

    Rows link if their cosine, in double precision, is ``threshold`` or more.
    ``component_id`` is the smallest id reachable by links, and the row that has
    it is kept. Vectors that are null, empty, zero or hold a null, NaN or
    infinity link with nothing, nor do those of another length than most. Rows
    that repeat an id count as further vectors; rows without an id link like
    others and are kept. Other columns are left out.
    """
    spark = vectors.sparkSession
    single = dict(vectors.dtypes)[vector_col] == "array<float>"
    vector_type = "array<float>" if single else "array<double>"
    v = F.col(vector_col).cast(vector_type)
    whole = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = F.coalesce(whole & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("vector"), sound.alias("sound"))
    sizes = rows.where("sound").groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").limit(1).collect()
    size = usual[0]["size"] if usual else 0
    sound = F.col("sound") & (F.size("vector") == F.lit(size))
    # Equal vectors become one class: their links are known without comparing.
    rows = rows.select("id", "vector", F.when(sound, F.struct(
        F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))).alias("class"))
    classes = work_table(
        rows.where("class is not null").groupBy("class").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
            F.first("vector").alias("vector")).withColumn("cls", F.monotonically_increasing_id()),
        "vector-classes")
    n = classes.count()
    part = F.pmod(F.xxhash64(F.lit(2), "vector"), F.lit(max(n, 1))) < SAMPLE_SIZE
    sample = classes.where(part).select("vector").toArrow()["vector"]
    largest = max(1, BLOCK_VALUES // max(size, 1))
    k = max(1, min(n // CELL_SIZE, max(CELLS, n // largest), len(sample)))
    shared = spark.sparkContext.broadcast(
        Cells(spherical_k_means(unit_vectors(sample), k) if len(sample) else np.zeros((1, 1)), threshold))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, present = shared.value.assign(unit_vectors(batch["vector"]))
                ends = np.concatenate([[0], present.sum(axis=1).cumsum()]).astype(np.int32)
                cells = pa.ListArray.from_arrays(ends, np.nonzero(present)[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), cells],
                                                 names=["cls", "copies", "vector", "home", "cells"])

    members = work_table(classes.select("cls", "copies", "vector").mapInArrow(
        assign, f"cls long, copies long, vector {vector_type}, home long, cells array<long>"), "cell-members")
    # Cells much larger than the average are cut into blocks.
    parts = members.groupBy("home").agg(
        F.ceil(F.count(F.lit(1)) / min(largest, 2 * n // k + 1)).alias("parts"))
    number = lambda cell, part: F.shiftleft(F.col(cell), 32) + part
    blocks = parts.select(F.col("home").alias("cell"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).select(
        "cell", number("cell", F.col("part")).alias("block"))
    own = number("home", F.pmod(F.xxhash64("cls"), F.col("parts")))
    pairs = members.join(F.broadcast(parts), "home").select(
        "cls", "copies", "vector", own.alias("own"), F.explode("cells").alias("cell")).join(
        F.broadcast(blocks), "cell").select(
        "cls", "copies", "vector", "own", F.least("own", "block").alias("a"),
        F.greatest("own", "block").alias("b"))
    found = work_table(pairs.groupBy("a", "b").applyInArrow(
        lambda rows: block_links(rows, threshold), "cls long, links long, root long"), "vector-links")
    groups = class_groups(
        classes, found.select(F.col("cls").alias("a"), F.col("root").alias("b")), found)
    groups = work_table(groups.join(classes.select("cls", "class"), "cls"), "vector-groups")
    return rows.select("id", "class").join(groups, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and representative of every embedding, whatever its label."""
    return link_vectors(read_table(spark, folder, "embeddings"))
