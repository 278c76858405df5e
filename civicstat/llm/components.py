"""Groups of linked rows: links inside one block of pairs, and components over all links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.llm.common import work_table


def block_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple:
    """Smallest id that each row and column of a block reaches over the block's links.

    ``linked`` has a row for each id of ``left`` and a column for each of
    ``right``. The links between all ids and their roots connect what the
    block's links connect, with one link per id instead of one per pair.
    """
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part = linked[np.ix_(rows, columns)]
    a, b = left[rows], right[columns]
    none = np.iinfo(np.int64).max
    while part.size:
        new_a = np.minimum(a, np.where(part, b, none).min(axis=1))
        new_b = np.minimum(b, np.where(part, new_a[:, None], none).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    left, right = left.copy(), right.copy()
    left[rows], right[columns] = a, b
    return left, right


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every id in links ``(a, b)``; the component is its smallest id.

    Alternating stars: every id links its larger neighbours, then its smaller
    ones, to the smallest id it knows, until only links to the smallest id of
    each component are left. Every step is a join over evenly dealt links.
    """
    # Smallest neighbours are written before the join, so that Spark can split a
    # side on which one id has very many links.
    links = work_table(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        size = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if size == state or size[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        state = size
        both = links.union(links.select("b", "a"))
        least = work_table(both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m")), "least-neighbours")
        links = work_table(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct(), "links")
        least = work_table(links.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        links = work_table(
            links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b").union(least).distinct(), "links")


def class_groups(classes: DataFrame, links: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows ``(cls, n_links, component_id)`` for classes ``(cls, id, copies)`` of equal rows.

    ``links (a, b)`` connect classes, ``counts (cls, links)`` tell in parts how
    many rows a class is linked with besides its own copies. ``id`` is the
    smallest id of a class, ``component_id`` that of all linked classes.
    """
    counts = counts.groupBy("cls").agg(F.sum("links").alias("links"))
    components = connected_components(links).withColumnRenamed("id", "cls")
    found = work_table(
        classes.select("cls", "id", "copies").join(counts, "cls", "left")
        .join(components, "cls", "left").select(
            "cls", "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "cls").alias("component")), "linked-classes")
    smallest = work_table(found.groupBy("component").agg(F.min("id").alias("component_id")),
                          "component-ids")
    return found.join(smallest, "component").select("cls", "n_links", "component_id")
