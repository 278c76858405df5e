"""Join texts that share most of their word shingles: MinHash LSH forest, exact verification.

Each text has one signature per tree, a sequence of min-hashes; texts that share
a prefix in some tree are candidates. A long prefix needs more trees than a
short one to find texts at the threshold with the target recall, but brings
together fewer texts that merely share a passage. So each text starts at the
longest prefix and shortens it where that leaves it fewer candidates: near
copies do, texts with common boilerplate don't. A pair meets at the shorter
prefix of its two texts and is verified exactly on their whole shingle sets, in
the first tree where it meets.

Texts with equal shingle sets are one class and compared once. Large groups
are cut into tiles of bounded size, which return each class's number of links
and the smallest class it reaches, never the pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import (
    ROWS_AT_A_TIME,
    mixed,
    read_table,
    text_of,
    with_text_results,
    word_codes,
    word_grams,
    work_table,
)
from civicstat.llm.components import block_roots, class_groups

SHINGLE_WORDS = 5
MOST_TREES = 24
LONGEST_PREFIX = 8
# How much shorter than the longest the shortened prefix is.
SHORTENED_BY = 2
# Classes and shingles on one side of a tile at most about, unless one text has
# more, and shingles compared at a time.
TILE_SIZE = 2000
TILE_SHINGLES = 1 << 20
CHUNK = 1 << 14
# Bytes of shingles that a task sends to tiles at a time, about.
SENT_BYTES = 1 << 22


def trees_needed(length: int, threshold: float, missed: float) -> int:
    """Trees in which texts at ``threshold`` share a prefix somewhere, but for a share of ``missed``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(missed) / math.log1p(-threshold ** length))


def forest(threshold: float, recall: float) -> list[tuple[int, int]]:
    """The short and the long prefix, each as ``(length, trees)``.

    Each misses at most half of what ``recall`` allows, since a text may choose
    either.
    """
    needed = {n: trees_needed(n, threshold, (1 - recall) / 2) for n in range(1, LONGEST_PREFIX + 1)}
    longest = max([n for n, trees in needed.items() if trees <= MOST_TREES], default=1)
    return [(n, needed[n]) for n in sorted({max(1, longest - SHORTENED_BY), longest})]


def shingles(text: str) -> np.ndarray:
    """The sorted set of the text's runs of five words; shorter texts are one run."""
    return np.unique(word_grams(word_codes(text.split()), SHINGLE_WORDS))


def prefixes(found: np.ndarray, levels: list[tuple[int, int]]) -> np.ndarray:
    """A number for each tree's prefix of each length in ``levels``, shortest first."""
    longest, trees = levels[-1][0], max(n for _, n in levels)
    factors = np.random.default_rng(23).integers(
        0, 1 << 63, longest * trees, dtype=np.uint64)[:, None] * 2 + 1
    size = CHUNK // 4  # small enough for a processor's cache
    least = np.min([(factors * found[None, i:i + size]).min(axis=1)
                    for i in range(0, len(found), size)], axis=0)
    keys, out = np.zeros(trees, dtype=np.uint64), []
    for length, step in enumerate(least.reshape(longest, trees), start=1):
        keys = mixed(keys + step)
        out += [keys[:n] for at, n in levels if at == length]
    return np.concatenate(out).view(np.int64)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set on the left with each on the right."""
    both = left + right
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, number, count = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    used = count[number] > 1
    owner, number = owner[used], shared[number[used]]
    common = np.zeros((len(left), len(right)), dtype=np.int32)
    for first in range(0, int(shared[-1]) + 1 if len(shared) else 0, CHUNK):
        part = (number >= first) & (number < first + CHUNK)
        at, width = number[part] - first, min(CHUNK, int(shared[-1]) + 1 - first)
        bits = np.zeros((len(both), (width + 63) // 64), dtype=np.uint64)
        np.bitwise_or.at(bits, (owner[part], at >> 6), np.uint64(1) << (at & 63).astype(np.uint64))
        a, b = bits[:len(left)], bits[len(left):]
        for i, row in enumerate(a):
            common[i] += np.bitwise_count(b & row).sum(axis=1, dtype=np.int32)
    return common


def tile_links(rows: list[dict], threshold: float, first_tree: int = 0) -> tuple[np.ndarray, ...]:
    """Classes, numbers of linked rows and roots for the rows of one tile.

    Only pairs with a row that ``asks`` are compared, and only if they don't
    meet in a tree from ``first_tree`` on that comes before the tile's.
    """
    tree, same = rows[0]["tree"], rows[0]["a"] == rows[0]["b"]
    rows = list({(r["cls"], r["side"]): r for r in rows}.values())  # a text's row may be repeated
    rows.sort(key=lambda r: not r["asks"])
    a, b = ([r for r in rows if r["side"] == side] for side in (0, 1))
    if same:
        a, b = [r for r in a if r["asks"]], a
    elif not any(r["asks"] for r in b):
        a = [r for r in a if r["asks"]]
    elif not any(r["asks"] for r in a):
        b = [r for r in b if r["asks"]]
    if not a or not b:
        return (np.zeros(0, dtype=np.int64),) * 3
    sets = [[np.frombuffer(r["found"], dtype=np.uint64) for r in side] for side in (a, b)]
    common = common_counts(*sets)
    sizes = [np.array([len(s) for s in side]) for side in sets]
    linked = np.stack([c >= threshold * (n + sizes[1] - c) - 1e-9 for c, n in zip(common, sizes[0])])
    asks = [np.array([r["asks"] for r in side]) for side in (a, b)]
    linked &= asks[0][:, None] | asks[1]
    keys = [np.array([r["keys"] for r in side]) for side in (a, b)]
    for earlier in range(first_tree, tree):
        linked &= keys[0][:, earlier, None] != keys[1][None, :, earlier]
    if same:  # both sides start with the rows that ask, in the same order
        linked = np.triu(linked, 1)
    classes, copies = (([np.array([r[c] for r in side]) for side in (a, b)]) for c in ("cls", "copies"))
    roots = block_roots(linked, *classes)
    return (np.concatenate(classes), np.concatenate([linked @ copies[1], copies[0] @ linked]),
            np.concatenate(roots))


def choose_prefixes(meeting: DataFrame, short_trees: int) -> DataFrame:
    """``meeting (cls, tree, key, ...)`` without lone rows and with ``asks``: whether a class seeks partners there.

    The first ``short_trees`` trees hold short prefixes, the others long ones.
    A class seeks at the length with fewer candidates. Where that is the long
    one, it can still be found at the short one by those that seek there.
    """
    long = F.col("tree") >= short_trees
    sizes = work_table(meeting.groupBy("tree", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                       "prefix-sizes")
    met = work_table(meeting.join(sizes, ["tree", "key"]), "shared-prefixes")
    chosen = work_table(met.groupBy("cls").agg(
        (F.sum(F.when(long, F.col("n") - 1).otherwise(0))
         < F.sum(F.when(~long, F.col("n") - 1).otherwise(0))).alias("seeks_long")), "prefix-choices")
    return met.join(chosen, "cls").where(F.col("seeks_long") | ~long).select(
        *meeting.columns, (F.col("seeks_long") == long).alias("asks"))


def _linked_rows(docs: DataFrame, id_col: str, text_col: str, threshold: float,
                 recall: float) -> DataFrame:
    """Rows ``(id, text_hash, digest, n_links, component_id)``; no digest where there are no words."""
    levels = forest(threshold, recall)
    short_trees = levels[0][1]
    own = text_of(text_col)
    # Names a row's text in a second reading, also where there is no id.
    texts = docs.select(F.col(id_col).alias("id"), own.alias("text"),
                        F.xxhash64(own).alias("text_hash")).withColumn(
        "place", F.coalesce(F.col("id").cast("long"), "text_hash"))

    def start():
        def describe(part: list[str]) -> list[pa.Array]:
            sets = [shingles(t) for t in part]
            return [pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                             pa.binary()),
                    pa.array([prefixes(s, levels).tolist() if len(s) else None for s in sets],
                             pa.list_(pa.int64())),
                    pa.array([len(s) for s in sets], pa.int64())]

        return describe

    rows = work_table(with_text_results(texts, "text", start, "digest binary, keys array<long>, size long")
                      .drop("text"), "text-signatures")
    classes = work_table(
        rows.where("digest is not null").groupBy("digest").agg(
            F.min("id").alias("id"), F.min("place").alias("place"),
            F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"),
            F.first("size").alias("size"))
        .withColumn("cls", F.monotonically_increasing_id()), "text-classes")
    meeting = work_table(choose_prefixes(
        classes.select("cls", "size", F.posexplode("keys").alias("tree", "key")), short_trees), "text-prefixes")
    # Trees in which the same classes meet again add nothing.
    groups = meeting.groupBy("tree", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("cls")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "cls")).alias("y"),
        F.bool_or("asks").alias("asked")).where("n > 1 and asked")
    groups = work_table(
        groups.groupBy("n", "size", "x", "y", F.col("tree") >= short_trees).agg(
            F.min(F.struct("tree", "key")).alias("first"))
        .select("first.*", F.ceil(F.greatest(F.col("n") / TILE_SIZE, F.least(
            F.col("n"), F.col("size") / TILE_SHINGLES))).cast("int").alias("blocks")),
        "text-groups")
    block = F.pmod(F.xxhash64("cls"), F.col("blocks")).cast("int")
    tile = lambda o: F.struct("tree", "key", F.least("own", o).alias("a"),
                              F.greatest("own", o).alias("b"), (F.col("own") > o).cast("int").alias("side"), "asks")
    tiles = meeting.join(groups, ["tree", "key"]).withColumn("own", block).select(
        "cls", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), tile)).alias("tile"))
    wanted = work_table(tiles.groupBy("cls").agg(F.collect_list("tile").alias("tiles")).join(
        classes, "cls").select("cls", "place", "digest", "copies", "keys", "tiles"), "text-candidates")

    schema = ("tree int, key long, a int, b int, side int, asks boolean, cls long, copies long, "
              "keys array<long>, found binary")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(),
                 pa.int64(), pa.list_(pa.int64()), pa.binary()]
        names = [f.split()[0] for f in schema.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        out, waiting = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME // 4):
                for r in batch.slice(first, ROWS_AT_A_TIME // 4).to_pylist():
                    found = shingles(r["text"]).tobytes()
                    if xxhash.xxh3_128_digest(found) != r["digest"]:
                        continue
                    for t in r["tiles"]:
                        out.append((*t.values(), r["cls"], r["copies"], r["keys"], found))
                        waiting += len(found)
                        if waiting >= SENT_BYTES:
                            yield pack(out)
                            out, waiting = [], 0
        if out:
            yield pack(out)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (r for batch in batches for first in range(0, batch.num_rows, ROWS_AT_A_TIME)
                for r in batch.slice(first, ROWS_AT_A_TIME).to_pylist())
        for (tree, *_), rows in itertools.groupby(each, lambda r: (r["tree"], r["key"], r["a"], r["b"])):
            cls, links, roots = tile_links(list(rows), threshold, short_trees if tree >= short_trees else 0)
            if (some := links > 0).any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[some], pa.int64()) for x in (cls, links, roots)],
                    names=["cls", "links", "root"])

    names = ["tree", "key", "a", "b"]
    dealt = texts.select("place", "text").join(wanted, "place").drop("place").mapInArrow(deal, schema)
    links = work_table(dealt.repartition(*names).sortWithinPartitions(*names).mapInArrow(
        verify, "cls long, links long, root long"), "text-links")
    found = class_groups(
        classes, links.select(F.col("cls").alias("a"), F.col("root").alias("b")), links)
    found = work_table(found.join(classes.select("cls", "digest"), "cls"), "text-components")
    return rows.select("id", "text_hash", "digest").join(found, "digest", "left").select(
        "id", "text_hash", "digest",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def link_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Rows ``(id, n_links, component_id, kept)``, one for each row of ``docs``.

    Texts link if the Jaccard similarity of their sets of five-word runs is
    ``threshold`` or more; ``n_links`` counts the other rows so linked.
    ``component_id`` is the smallest id reachable by links, and the row that has
    it is kept. Null texts and texts without words link with nothing. Rows that
    repeat an id count as further texts; rows without an id are kept. Other
    columns are left out.
    """
    return _linked_rows(docs, id_col, text_col, threshold, recall).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """The rows of ``docs`` that stand for their group of linked texts, with all columns.

    Texts without words are copies of each other here: the one with the
    smallest id stays. Of rows with the same id and the same runs of words one
    stays; other rows that share an id are told apart by their texts. Rows
    without an id stay.
    """
    rows = work_table(_linked_rows(docs, id_col, text_col, threshold, recall).where(
        "id is not null"), "linked-rows")
    first_wordless = rows.where("digest is null").agg(F.min("id")).first()[0]
    stays = F.col("id") == F.when(F.col("digest").isNull(), F.lit(first_wordless)).otherwise(
        F.col("component_id"))
    repeated = work_table(
        rows.where(stays).groupBy("id", "digest").agg(
            F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("text_hash"))
        .where("n > 1").select("id", "text_hash", F.col("digest").alias("same")), "repeated-rows")
    again = rows.where(stays).join(repeated.select(F.col("id").alias("of"), "same"),
                                   (F.col("id") == F.col("of")) & F.col("digest").eqNullSafe(F.col("same")))
    dropped = work_table(rows.where(~stays).select("id", "text_hash").union(
        again.select("id", "text_hash")), "near-duplicates")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         F.col(id_col).alias("id"), F.xxhash64(text_of(text_col)).alias("text_hash"))
    names = ["id", "text_hash"]
    one_of_each = packed.join(repeated, names, "left_semi").dropDuplicates(names)
    return packed.join(dropped, names, "left_anti").union(one_of_each).select("doc.*")


def document_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and representative of every document."""
    return link_texts(read_table(spark, folder, "documents"))
