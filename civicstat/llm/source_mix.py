"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

Every source gets a share of the words by its weight, at most a few times
what it has. Within a source each document's expected number of copies is
added up along a fixed order, a random offset is added once, and a document
is emitted once for each whole number that its stretch of the sum crosses.
Rows are ordered by size, so that long and short documents are taken alike
and a source's words come close to its target.

The running sums need no task that holds a whole source: rows are dealt into
about as many blocks as a block has rows, and blocks start where the sums of
the earlier ones end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.common import read_table, text_of, work_table

RESULTS = ("source_size", "target", "copies")
# Offsets are multiples of this fraction, which adds to whole numbers exactly.
OFFSET_STEPS = 1 << 20


def word_count(text_col: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.regexp_count(text_of(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Rows ``(source, number, source_size, target)`` from rows ``(source, size)``.

    Sources weigh ``weights`` in turn, in code-point order with null last,
    and share the words of all sources. No target exceeds ``max_repeats``
    times its source's size; what that leaves over goes to the others by
    weight. Where all sources but the capped ones stand at ``level`` times
    their weight, the level is the largest that any number of capped sources
    gives, taken in the order in which a rising level reaches their caps.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    reached = Window.orderBy(F.col("cap") / F.col("weight"), "number").rowsBetween(
        Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(reached), F.lit(0))
    level = (F.sum("source_size").over(everything) - before("cap")) / (
        F.sum("weight").over(everything) - before("weight"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.col("number") - 1) % len(weights) + 1))
        .withColumn("cap", max_repeats * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "number", "source_size",
                F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
                .alias("target"))
    )


def mix_sources(rows: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size", weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3,
                seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    Rows with a null source form a source of their own, a null size counts as
    0, and null ids and repeated rows are rows like any other. Columns named
    like a result are replaced, others pass through. The same rows and seed
    give the same copies.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in RESULTS]).alias("row"),
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
        # Tells rows apart that share id and size, whatever partition they are in.
        F.xxhash64(*[F.col(f"`{c}`") for c, kind in rows.dtypes
                     if c not in RESULTS and "map<" not in kind]).alias("mark"),
        # Sizes within a tenth of each other count as alike.
        F.floor(10 * F.log1p(size)).cast("int").alias("size_class"))
    # Written once, so that sizes computed from texts are not computed for every use.
    small = work_table(packed.select("id", "source", "size", "size_class"), "mix-rows")
    classes = small.groupBy("source", "size_class").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    classes = work_table(classes, "mix-size-classes")
    targets = source_targets(classes, weights, max_repeats).withColumnRenamed("source", "owner")
    classes = work_table(
        classes.join(targets, F.col("source").eqNullSafe(F.col("owner"))).select(
            "owner", F.col("size_class").alias("class"), "number", "source_size", "target",
            F.ceil(F.sqrt("n")).alias("blocks")), "mix-targets")

    def in_blocks(df: DataFrame) -> DataFrame:
        same = F.col("source").eqNullSafe(F.col("owner")) & (F.col("size_class") == F.col("class"))
        return df.join(classes, same).withColumn(
            "block", F.pmod(F.xxhash64("id", "size"), F.col("blocks")))

    key = ["number", "size_class", "block"]
    earlier = Window.partitionBy("number").orderBy("size_class", "block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = in_blocks(small).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(
        *key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy(*key).orderBy("id", "size", "mark")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    until = lambda rank: F.floor(offset + rank * each)
    rank = F.col("start") + F.col("place")
    return (
        in_blocks(packed).withColumn("place", F.row_number().over(within)).join(starts, key)
        .select("row.*", "source_size", "target",
                (until(rank) - until(rank - 1)).cast("int").alias("copies"))
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each repeated ``copies`` times, or left out.

    Null and empty texts have no words and are taken at their source's rate like
    others. Null sources are a source of their own, repeated rows and null ids
    are rows like any other, and all columns are kept. The same rows give the
    same mix however they are partitioned.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(text_col).alias("size"))
    mixed = mix_sources(sized, "id", "source", "size", **options)
    return mixed.where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a 5 : 2 : 1 mix of the sources takes."""
    sizes = work_table(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("size")), "mix-sizes")
    return mix_sources(sizes).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
