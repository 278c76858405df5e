"""Order MinHash fingerprints, whose likeness follows edit distance.

A text's k-mers are runs of words, numbered by occurrence so that repeats
count. Each sketch hashes them anew, selects the smallest ones, puts these
back in text order and hashes the tuple. Two texts share a sketch when the
same k-mers are selected and stand in the same order, so moved passages
lower the likeness as edits do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import ROWS_AT_A_TIME, mixed, read_table, word_codes, word_grams

WORDS_PER_GRAM = 3
SKETCHES = 64
SELECTED = 2
FIRST_ID = -(1 << 63)
# The largest double that is also a 64-bit integer.
LARGEST_CUT = float((1 << 63) - 1024)
# K-mers hashed at a time; bounds memory for very long texts.
CHUNK = 1 << 13

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(17).integers(0, 1 << 63, SKETCHES, dtype=np.uint64) * 2 + 1


def fingerprint(text: str) -> np.ndarray:
    """One 16-bit number per sketch. A text without words gets zeros."""
    words = text.split()
    if not words:
        return np.zeros(SKETCHES, dtype=np.uint16)
    grams = word_grams(word_codes(words), WORDS_PER_GRAM)
    order = np.argsort(grams, kind="stable")
    ordered, places = grams[order], np.arange(len(grams))
    new = np.append(True, ordered[1:] != ordered[:-1])
    occurrence = np.empty(len(grams), dtype=np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    numbered = mixed(grams + occurrence * _MIX)

    rows = np.arange(SKETCHES)
    best = np.empty((SKETCHES, 0), dtype=np.uint64)
    at = np.empty((SKETCHES, 0), dtype=np.int64)
    for first in range(0, len(grams), CHUNK):
        values = _FACTORS[:, None] * numbered[None, first:first + CHUNK]
        for _ in range(min(SELECTED, values.shape[1])):
            least = values.argmin(axis=1)
            best = np.column_stack([best, values[rows, least]])
            at = np.column_stack([at, least + first])
            values[rows, least] = np.uint64((1 << 64) - 1)
        if best.shape[1] > SELECTED:
            keep = np.argsort(best, axis=1, kind="stable")[:, :SELECTED]
            best, at = best[rows[:, None], keep], at[rows[:, None], keep]
    tuples = np.zeros(SKETCHES, dtype=np.uint64)
    for place in np.sort(at, axis=1).T:
        tuples = mixed(tuples * _MIX + grams[place] + np.uint64(1))
    return (tuples >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of sketches that two fingerprints have in common."""
    return float((a == b).mean())


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _with_next_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows dealt in blocks of consecutive ids, each followed by the next block's first row.

    The row after the last is the first. Only the blocks' bounds, as many as
    there are shuffle partitions, reach the driver.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST_ID)).alias("number"),
                       F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(rows.approxQuantile("number", [i / n for i in range(1, n)], 0.1 / n))
    cuts = np.minimum(cuts, LARGEST_CUT).astype(np.int64)

    @F.pandas_udf("int")
    def block_of(number: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, number, side="right"), dtype="int32")

    starts = rows.select("number").withColumn("block", block_of("number")).groupBy("block").agg(
        F.min("number").alias("first")).orderBy("block").collect()
    firsts = np.array([r["first"] for r in starts], dtype=np.int64)
    blocks = np.array([r["block"] for r in starts], dtype=np.int32)

    @F.pandas_udf("array<int>")
    def blocks_of(number: pd.Series) -> pd.Series:
        """A row's own block, and the one before it if the row is the first of its own."""
        at = np.searchsorted(firsts, number, side="right") - 1
        return pd.Series([blocks[[i, i - 1]] if first else blocks[[i]]
                          for i, first in zip(at, firsts[at] == number)], dtype=object)

    return (
        rows.withColumn("blocks", blocks_of("number"))
        .select(F.posexplode("blocks").alias("place", "block"), "number", "id", "text")
        .select("block", (F.col("place") == 1).alias("guest"), "number", "id", "text")
        .repartitionByRange(n, "block").sortWithinPartitions("block", "guest", "number", "text")
    )


def compare_with_next(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited text, and compare both with the next text.

    The next text is that of the next larger id, after the last the first;
    null ids come first, rows with equal ids follow by text. The edited text
    ends in the first half of the next one. Null texts are empty. Returns
    ``(id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next)``; other columns are left out.
    """
    schema = (f"{id_col} long, n_chars long, edited string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                found = []
                for row in zip(*batch.slice(first, ROWS_AT_A_TIME).to_pydict().values()):
                    _, guest, _, i, text = row
                    own = fingerprint(text)
                    if last is not None and not last[0]:
                        _, last_id, last_text, had = last
                        edited = edited_text(last_text, text)
                        new = fingerprint(edited)
                        found.append((last_id, len(last_text), edited, had.tobytes().hex(),
                                      new.tobytes().hex(), likeness(had, new), likeness(had, own)))
                    last = guest, i, text, own
                if found:
                    kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                        names=[id_col, "n_chars", "edited", "fingerprint", "edited_fingerprint",
                               "near_edited", "near_next"])

    return _with_next_row(docs, id_col, text_col).mapInArrow(compare, schema)


def document_fingerprints_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are."""
    return compare_with_next(read_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")
