"""Shared helpers: tables, work tables in the shared folder, and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.session import new_work_dir

# Rows that a Python worker handles at a time. Bounds its memory for long
# texts; results do not depend on it.
ROWS_AT_A_TIME = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share, and read it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and Spark knows the table's size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text"):
    """The text as a column; null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def with_text_results(df: DataFrame, text_col: str,
                      start: Callable[[], Callable[[list[str]], list[pa.Array]]],
                      results: str) -> DataFrame:
    """Add columns that Python computes from whole texts (null: the empty text).

    ``start`` runs once per task and returns the function that maps a list of
    texts to one Arrow array for each field of ``results`` (DDL). All other
    columns pass through; a column named like a result is replaced.
    """
    added = T.StructType.fromDDL(results)
    kept = df.drop(*[f for f in added.fieldNames() if f != text_col])
    schema = T.StructType([*kept.schema.fields, *added.fields])
    names, at = schema.fieldNames(), kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                texts = [t or "" for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(texts)], names=names)

    return kept.mapInArrow(run, schema)


# Words whose hashes a worker remembers before it starts afresh; bounds its
# memory, results do not depend on it.
REMEMBERED_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


_hashes = _WordHashes()


def word_codes(words: list[str]) -> np.ndarray:
    """A 64-bit number for each word, the same in every worker."""
    if len(_hashes) > REMEMBERED_WORDS:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` words; fewer words make one shorter run."""
    size = min(size, len(codes))
    grams = np.zeros(len(codes) - size + 1 if size else 0, dtype=np.uint64)
    for i in range(size):
        grams = mixed(grams + codes[i:i + len(grams)])
    return grams
