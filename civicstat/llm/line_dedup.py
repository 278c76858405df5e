"""Drop lines that repeat across documents, keeping each in the first document that holds it.

Two Bloom filters are built in one pass: one of the lines seen once, one of
those seen again. They have a fixed size and are merged piece by piece in
parallel. Only lines that the second filter holds, the suspected repeats, are
shuffled, as digests, to confirm them exactly and to find the first document
of each. A fuller filter sends more lines to the exact step and changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import ROWS_AT_A_TIME, read_table, work_table

# Size of each filter: 16 MB, which the driver gathers once and broadcasts.
FILTER_BITS = 1 << 27
PIECE_BYTES = 1 << 13
SHORTEST_LINE = 10
# Lines that a task holds before it adds them to its filters.
LINES_AT_A_TIME = 200_000
RESULTS = ("n_lines", "n_dropped")
LAST_ID = (1 << 63) - 1


def line_keys(text: bytes, shortest: int = SHORTEST_LINE) -> list[bytes | None]:
    """Digest of each line's key, or None where the key is too short to count.

    A key is the line without ASCII white space at its ends and with A-Z in
    lower case; its length counts code points.
    """
    digest = xxhash.xxh3_128_digest
    keys = []
    for line in text.split(b"\n"):
        key = line.strip().lower()
        long = len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest)
        keys.append(digest(key) if long else None)
    return keys


def bit_places(digests: np.ndarray) -> np.ndarray:
    """Two places in the filter for each digest, given as pairs of 64-bit numbers."""
    return (digests & np.uint64(FILTER_BITS - 1)).astype(np.int64)


class SeenLines:
    """The two filters of one task."""

    def __init__(self):
        self.once = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        self.twice = np.zeros(FILTER_BITS // 8, dtype=np.uint8)

    def add(self, digests: list[bytes]) -> None:
        """Add digests, of which each document gives a line's once."""
        if not digests:
            return
        pairs = np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)
        places = bit_places(pairs)
        # A line repeated among these has equal places in sorted order.
        places = places[np.lexsort(places.T)]
        again = np.append(False, (places[1:] == places[:-1]).all(axis=1))
        again |= holds(self.once, places)
        for bits, at in ((self.twice, places[again].ravel()), (self.once, places.ravel())):
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))


def holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a filter has both bits of each row of places."""
    return ((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(first, ROWS_AT_A_TIME).to_pydict()


def repeated_line_filter(rows: DataFrame) -> np.ndarray:
    """The filter of lines seen in more than one row ``(text binary)``."""
    schema = "piece int, once binary, twice binary"

    def pieces(filters: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
        items = list(filters.items())
        for first in range(0, len(items), ROWS_AT_A_TIME):
            part = items[first:first + ROWS_AT_A_TIME]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in part], pa.int32()),
                 pa.array([o.tobytes() for _, (o, _) in part], pa.binary()),
                 pa.array([t.tobytes() for _, (_, t) in part], pa.binary())],
                names=["piece", "once", "twice"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting = SeenLines(), []
        for part in _texts(batches):
            for text in part["text"]:
                waiting += {k for k in line_keys(text) if k}
                if len(waiting) >= LINES_AT_A_TIME:
                    seen.add(waiting)
                    waiting = []
        seen.add(waiting)
        once, twice = (b.reshape(-1, PIECE_BYTES) for b in (seen.once, seen.twice))
        yield from pieces({int(i): (once[i], twice[i]) for i in np.flatnonzero(once.any(axis=1))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple] = {}
        for part in _texts(batches):
            for piece, *bits in zip(part["piece"], part["once"], part["twice"]):
                once, twice = (np.frombuffer(b, dtype=np.uint8) for b in bits)
                if piece in merged:
                    had, had_twice = merged[piece]
                    # A line in both parts has its bits in both filters of lines seen once.
                    once, twice = had | once, had_twice | twice | (had & once)
                merged[piece] = once, twice
        yield from pieces({k: (o[:0], t) for k, (o, t) in merged.items() if t.any()})

    found = rows.mapInArrow(build, schema).repartition("piece").mapInArrow(merge, schema)
    bits = np.zeros((FILTER_BITS // 8 // PIECE_BYTES, PIECE_BYTES), dtype=np.uint8)
    for batch in found.select("piece", "twice").toArrow().to_batches():
        for piece, twice in zip(*batch.to_pydict().values()):
            bits[piece] = np.frombuffer(twice, dtype=np.uint8)
    return bits.ravel()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines dropped from the text, and ``n_lines`` and ``n_dropped``.

    A line whose key is long enough and occurs in several documents stays only
    in the one with the smallest id; there, all its repeats stay. Rows with
    the same id are one document; a null id counts as the largest. A null text
    is one empty line and becomes empty. Columns named like a result are
    replaced; all others pass through.
    """
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    others = [c for c in docs.columns if c not in (text_col, *RESULTS)]
    small = docs.select(number.alias("id"), text.alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(small))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches):
            found = [(i, k) for i, t in zip(part["id"], part["text"])
                     for k in {k for k in line_keys(t) if k}]
            if found:
                pairs = np.frombuffer(b"".join(k for _, k in found), np.uint64).reshape(-1, 2)
                kept = np.flatnonzero(holds(shared.value, bit_places(pairs))).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found[j][0] for j in kept], pa.int64()),
                     pa.array([found[j][1] for j in kept], pa.binary())], names=["id", "line"])

    suspects = work_table(small.mapInArrow(suspect, "id long, line binary"), "suspected-lines")
    firsts = work_table(
        suspects.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("line", "first"), "repeated-lines")
    dropped = suspects.join(firsts, "line").where("id > first").groupBy("id").agg(
        F.collect_set("line").alias("lines"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                texts, n_lines, n_dropped = [], [], []
                for t, gone in zip(part["text"].to_pylist(), part["lines"].to_pylist()):
                    lines = t.split(b"\n")
                    kept = lines
                    if gone:
                        gone = set(gone)
                        kept = [x for x, k in zip(lines, line_keys(t)) if k not in gone]
                    texts.append(b"\n".join(kept).decode())
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                     pa.array(n_dropped, pa.int64())], names=["row", "text", *RESULTS])

    packed = docs.select(number.alias("id"), text.alias("text"),
                         F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    joined = packed.join(dropped, "id", "left").select("row", "text", "lines")
    row = packed.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(keep, f"row {row}, text string, n_lines long, n_dropped long")
    places = {c: F.col(f"row.`{c}`") for c in others} | {text_col: F.col("text").alias(text_col)}
    return out.select(*[places[c] for c in docs.columns if c in places], *RESULTS)


def document_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many were dropped as repeats, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", *RESULTS, F.sha2("text", 256).alias("kept_sha256"))
