"""Embedding whitening: principal components of all vectors, each scaled to variance 1.

Entries are read as fixed-point numbers, so that the sums and products that
tasks add up are whole numbers and exact in any order. Only matrices of the
vectors' dimension reach the driver, whose eigenvectors are found in single
precision and then refined (:mod:`civicstat.llm.eigenvectors`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.llm.common import read_table, work_table
from civicstat.llm.eigenvectors import refined_eigenvectors

# Fixed-point steps per unit, and components kept.
STEPS_PER_UNIT = 64
COMPONENTS = 32
# Variances below this part of the total are rounding, not variance.
NO_VARIANCE = 1e-15


def dimension(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors without a null or non-finite entry have (ties: the smaller)."""
    found = vectors.select(whole_size(vector_col).alias("size")).where("size > 0").groupBy(
        "size").count().orderBy(F.desc("count"), "size").limit(1).collect()
    return found[0]["size"] if found else 0


def whole_size(vector_col: str) -> Column:
    """Length of a vector whose entries are all finite; null for others."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.size(v))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Rows of an Arrow list column whose lists all have ``size`` entries."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def product_sums(vectors: DataFrame, vector_col: str, size: int,
                 centre: np.ndarray | None = None) -> np.ndarray:
    """Sums of all products of two entries of ``[vector - centre, 1]``, as a matrix.

    Its last row holds the sums of the entries and the number of vectors;
    without ``centre`` only that row is returned.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = np.hstack([matrix(batch.column(0), size), np.ones((batch.num_rows, 1))])
                if centre is None:
                    total = total + x.sum(axis=0)[None]
                else:
                    x[:, :-1] -= centre
                    total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], names=["i", "sums"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(t["sums"], size + 1).sum(axis=0) for t in tables)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total])],
                                         names=["i", "sums"])

    kind = "i int, sums array<double>"
    parts = vectors.select(vector_col).mapInArrow(partial, kind)
    rows = parts.groupBy("i").applyInArrow(add, kind).toArrow().sort_by("i")["sums"]
    return matrix(rows.combine_chunks(), size + 1) if len(rows) else np.zeros((1, size + 1))


@dataclass(frozen=True)
class Whitening:
    """What turns a fixed-point vector into whitened components."""

    n: int
    sums: np.ndarray        # of the fixed-point vectors, exact
    components: np.ndarray  # a unit vector in each column
    variances: np.ndarray
    explained: np.ndarray   # each component's part of the total variance

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of each row of ``x``; NaN where a component has no variance."""
        scale = np.where(self.explained > NO_VARIANCE, self.variances, np.nan)
        return (x - self.sums / self.n) @ self.components / np.sqrt(scale)


def fixed_point(vectors: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Whole rows whose vector has ``size`` entries, in fixed-point steps (rounded down)."""
    steps = F.transform(F.col(vector_col).cast("array<double>"),
                        lambda x: F.floor(x * STEPS_PER_UNIT).cast("double"))
    return vectors.where(whole_size(vector_col) == size).withColumn(vector_col, steps)


def fit(fixed: DataFrame, vector_col: str, size: int, components: int = COMPONENTS) -> Whitening:
    """Principal components of all rows of ``fixed`` (see :func:`fixed_point`)."""
    total = product_sums(fixed, vector_col, size)[-1]
    n, sums = int(total[-1]), total[:-1]
    centre = np.rint(sums / max(n, 1))
    products = product_sums(fixed, vector_col, size, centre) if n else np.zeros((size + 1, size + 1))
    # What rounding the centre left over is taken off exactly.
    rest = products[-1, :-1].astype(np.longdouble)
    covariance = (products[:-1, :-1] - np.outer(rest, rest) / max(n, 1)) / max(n, 1)
    variances, directions = refined_eigenvectors(covariance)
    explained = variances / max(float(np.trace(covariance)), np.finfo(float).tiny)
    return Whitening(n, sums, directions[:, :components], variances[:components], explained[:components])


def identity_error(whitened: DataFrame, column: str, size: int) -> float:
    """Largest absolute entry of the covariance of all ``whitened`` vectors minus the identity.

    Components without variance are left out.
    """
    total = product_sums(whitened, column, size)[-1]
    if not total[-1]:
        return 0.0
    found = product_sums(whitened, column, size, total[:-1] / total[-1])[:-1, :-1] / total[-1]
    return float(np.nanmax(np.abs(found - np.eye(size)), initial=0.0))


def whiten(vectors: DataFrame, vector_col: str = "embedding",
           components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """Add ``whitened``, the leading whitened components of every vector, and return the fit too.

    Rows are left out whose vector is null, empty, holds a null or non-finite
    entry, or has another length than most. Entries are read in steps of 1/64
    and should stay below 2**40 in size. Vectors of fewer dimensions than
    ``components`` give as many components as they have; a component in which
    all vectors agree has no variance and is NaN. Repeated rows count as often
    as they occur; other columns pass through, an earlier ``whitened`` is replaced.
    """
    size = dimension(vectors, vector_col)
    fixed = fixed_point(vectors, vector_col, size)
    fitted = fit(fixed, vector_col, size, components)
    kept = vectors.where(whole_size(vector_col) == size).drop(
        *(["whitened"] if vector_col != "whitened" else []))
    at = kept.columns.index(vector_col)
    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(pc.cast(batch.column(at), pa.list_(pa.float64())), size)
                found = fitted.apply(np.floor(x * STEPS_PER_UNIT))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found))],
                                                 names=schema.fieldNames())

    return kept.mapInArrow(project, schema), fitted


def whitened_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each embedding and component, with figures that verify the fit.

    ``deviation`` is the squared distance of the vector from the mean, times
    the squared number of vectors, in whole fixed-point steps (null where it
    exceeds a long). ``identity_error`` tells how far the whitened vectors are
    from uncorrelated components of variance 1.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    out, fitted = whiten(vectors)
    out = work_table(out, "whitened")
    error = identity_error(out, "whitened", len(fitted.variances)) if fitted.n else 0.0
    number = lambda values, kind: F.lit([kind(v) for v in values]) if len(values) else F.array()
    off = F.zip_with("embedding", number(fitted.sums, int), lambda c, s: F.try_subtract(
        F.try_multiply(F.floor(c.cast("double") * STEPS_PER_UNIT), F.lit(fitted.n).cast("long")),
        s.cast("long")))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, x: F.try_add(a, F.try_multiply(x, x)))
    rows = out.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "value"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        "deviation", F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.get(number(fitted.explained, float), F.col("i")).cast("double").alias("explained"),
        F.lit(error).alias("identity_error"))
