"""Small DataFrames built from literal values on the JVM side.

``spark.createDataFrame`` on Python rows ships pickled rows to Python
workers; for a handful of known values (a job outcome list, a fixed lookup)
it is cheaper to let Spark build the rows from literal expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """A DataFrame of ``rows`` with the schema given as DDL (``"a int, b string"``)."""
    schema = T.StructType.fromDDL(ddl)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name, pairing them as a balanced tree.

    Each union is analyzed when it is built; pairing keeps the analyzed
    plans shallow instead of re-analyzing an ever longer chain.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    while len(frames) > 1:
        paired = [a.unionByName(b) for a, b in zip(frames[::2], frames[1::2])]
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]
