"""Small derived tables, written so that Spark knows their size when it plans joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicstat.session import new_work_dir


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared work folder and read it back.

    Spark then chooses the join by the table's bytes: it broadcasts a small
    one and shuffles a large one. The files also survive lost executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
