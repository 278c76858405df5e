"""Reusable aggregation building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(summary: DataFrame, value: str, name: str,
                   within: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = value / sum(value) over the rows (within groups, if given).

    Meant for summaries that are already aggregated (a handful of rows per
    group), where a window over each group is cheap. NULL values are left
    out of the total; a zero total gives NULL.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(value)).over(w)
    return summary.withColumn(name, F.try_divide(F.col(value), total).cast("double"))


def counts_and_proportions(rows: DataFrame, keys: Sequence[str],
                           within: Sequence[str] = ()) -> DataFrame:
    """Row count per key and its proportion within ``within`` groups (or overall)."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(counts, "count", "proportion", within)


def best_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row of each key under ``order``.

    Planned as a partial (map-side) group limit before the shuffle and a
    final one after it, so a key with many rows is cut down before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def change_ratio(new: Column, base: Column) -> Column:
    """(new - base) / base as a fraction; NULL when base is 0 or NULL."""
    return F.try_divide(new - base, base).cast("double")
