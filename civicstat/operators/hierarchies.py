"""Ancestors in tables where rows name their parent.

Chains are followed by doubling: every step looks twice as far up, so even
long chains take few joins. Each step is written to the shared work folder,
which keeps plans short and lets Spark choose the join by measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.operators.joins import written_table


def cut_circles(parents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows ``(within..., id, parent)`` without that of the smallest id of each circle of parents.

    ``id`` is unique inside each hierarchy, which the columns ``within`` name.
    """
    found = parents.select(*within, "id", F.col("parent").alias("up"), F.col("parent").alias("least"),
                           F.lit(True).alias("new"))
    left, size = found.count(), None
    while left and size != (left, 0):
        above = found.select(*within, F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("least").alias("next_least"))
        # Chains that end drop out, so only rows in or below circles stay.
        found = written_table(found.join(above, [*within, "up"]).select(
            *within, "id", F.col("next").alias("up"), F.least("least", "next_least").alias("least"),
            (F.col("next_least") < F.col("least")).alias("new")), "ancestors")
        before = left
        left, changed = found.agg(F.count(F.lit(1)), F.count_if("new")).first()
        size = (before, changed)
    # Only a row in a circle is among its own ancestors.
    return parents.join(found.where("least = id").select(*within, "id"), [*within, "id"], "left_anti")


def below_marked(parents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The ids, with ``within``, that have a marked ancestor.

    ``parents`` has rows ``(within..., id, parent, marked)`` without circles;
    ``marked`` tells whether the parent is marked.
    """
    up = F.when(~F.col("marked"), F.col("parent"))
    state = written_table(parents.select(*within, "id", up.alias("up"), F.col("marked").alias("found")),
                          "ancestors")
    while not state.where("up is not null").isEmpty():
        above = state.select(*within, F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("found").alias("next_found"))
        further = state.where("up is not null").join(above, [*within, "up"], "left").select(
            *within, "id", F.col("next").alias("up"),
            F.coalesce("next_found", F.lit(False)).alias("found"))
        state = written_table(state.where("up is null").unionByName(further), "ancestors")
    return state.where("found").select(*within, "id")
