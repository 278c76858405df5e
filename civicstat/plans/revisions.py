"""What a new publication changes on the dashboard: figures added, removed or restated.

A publication is reduced to its figures, one small table of
``(report, row_key, figure, value)``. Kept from one publication to the next,
that table is all that a comparison needs; earlier sources are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.operators.frames import union_all
from civicstat.operators.joins import written_table
from civicstat.plans import jobs
from civicstat.sources.tables import SourceTables, tables_of

FIGURE = ["report", "row_key", "figure"]
# Differences up to this share of the old value, or up to this amount for
# values below 1, come from the order of summing.
TOLERANCE = 1e-9


def figures(report: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows ``(report, row_key, figure, value)``: each numeric column of each report row.

    ``row_key`` joins the row's ``key`` values; a report of one row has no key.
    Where rows share a key, the greatest value stands.
    """
    numeric = [f.name for f in rows.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in key]
    row_key = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in key])
    return (
        rows.groupBy(row_key.alias("row_key"))
        .agg(*[F.max(F.col(c).cast("double")).alias(c) for c in numeric])
        .unpivot("row_key", numeric, "figure", "value")
        .select(F.lit(report).alias("report"), "row_key", "figure", "value")
    )


def publication_figures(spark: SparkSession, source: str | SourceTables) -> DataFrame:
    """The figures of every scheduled report, computed from ``source`` whether or not checks pass."""
    t, found = tables_of(spark, source), []
    for job in jobs.REPORT_JOBS:
        built = jobs.with_derived(job, job.build(t))
        found += [figures(out.report, built[name], out.sink.sort_by)
                  for name, out in job.outputs.items() if out.sink.kind == "csv"]
    return union_all([*found, figures("air_quality_latest", jobs.air_table(t), ["pollutant", "GeoID"])])


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows ``(report, row_key, figure, status, old_value, new_value)`` where two publications differ.

    A figure is ``added``, ``removed`` or ``changed``; a value that becomes
    null, or was null, is changed.
    """
    before, after = F.col("old_value"), F.col("new_value")
    apart = F.abs(after - before) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(before))
    status = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~before.eqNullSafe(after) & F.coalesce(apart, F.lit(True)), "changed")
    )
    return (
        old.select(*FIGURE, F.col("value").alias("old_value"), F.lit(True).alias("in_old"))
        .join(new.select(*FIGURE, F.col("value").alias("new_value"), F.lit(True).alias("in_new")),
              FIGURE, "full_outer")
        .select(*FIGURE, status.alias("status"), "old_value", "new_value")
        .where("status is not null")
    )


def report_revisions(spark: SparkSession, old: str | SourceTables, new: str | SourceTables) -> DataFrame:
    """:func:`revisions` between the reports computed from two states of the source tables."""
    return revisions(*[written_table(publication_figures(spark, source), "publication-figures")
                       for source in (old, new)])
