"""Plausibility checks on report outputs.

Every check is one aggregation that returns a single row
``(check, n_rows, n_failed, passed)``; checks of one report are unioned, so
only these few rows ever reach the driver. Rules:

* NULL (and NaN) never satisfies a bound, so it counts as a failure.
* An empty table passes a range check (nothing violates it); use
  :func:`non_empty_check` where rows are required.

A report's rules are stated once, as :class:`Rule` and :class:`GroupRule`.
:func:`rule_checks` turns them into verdicts and :func:`failing_rows` into the
rows to mend, so the two cannot disagree.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.operators.frames import union_all

CHECK_COLUMNS = ("check", "n_rows", "n_failed", "passed")

# Why a row, a group or a whole report is listed by :func:`failing_rows`.
OUT_OF_RANGE = "out_of_range"
MISSING_GROUP = "missing_group"
NO_ROWS = "no_rows"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def within(value: Column | str, low=None, high=None, low_strict=False, high_strict=False) -> Column:
    """Bound test that is never NULL: NULL and NaN fail."""
    v = _col(value).cast("double")
    ok = v.isNotNull() & ~F.isnan(v)
    if low is not None:
        ok = ok & ((v > low) if low_strict else (v >= low))
    if high is not None:
        ok = ok & ((v < high) if high_strict else (v <= high))
    return F.coalesce(ok, F.lit(False))


def _result(name: str, n_rows: Column, n_failed: Column) -> list[Column]:
    return [
        F.lit(name).alias("check"),
        n_rows.cast("long").alias("n_rows"),
        n_failed.cast("long").alias("n_failed"),
        (n_failed == 0).alias("passed"),
    ]


# A check over one table: (name, rows-checked aggregate, failures aggregate).
CheckSpec = tuple[str, Column, Column]


def range_spec(name: str, value: Column | str, low=None, high=None,
               low_strict=False, high_strict=False) -> CheckSpec:
    """Every value lies within the bounds."""
    ok = within(value, low, high, low_strict, high_strict)
    return name, F.count(F.lit(1)), F.count_if(~ok)


def latest_row_spec(name: str, period: Column | str, value: Column | str,
                    low=None, high=None) -> CheckSpec:
    """The value of the newest period lies within the bounds; older rows are ignored."""
    n = F.count(F.lit(1))
    ok = within(F.max_by(_col(value), _col(period)), low, high)
    return name, F.least(n, F.lit(1)), F.when((n > 0) & ~ok, F.lit(1)).otherwise(F.lit(0))


def max_below_spec(name: str, value: Column | str, cap, where: Column | None = None) -> CheckSpec:
    """The largest value (optionally among selected rows) is strictly below ``cap``; none fails."""
    v = _col(value) if where is None else F.when(where, _col(value))
    ok = within(F.max(v), high=cap, high_strict=True)
    return name, F.lit(1), F.when(ok, F.lit(0)).otherwise(F.lit(1))


def non_empty_spec(name: str) -> CheckSpec:
    """The table has at least one row."""
    n = F.count(F.lit(1))
    return name, n, F.when(n > 0, F.lit(0)).otherwise(F.lit(1))


def run_checks(df: DataFrame, specs: Sequence[CheckSpec]) -> DataFrame:
    """Evaluate several checks of one table in a single aggregation pass."""
    aggs = []
    for i, (_, n_rows, n_failed) in enumerate(specs):
        aggs += [n_rows.alias(f"_n{i}"), n_failed.alias(f"_f{i}")]
    row = df.agg(*aggs)
    results = [
        F.struct(F.lit(name).alias("check"), F.col(f"_n{i}").cast("long").alias("n_rows"),
                 F.col(f"_f{i}").cast("long").alias("n_failed"))
        for i, (name, _, _) in enumerate(specs)
    ]
    out = row.select(F.inline(F.array(*results)))
    return out.withColumn("passed", F.col("n_failed") == 0)


def range_check(df: DataFrame, name: str, value: Column | str, low=None, high=None,
                low_strict=False, high_strict=False) -> DataFrame:
    return run_checks(df, [range_spec(name, value, low, high, low_strict, high_strict)])


def latest_row_check(df: DataFrame, name: str, period: Column | str, value: Column | str,
                     low=None, high=None) -> DataFrame:
    return run_checks(df, [latest_row_spec(name, period, value, low, high)])


def max_below_check(df: DataFrame, name: str, value: Column | str, cap,
                    where: Column | None = None) -> DataFrame:
    return run_checks(df, [max_below_spec(name, value, cap, where)])


def non_empty_check(df: DataFrame, name: str) -> DataFrame:
    return run_checks(df, [non_empty_spec(name)])


def grouped_range_check(df: DataFrame, name: str, period: str, group: str, value: str,
                        bounds: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Per-group bounds for every period of ``df``; a missing or NULL group fails.

    ``bounds`` lists ``(group, low, high)`` for each required group. One
    aggregation per period counts each group's rows and failures; a group
    without rows in a period counts as one failing row.
    """
    counts = []
    for i, (name_of_group, low, high) in enumerate(bounds):
        own = F.col(group) == name_of_group
        counts += [F.count_if(own).alias(f"n{i}"),
                   F.count_if(own & ~within(value, low, high)).alias(f"bad{i}")]
    per_period = df.groupBy(period).agg(*counts)
    numbers = range(len(bounds))
    total = lambda each: F.coalesce(F.sum(sum(map(each, numbers), F.lit(0))), F.lit(0))
    rows = total(lambda i: F.greatest(F.col(f"n{i}"), F.lit(1)))
    failed = total(lambda i: F.when(F.col(f"n{i}") == 0, 1).otherwise(F.col(f"bad{i}")))
    return per_period.agg(rows.alias("n"), failed.alias("bad")).select(
        *_result(name, F.col("n"), F.col("bad")))


@dataclass(frozen=True)
class Rule:
    """Bounds for one column of a report.

    ``where`` (SQL) limits the rule to some rows, ``newest_by`` to those of the
    newest period. With ``largest`` the upper bound, then excluded, is one on
    the largest value. ``strict`` excludes both bounds.
    """

    name: str
    value: str
    low: float | None = None
    high: float | None = None
    strict: bool = False
    where: str | None = None
    newest_by: str | None = None
    largest: bool = False

    def check(self, report: DataFrame) -> DataFrame:
        return run_checks(report, [self.spec()])

    def spec(self) -> CheckSpec:
        if self.newest_by:
            return latest_row_spec(self.name, self.newest_by, self.value, self.low, self.high)
        if self.largest:
            return max_below_spec(self.name, self.value, self.high,
                                  F.expr(self.where) if self.where else None)
        return range_spec(self.name, self.value, self.low, self.high, self.strict, self.strict)

    def fails(self, report: DataFrame) -> Column:
        """True for the rows of ``report`` that break the rule."""
        bad = ~within(self.value, self.low, self.high, self.strict, self.strict or self.largest)
        if self.where:
            bad = bad & F.expr(self.where)
        if self.newest_by:
            bad = bad & (F.col(self.newest_by) == report.agg(F.max(self.newest_by)).scalar())
        return F.coalesce(bad, F.lit(False))


@dataclass(frozen=True)
class GroupRule:
    """Bounds ``(group, low, high)`` for groups that every period of a report must have."""

    name: str
    period: str
    group: str
    value: str
    bounds: tuple[tuple[str, float, float], ...]

    def check(self, report: DataFrame) -> DataFrame:
        return grouped_range_check(report, self.name, self.period, self.group, self.value, self.bounds)

    def fails(self, report: DataFrame) -> Column:
        return reduce(operator.or_, [(F.col(self.group) == name) & ~within(self.value, low, high)
                                     for name, low, high in self.bounds])

    def missing(self, report: DataFrame) -> DataFrame:
        """Names of groups that some period lacks; none for an empty report."""
        lacks = [F.count_if(F.col(self.group) == name) == 0 for name, _, _ in self.bounds]
        per_period = report.groupBy(self.period).agg(F.array(*[
            F.when(lack, F.lit(name)) for lack, (name, _, _) in zip(lacks, self.bounds)]).alias("names"))
        return per_period.select(F.explode("names").alias("name")).where("name is not null").distinct()


def rule_checks(report: DataFrame, rules: Sequence[Rule | GroupRule]) -> DataFrame | None:
    """A verdict for each rule; rules on columns share one pass. None without rules."""
    own = [r.spec() for r in rules if isinstance(r, Rule)]
    parts = ([run_checks(report, own)] if own else []) + [
        r.check(report) for r in rules if isinstance(r, GroupRule)]
    return union_all(parts) if parts else None


def as_readable_text(report: DataFrame) -> Column:
    """A row's column names and values as one JSON text, nulls included."""
    return F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})


def failing_rows(report: DataFrame, rules: Sequence[Rule | GroupRule]) -> DataFrame:
    """Rows ``(reason, failing_row)``: all rows that break a rule, missing groups, or an empty report.

    The report is read several times, so pass one that is written or cheap.
    """
    row = lambda reason, text: [F.lit(reason).alias("reason"), text.cast("string").alias("failing_row")]
    parts = [report.agg(F.count(F.lit(1)).alias("n")).where("n = 0").select(*row(NO_ROWS, F.lit(None)))]
    if rules:
        broken = reduce(operator.or_, [r.fails(report) for r in rules])
        parts.append(report.where(broken).select(*row(OUT_OF_RANGE, as_readable_text(report))))
    parts += [r.missing(report).select(*row(MISSING_GROUP, F.col("name")))
              for r in rules if isinstance(r, GroupRule)]
    return union_all(parts)


def combine(checks: Sequence[DataFrame], report: str | None = None) -> DataFrame:
    """Union check rows, optionally labelled with the report they belong to."""
    out = union_all(checks)
    if report is not None:
        out = out.select(F.lit(report).alias("report"), *CHECK_COLUMNS)
    return out
