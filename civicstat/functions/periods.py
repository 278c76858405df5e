"""Calendar and fiscal period expressions.

All functions return Spark ``Column`` expressions built from built-in
functions, so they run inside whole-stage code generation and do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# A trailing UTC designator or numeric offset on ISO-8601 text: Z, +0000, -04:00.
ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"

# "YYYY / M" or "YYYY / MM" month labels.
MONTH_LABEL = r"^\s*(\d{4})\s*/\s*(\d{1,2})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Midnight of 1970-01-01 as a zone-less timestamp, to turn epoch seconds into a UTC wall clock.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def local_date(text: Column | str, tz: str = NEW_YORK) -> Column:
    """Date of an ISO time text in ``tz``.

    Text with an offset or ``Z`` names an instant and is shifted to ``tz``;
    text without a zone is a wall clock and keeps its own date. Text that
    does not parse gives NULL. The result does not depend on the session
    time zone: the instant is turned into a UTC wall clock from its epoch
    seconds before the zone conversion.
    """
    text = _col(text)
    instant = text.try_cast("timestamp")
    utc_wall = F.timestamp_add("SECOND", F.unix_seconds(instant),
                               F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    shifted = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.to_date(
        F.when(text.rlike(ZONE_SUFFIX), shifted).otherwise(text.try_cast("timestamp_ntz"))
    )


def last_year_end(d: Column | str, end_month: int = 12) -> Column:
    """Year of the latest period end (last day of ``end_month``) strictly before ``d``.

    A period is complete only after its last day, so on the last day itself
    the previous period is the latest complete one: the year before the one
    that contains ``d``.
    """
    return fiscal_year(d, end_month) - 1


def last_year_end_date(d: Column | str, end_month: int = 12) -> Column:
    """Date of the latest last day of ``end_month`` strictly before ``d`` (e.g. 2025-06-30)."""
    year = last_year_end(d, end_month)
    return F.last_day(F.make_date(year, F.lit(end_month), F.lit(1)))


def last_period_end(d: Column | str, unit: str, end_month: int = 12) -> Column:
    """Latest period end date strictly before ``d`` for ``unit`` year, quarter or month.

    Years end in ``end_month`` (6 for fiscal years ending 30 June).
    """
    if unit == "year":
        return last_year_end_date(d, end_month)
    if unit == "quarter":
        return last_quarter_end(d)
    if unit == "month":
        return last_month_end(d)
    raise ValueError(f"unknown period unit {unit!r}")


def last_fiscal_year(d: Column | str, end_month: int = 6) -> Column:
    """Last complete fiscal year before ``d``; fiscal years end in ``end_month``."""
    return last_year_end(d, end_month)


def last_calendar_year(d: Column | str) -> Column:
    """Last complete calendar year before ``d``."""
    return last_year_end(d, 12)


def last_quarter_end(d: Column | str) -> Column:
    """Latest calendar quarter end date strictly before ``d``."""
    return F.date_sub(F.trunc(_col(d), "quarter"), 1)


def last_month_end(d: Column | str) -> Column:
    """Latest month end date strictly before ``d``."""
    return F.date_sub(F.trunc(_col(d), "month"), 1)


def month_label_year(label: Column | str) -> Column:
    return F.regexp_extract(_col(label), MONTH_LABEL, 1).try_cast("int")


def month_label_month(label: Column | str) -> Column:
    m = F.regexp_extract(_col(label), MONTH_LABEL, 2).try_cast("int")
    return F.when(m.between(1, 12), m)


def month_start(label: Column | str) -> Column:
    """First day of the month named by a "YYYY / M" or "YYYY / MM" label."""
    y = month_label_year(label)
    m = month_label_month(label)
    return F.when(y.isNotNull() & m.isNotNull(), F.make_date(y, m, F.lit(1)))


def fiscal_year_of_month(year: Column, month: Column, end_month: int = 6) -> Column:
    """Fiscal year (named by the year it ends in) holding a calendar month."""
    return F.when(month > end_month, year + 1).otherwise(year)


def fiscal_year_of_label(label: Column | str, end_month: int = 6) -> Column:
    """Fiscal year of a "YYYY / M" month label; NULL when the label is malformed."""
    m = month_label_month(label)
    return F.when(m.isNotNull(), fiscal_year_of_month(month_label_year(label), m, end_month))


def fiscal_year(d: Column | str, end_month: int = 6) -> Column:
    """Fiscal year of a date (named by the year in which it ends).

    Shifting the date forward by the months after ``end_month`` lands every
    date of a fiscal year in its closing calendar year.
    """
    return F.year(F.add_months(_col(d), 12 - end_month))


def year_span_label(first_year: Column, last_year: int) -> Column:
    """A label such as ``"2025 - 2030"``."""
    return F.format_string(f"%d - {last_year}", first_year)
