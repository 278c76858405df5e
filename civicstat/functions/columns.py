"""Column expressions for cleaning, recoding and grading values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with an optional exponent, no thousands
# separators; NaN and Infinity are not numbers.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Letter grades by ENERGY STAR score: lower bound of each grade, best first.
SCORE_GRADES = (("A", 85), ("B", 70), ("C", 55), ("D", 0))
NO_GRADE = "na"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(text: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a plain number; NULL for NULL."""
    return F.trim(_col(text)).rlike(PLAIN_NUMBER)


def plain_number(text: Column | str) -> Column:
    """Numbers stored as text to double; anything else becomes NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def coerce_numeric(c: Column | str) -> Column:
    """Lenient conversion to double: junk and NaN both become NULL."""
    return F.nanvl(_col(c).try_cast("double"), F.lit(None).cast("double"))


def caseless_in(c: Column | str, values: Iterable[str]) -> Column:
    """Case-insensitive list membership; spaces still count."""
    return F.lower(_col(c)).isin([v.lower() for v in values])


def recode(c: Column | str, mapping: dict[str, Sequence[str]]) -> Column:
    """Merge listed labels into group names, keeping unlisted values."""
    c = _col(c)
    expr = None
    for group, members in mapping.items():
        cond = c.isin(list(members))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return c if expr is None else expr.otherwise(c)


def grade(score: Column | str, grades=SCORE_GRADES, otherwise: str = NO_GRADE) -> Column:
    """Letter grade from a numeric score by descending lower bounds."""
    score = _col(score)
    expr = None
    for letter, low in grades:
        cond = score >= low
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.otherwise(F.lit(otherwise))


def year_in_name(name: Column | str, pattern: str = r"(20\d{2})") -> Column:
    """Pull a four-digit year out of a text column."""
    return F.regexp_extract(_col(name), pattern, 1).try_cast("int")
