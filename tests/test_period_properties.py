"""Period functions against plain-Python calculations on generated inputs."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicstat.functions import columns, periods

NY = ZoneInfo("America/New_York")


def _last_year_end(d: dt.date, end_month: int) -> int:
    """Year of the latest last-day-of-end_month strictly before d, by brute force."""
    year = d.year
    while True:
        nxt = dt.date(year, end_month % 12 + 1, 1) if end_month < 12 else dt.date(year + 1, 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end < d:
            return year
        year -= 1


def _quarter_end_before(d: dt.date) -> dt.date:
    first = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    return first - dt.timedelta(days=1)


dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31))


@settings(max_examples=1, deadline=None)
@given(st.lists(dates, min_size=200, max_size=200))
def test_period_ends_match_brute_force(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d",
        periods.last_fiscal_year("d").alias("fy"),
        periods.last_calendar_year("d").alias("cy"),
        periods.last_quarter_end("d").alias("q"),
        periods.last_month_end("d").alias("m"),
        periods.fiscal_year("d").alias("fy_of"),
    )
    for r in df.collect():
        assert r.fy == _last_year_end(r.d, 6)
        assert r.cy == _last_year_end(r.d, 12)
        assert r.q == _quarter_end_before(r.d)
        assert r.m == r.d.replace(day=1) - dt.timedelta(days=1)
        assert r.fy_of == (r.d.year + 1 if r.d.month > 6 else r.d.year)


instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31))
offsets = st.sampled_from(["Z", "+0000", "-0400", "-05:00", "+0530", "+1400", ""])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(instants, offsets), min_size=200, max_size=200))
def test_local_date_matches_zoneinfo(spark, stamps):
    texts = [t.replace(microsecond=0).isoformat() + off for t, off in stamps]
    got = spark.createDataFrame([(s,) for s in texts], "t string").select(
        "t", periods.local_date("t").alias("d")
    ).collect()
    for r in got:
        m = re.match(r"^(.*?)(Z|[+-]\d{2}:?\d{2})?$", r.t)
        wall = dt.datetime.fromisoformat(m.group(1))
        zone = m.group(2)
        if not zone:
            want = wall.date()
        else:
            z = "+00:00" if zone == "Z" else zone
            if ":" not in z:
                z = z[:3] + ":" + z[3:]
            want = dt.datetime.fromisoformat(m.group(1) + z).astimezone(NY).date()
        assert r.d == want, r.t


numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.text(alphabet="0123456789.,-+eE aN/", max_size=8),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(numbers, min_size=300, max_size=300))
def test_plain_number_matches_python(spark, texts):
    pattern = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", columns.plain_number(F.col("t")).alias("n")
    ).collect()
    for r in got:
        trimmed = r.t.strip(" ")
        want = float(trimmed) if pattern.match(trimmed) else None
        assert r.n == want, r.t
