"""Column functions on small hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicstat.functions import columns, geo, periods
from civicstat.operators.frames import literal_frame, union_all


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-08-01T12:00:00+0000", dt.date(2025, 8, 1)),
        ("2025-08-01T03:30:00+0000", dt.date(2025, 7, 31)),  # still 31 July in New York
        ("2025-07-31T23:30:00-0400", dt.date(2025, 7, 31)),
        ("2025-08-01T12:00:00.000Z", dt.date(2025, 8, 1)),
        ("2025-01-01T02:00:00+00:00", dt.date(2024, 12, 31)),  # winter offset is -5h
        ("2025-08-01T04:10:00", dt.date(2025, 8, 1)),  # no zone: wall clock kept
        ("not a time", None),
        (None, None),
    ],
)
def test_local_date(spark, text, expected):
    assert _one(spark, periods.local_date(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "day,fy,cy,q,m",
    [
        (dt.date(2025, 6, 30), 2024, 2024, dt.date(2025, 3, 31), dt.date(2025, 5, 31)),
        (dt.date(2025, 7, 1), 2025, 2024, dt.date(2025, 6, 30), dt.date(2025, 6, 30)),
        (dt.date(2024, 12, 31), 2024, 2023, dt.date(2024, 9, 30), dt.date(2024, 11, 30)),
        (dt.date(2025, 1, 1), 2024, 2024, dt.date(2024, 12, 31), dt.date(2024, 12, 31)),
    ],
)
def test_period_cutoffs_are_strictly_before(spark, day, fy, cy, q, m):
    row = spark.createDataFrame([(day,)], "d date").select(
        periods.last_fiscal_year("d").alias("fy"),
        periods.last_calendar_year("d").alias("cy"),
        periods.last_quarter_end("d").alias("q"),
        periods.last_month_end("d").alias("m"),
    ).first()
    assert (row.fy, row.cy, row.q, row.m) == (fy, cy, q, m)


@pytest.mark.parametrize(
    "label,fy,start",
    [
        ("2024 / 07", 2025, dt.date(2024, 7, 1)),
        ("2024 / 7", 2025, dt.date(2024, 7, 1)),
        ("2024 / 06", 2024, dt.date(2024, 6, 1)),
        ("2024 / 13", None, None),
        ("junk", None, None),
    ],
)
def test_month_labels(spark, label, fy, start):
    row = spark.createDataFrame([(label,)], "v string").select(
        periods.fiscal_year_of_label("v").alias("fy"), periods.month_start("v").alias("s")
    ).first()
    assert (row.fy, row.s) == (fy, start)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12.0), (" 1.5 ", 1.5), ("-3", -3.0), ("1e3", 1000.0), (".5", 0.5),
        ("NA", None), ("N/A", None), ("NaN", None), ("-", None), ("1,204", None),
        ("", None), ("Infinity", None), (None, None),
    ],
)
def test_plain_number(spark, text, expected):
    assert _one(spark, columns.plain_number(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "score,grade", [(85.0, "A"), (84.9, "B"), (70.0, "B"), (55.0, "C"), (0.0, "D"), (-1.0, "na"), (None, "na")]
)
def test_grade(spark, score, grade):
    assert _one(spark, columns.grade(F.col("v")), score, "v double") == grade


def test_point_and_box(spark):
    rows = spark.createDataFrame(
        [(-73.9, 40.7), (None, 40.7), (0.0, 0.0), (-74.26, 40.49)], "lon double, lat double"
    ).select(
        geo.point("lon", "lat").alias("p"), geo.within_box("lat", "lon").alias("inside")
    ).collect()
    assert rows[0].p.type == "Point" and list(rows[0].p.coordinates) == [-73.9, 40.7]
    assert rows[1].p is None and rows[1].inside is False
    assert rows[2].inside is False
    assert rows[3].inside is True  # bounds are inclusive


def test_caseless_in_keeps_spaces(spark):
    df = spark.createDataFrame([("KINGS",), ("kings ",), ("Queens",), (None,)], "c string")
    got = [r.c for r in df.where(columns.caseless_in("c", ["Kings", "Queens"])).collect()]
    assert got == ["KINGS", "Queens"]


def test_literal_frame(spark):
    df = literal_frame(spark, [(1, "a", None), (2, None, True)], "n int, s string, b boolean")
    assert [tuple(r) for r in df.collect()] == [(1, "a", None), (2, None, True)]
    empty = literal_frame(spark, [], "n int, s string")
    assert empty.count() == 0 and empty.columns == ["n", "s"]


@pytest.mark.parametrize(
    "day,fy", [(dt.date(2024, 7, 1), 2025), (dt.date(2025, 6, 30), 2025), (dt.date(2024, 8, 31), 2025),
               (dt.date(2025, 1, 31), 2025), (dt.date(2024, 2, 29), 2024)],
)
def test_fiscal_year_of_date(spark, day, fy):
    assert _one(spark, periods.fiscal_year(F.col("v")), day, "v date") == fy


def test_local_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert _one(spark, periods.local_date(F.col("v")), "2025-08-01T03:30:00+0000") == dt.date(2025, 7, 31)
        assert _one(spark, periods.local_date(F.col("v")), "2025-08-01T23:30:00") == dt.date(2025, 8, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_union_all_keeps_every_row(spark):
    frames = [literal_frame(spark, [(i,)], "n int") for i in range(7)]
    assert sorted(r.n for r in union_all(frames).collect()) == list(range(7))


@pytest.mark.parametrize(
    "day,unit,end_month,want",
    [
        (dt.date(2025, 8, 1), "year", 6, dt.date(2025, 6, 30)),
        (dt.date(2025, 6, 30), "year", 6, dt.date(2024, 6, 30)),
        (dt.date(2025, 1, 1), "year", 12, dt.date(2024, 12, 31)),
        (dt.date(2025, 2, 28), "year", 2, dt.date(2024, 2, 29)),
        (dt.date(2025, 5, 20), "quarter", 12, dt.date(2025, 3, 31)),
        (dt.date(2025, 5, 20), "month", 12, dt.date(2025, 4, 30)),
    ],
)
def test_last_period_end(spark, day, unit, end_month, want):
    assert _one(spark, periods.last_period_end(F.col("v"), unit, end_month), day, "v date") == want
