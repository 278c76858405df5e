"""Revisions between two publications, on small made-up reports."""

from civicstat.plans.revisions import figures, revisions

SCHEMA = "year int, sector string, total double, n long, note string"


def test_every_kind_of_revision(spark):
    # Made-up report rows; 2020/a repeats its key, 2021 has no sector.
    old = spark.createDataFrame(
        [(2020, "a", 5.0, 1, "x"), (2020, "a", 7.0, None, "x"), (2021, None, 1e12, 2, "x"),
         (2022, "b", None, 3, "x"), (2023, "c", 1.0, 4, "x"), (2024, "d", float("nan"), 5, "x")], SCHEMA)
    new = spark.createDataFrame(
        [(2020, "a", 7.5, 1, "y"), (2021, None, 1e12 + 1, 2, "y"), (2022, "b", 0.0, None, "y"),
         (2024, "d", float("nan"), 5, "y"), (2025, "e", None, 6, "y")], SCHEMA)
    got = revisions(*[figures("made up", rows, ["year", "sector"]) for rows in (old, new)]).collect()
    assert {tuple(r)[1:] for r in got} == {
        ("2020 | a", "total", "changed", 7.0, 7.5),
        ("2022 | b", "total", "changed", None, 0.0), ("2022 | b", "n", "changed", 3.0, None),
        ("2023 | c", "total", "removed", 1.0, None), ("2023 | c", "n", "removed", 4.0, None),
        ("2025 | e", "total", "added", None, None), ("2025 | e", "n", "added", None, 6.0)}
    assert len(got) == 7


def test_reports_of_one_row_and_without_rows(spark):
    one = spark.createDataFrame([(1.0, "2024")], "pace double, period string")
    rows = figures("pace", one, [])
    assert [tuple(r) for r in rows.collect()] == [("pace", "", "pace", 1.0)]
    assert revisions(rows, rows).collect() == []
    gone = revisions(rows, figures("pace", one.limit(0), [])).collect()
    assert [tuple(r) for r in gone] == [("pace", "", "pace", "removed", 1.0, None)]
