"""Headline rows against reference SQL, and for missing years and figures."""

import os

import pytest

from civicstat.plans import headlines
from oracle import assert_same, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_headlines_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    df = headlines.dashboard_headlines_query(spark, base)
    assert df.columns == ["headline", "year", "value", "previous_value"] and df.count() == 10
    assert_same(df, duckdb_over(base), headlines.DASHBOARD_HEADLINES_SQL)


def test_missing_years_and_figures(spark):
    made = lambda *rows: spark.createDataFrame(rows, "year int, value double")
    got = headlines.dashboard_headlines({
        "steady": made((2020, 1.0), (2021, 2.0), (2022, None)), "gap": made((2019, 1.0), (2021, 3.0)),
        "undated": made((None, 0.5)), "nothing": made((2020, None))})
    assert sorted(map(tuple, got.collect())) == [
        ("gap", 2021, 3.0, None), ("nothing", None, None, None), ("steady", 2021, 2.0, 1.0),
        ("undated", None, 0.5, None)]
