"""Ad hoc SQL over the landed tables with the portal helper functions."""

from collections import Counter

from civicstat.plans import adhoc


def test_portal_functions_answer_an_analyst_question(spark, sf001):
    """Benchmarking submissions of two boroughs that came in more than a year late."""
    found = adhoc.run_sql(spark, sf001, """
        SELECT report_year, count(*) AS late
        FROM building_benchmarks
        WHERE caseless_one_of(borough, array('brooklyn', 'Queens'))
          AND date_extract_y(generation_date) > report_year + 1
        GROUP BY report_year""").collect()
    want = Counter()
    for r in spark.read.parquet(f"{sf001}/building_benchmarks.parquet").collect():
        if (r.borough or "").lower() in ("brooklyn", "queens") and r.generation_date:
            want[r.report_year] += r.generation_date.year > r.report_year + 1
    assert {r.report_year: r.late for r in found} == {y: n for y, n in want.items() if n}
    assert found


def test_within_box_keeps_bounds_inclusive(spark, sf001):
    adhoc.register_portal_functions(spark)
    row = spark.sql("SELECT within_box(40.92, -74.26, 40.92, -74.26, 40.49, -73.69) AS edge, "
                    "within_box(0.0, 0.0, 40.92, -74.26, 40.49, -73.69) AS origin").first()
    assert (row.edge, row.origin) == (True, False)
