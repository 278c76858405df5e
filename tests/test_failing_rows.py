"""Verdicts and failing rows come from the same rules; every rejected job has rows to show."""

import json

from pyspark.sql import functions as F

from civicstat.operators.quality import GroupRule, Rule, failing_rows, rule_checks
from civicstat.plans import jobs
from civicstat.sources.tables import SourceTables


def found(report, *rules) -> list[tuple]:
    read = lambda text: json.loads(text) if text and text[0] == "{" else text
    return sorted(((r.reason, read(r.failing_row)) for r in failing_rows(report, rules).collect()), key=str)


def verdicts(report, *rules) -> list[bool]:
    return [r.passed for r in rule_checks(report, rules).collect()]


def test_every_row_out_of_bounds_is_listed_repeats_included(spark):
    report = spark.createDataFrame(
        [(1, 0.5), (2, None), (3, 1.0), (3, 1.0), (4, float("nan"))], "k int, v double")
    rule = Rule("v", "v", 0, 1, strict=True)
    assert verdicts(report, rule) == [False]
    rows = failing_rows(report, [rule])
    assert sorted(r.failing_row for r in rows.collect()) == [
        '{"k":2,"v":null}', '{"k":3,"v":1.0}', '{"k":3,"v":1.0}', '{"k":4,"v":"NaN"}']


def test_a_rule_on_the_newest_year_leaves_older_ones_alone(spark):
    rule = Rule("newest", "v", 0, 10, newest_by="y")
    good = spark.createDataFrame([(2022, None), (2023, 99.0), (2024, 5.0)], "y int, v double")
    assert found(good, rule) == [] and verdicts(good, rule) == [True]
    bad = good.withColumn("v", F.lit(11.0))
    assert found(bad, rule) == [("out_of_range", {"y": 2024, "v": 11.0})] and verdicts(bad, rule) == [False]


def test_a_bound_on_the_largest_value_lists_all_beyond_it(spark):
    rule = Rule("schools", "n", high=10, largest=True, where="m = 'schools'")
    report = spark.createDataFrame([("schools", 10), ("schools", 12), ("schools", 9), ("houses", 50)],
                                   "m string, n long")
    assert [row["n"] for _, row in found(report, rule)] == [10, 12]
    assert verdicts(report, rule) == [False]
    assert verdicts(report.where("n <> 10 and n <> 12"), rule) == [True]


def test_missing_groups_and_empty_reports(spark):
    rule = GroupRule("sectors", "y", "s", "v", (("Waste", 0, 5), ("Transport", 0, 5)))
    report = spark.createDataFrame([(2020, "Waste", 1.0), (2021, "Waste", 2.0), (2021, "Transport", 1.0)],
                                   "y int, s string, v double")
    assert found(report, rule) == [("missing_group", "Transport")] and verdicts(report, rule) == [False]
    assert found(report.limit(0), rule) == [("no_rows", None)]
    assert found(report) == []


def test_rejected_jobs_are_those_with_failing_rows(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    # No usable as-of time for one source, none of the yearly ozone values: made up for the test.
    t = t.replaced(
        dataset_metadata=t.dataset_metadata.withColumn("data_updated_at", F.when(
            F.col("dataset") == "mmr_indicators", "unknown").otherwise(F.col("data_updated_at"))),
        air_measurements=t.air_measurements.where("IndicatorID <> 2027"))
    rows = jobs.report_failing_rows(spark, t).collect()
    status = {r.job: r.status for r in jobs.run_all_reports(spark, t, f"{scratch}/out").collect()}
    assert {r.job for r in rows} == {job for job, s in status.items() if s == "rejected"}
    none = {(r.report, r.failing_row) for r in rows if r.reason == "no_rows"}
    assert none == {("bicycle_lane_miles", None), ("bike_parking_spaces", None), ("ev_fleet_count", None),
                    ("air_quality_latest", "O3")}
    failed = {r.report for r in jobs.report_check_results(spark, t).where("not passed").collect()}
    assert failed == {job for job, s in status.items() if s == "rejected"}
