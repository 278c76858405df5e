"""Identities that must hold between reports computed from the same tables."""

import math

import pytest
from pyspark.sql import functions as F

from civicstat.plans import buildings, emissions, indicators, solar, vehicles, waste
from civicstat.sources.tables import SourceTables

FOLDERS = ["sf0.01", "odd"]


def _close(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol))


@pytest.mark.parametrize("folder", FOLDERS)
def test_solar_reports_agree(spark, data_root, folder):
    t = SourceTables(spark, f"{data_root}/{folder}")
    p, m = t.solar_projects, t.dataset_metadata
    goal = solar.goal_progress(p, m).first()
    yearly = solar.mw_by_year(p, m).where(F.col("year") >= 2014).agg(F.sum("total_installed_mw")).first()[0]
    assert _close(goal.installed, yearly or 0.0)
    cumulative = solar.cumulative_progress(p, m).orderBy(F.col("year").desc()).first()
    assert _close(cumulative.cumulative_mw, goal.installed)
    assert _close(cumulative.annual_needed, goal.annual_needed_to_meet_goal)
    assert _close(solar.annual_to_goal(p, m).first().annual_needed_to_meet_goal,
                  goal.annual_needed_to_meet_goal)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lane_miles_split_adds_up(spark, data_root, folder):
    t = SourceTables(spark, f"{data_root}/{folder}")
    long = {(r.fiscalyear, r.indicator): r.miles
            for r in indicators.bicycle_lane_miles(t.mmr_indicators, t.dataset_metadata).collect()}
    for r in indicators.bike_lane_protected_share(t.mmr_indicators, t.dataset_metadata).collect():
        prot, unprot = long[(r.fiscalyear, "protected")], long[(r.fiscalyear, "unprotected")]
        if r.total_miles is not None and r.protected_miles is not None:
            assert _close(prot + unprot, r.total_miles)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_shares_give_the_diversion_rate(spark, data_root, folder):
    t = SourceTables(spark, f"{data_root}/{folder}")
    shares = waste.tonnage_stream_shares(t.tonnage_monthly, t.dataset_metadata).collect()
    groups = {}
    for r in shares:
        groups.setdefault((r.fy, r.borough), {})[r.stream] = (r.tons, r.share)
    rates = {(r.fy, r.borough): r.diversion_rate
             for r in waste.diversion_rate_by_borough(t.tonnage_monthly, t.dataset_metadata).collect()}
    assert set(groups) == set(rates)
    for key, streams in groups.items():
        total = sum(tons for tons, _ in streams.values())
        if total:
            assert _close(sum(share for _, share in streams.values()), 1.0)
            assert _close(1 - streams["refuse"][1], rates[key])
        else:
            assert rates[key] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_emission_sector_totals_match_the_long_inventory(spark, data_root, folder):
    inv = SourceTables(spark, f"{data_root}/{folder}").ghg_inventory
    by_sector = {(r.year, r.sector): r.total for r in emissions.total_by_sector(inv).collect()}
    long = (emissions.long_by_source(inv).where(F.col("sectors_sector") != "Total")
            .groupBy("year", "sectors_sector").agg(F.sum("total").alias("t")).collect())
    assert len(long) == len(by_sector)
    for r in long:
        assert _close(by_sector[(r.year, r.sectors_sector)], r.t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_sum_to_one(spark, data_root, folder):
    t = SourceTables(spark, f"{data_root}/{folder}")
    bench = t.building_benchmarks
    grades = buildings.building_grade_shares(bench).collect()
    assert sum(r["count"] for r in grades) == buildings.building_score_points(bench).count()
    assert _close(sum(r.proportion for r in grades), 1.0)
    ev = vehicles.electric_vehicles_registered(t.vehicle_registrations).collect()
    assert _close(sum(r.pct for r in ev), 1.0)
    by_county = vehicles.registrations_by_county_fuel(t.vehicle_registrations).groupBy("county").agg(
        F.sum("share").alias("s")).collect()
    assert all(_close(r.s, 1.0) for r in by_county)
