"""Physical plans: no Python in the hot path, pushdown, and skew-safe shuffles."""

import contextlib
import io

import pytest

from civicstat.operators.joins import written_table
from civicstat.plans import air_quality, buildings, solar, vehicles
from civicstat.sources.tables import SourceTables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_best_row_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(buildings.building_score_points_query(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "Exchange SinglePartition" not in text


def test_distinct_counts_shuffle_on_the_vin(spark, sf001):
    text = plan_text(vehicles.electric_vehicles_registered_query(spark, sf001))
    assert "hashpartitioning(fuel_group" in text and "vin" in text.split("hashpartitioning(fuel_group", 1)[1][:40]
    assert "PushedFilters: [IsNotNull(record_type), EqualTo(record_type,VEH)" in text


def test_newest_period_does_not_shuffle_the_facts(spark, sf001):
    text = plan_text(air_quality.air_quality_latest_all_measures_query(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("query", [
    solar.solar_mw_by_year_query, solar.solar_goal_progress_query, solar.solar_mw_by_county_year_query])
def test_year_cutoffs_bound_the_scan(spark, sf001, query):
    # The bound is worked out from the metadata when the scan starts.
    assert "LessThan(interconnection_date,ScalarSubquery" in plan_text(query(spark, sf001))


def test_a_summary_of_periods_spares_a_scan(spark, sf001):
    t = SourceTables(spark, sf001)
    summary = written_table(air_quality.periods_with_data(t.air_measurements), "periods")
    args = (t.air_measurements, t.air_time_periods, t.air_measure_catalog)
    report = air_quality.air_quality_latest_all_measures(*args, summary)
    assert plan_text(report).count("/air_measurements.parquet]") == 1
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(report) == rows(air_quality.air_quality_latest_all_measures(*args))
