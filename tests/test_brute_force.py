"""Queries whose result is not unique (ties, sketches) checked against brute force."""

import pandas as pd
import pytest

from civicstat.plans import buildings, vehicles
from civicstat.sources.tables import SourceTables

PLAIN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _grade(x):
    if x is None or pd.isna(x):
        return "na"
    for letter, low in (("A", 85), ("B", 70), ("C", 55), ("D", 0)):
        if x >= low:
            return letter
    return "na"


def _best_numbers(pdf: pd.DataFrame) -> pd.DataFrame:
    """Brute force: newest year, scored rows, greatest number per property."""
    year = pdf["report_year"].max()
    rows = pdf[(pdf.report_year == year) & pdf.energy_star_score.notna()
               & (pdf.energy_star_score != "Not Available")].copy()
    trimmed = rows.energy_star_score.str.strip(" ")
    rows["num"] = pd.to_numeric(trimmed.where(trimmed.str.match(PLAIN)), errors="coerce")
    return rows.groupby("property_id")["num"].max().reset_index()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_building_score_points_brute_force(spark, data_root, folder):
    bench = SourceTables(spark, f"{data_root}/{folder}").building_benchmarks
    got = buildings.building_score_points(bench).toPandas()
    best = _best_numbers(bench.toPandas())
    assert got.property_id.is_unique
    assert set(got.property_id) == set(best.property_id)
    merged = got.merge(best, on="property_id")
    trimmed = merged.ENERGY_STAR_Score.str.strip(" ")
    chosen = pd.to_numeric(trimmed.where(trimmed.str.match(PLAIN)), errors="coerce")
    same = (chosen == merged.num) | (chosen.isna() & merged.num.isna())
    assert same.all()
    assert (merged.Energy_Rating == merged.num.map(_grade)).all()
    with_coords = merged.latitude.notna() & merged.longitude.notna()
    assert merged.geometry[~with_coords].isna().all()


def test_best_row_ties_and_junk_scores(spark):
    # Made-up submissions: ties, junk text and a negative score.
    rows = [
        (1, 2024, "90", "a", 40.7, -73.9), (1, 2024, "90", "b", 40.7, -73.9),
        (2, 2024, "Exempt", "c", None, -73.9), (2, 2024, "12", "d", None, -73.9),
        (3, 2024, "N/A", "e", 40.7, None), (4, 2024, "-5", "f", 40.7, -73.9),
        (4, 2024, "", "g", 40.7, -73.9), (5, 2024, "Not Available", "h", 40.7, -73.9),
        (6, 2023, "99", "i", 40.7, -73.9), (7, 2024, None, "j", 40.7, -73.9),
    ]
    df = spark.createDataFrame(
        rows, "property_id long, report_year int, energy_star_score string, address_1 string, "
              "latitude double, longitude double",
    ).selectExpr("*", "'x' AS city", "'Office' AS largest_property_use_type")
    got = {r.property_id: r for r in buildings.building_score_points(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1].ENERGY_STAR_Score == "90" and got[1].Energy_Rating == "A"
    assert got[2].ENERGY_STAR_Score == "12" and got[2].Energy_Rating == "D" and got[2].geometry is None
    assert got[3].Energy_Rating == "na"
    assert got[4].ENERGY_STAR_Score == "-5" and got[4].Energy_Rating == "na"
    shares = {r.Energy_Rating: (r["count"], r.proportion)
              for r in buildings.building_grade_shares(df).collect()}
    assert shares == {"A": (1, 0.25), "D": (1, 0.25), "na": (2, 0.5)}


def test_use_type_shares_count_each_property_once(spark, data_root):
    bench = SourceTables(spark, f"{data_root}/sf0.01").building_benchmarks
    got = buildings.building_grade_shares_by_use_type(bench).toPandas()
    points = buildings.building_score_points(bench).toPandas()
    assert got["count"].sum() == len(points)
    sums = got.groupby("Largest_Property_Use_Type", dropna=False)["proportion"].sum()
    assert ((sums - 1).abs() < 1e-9).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, data_root, folder):
    regs = SourceTables(spark, f"{data_root}/{folder}").vehicle_registrations
    exact = {r.fuel_group: r.vehicle_count for r in vehicles.electric_vehicles_registered(regs).collect()}
    approx = {r.fuel_group: r for r in vehicles.approx_electric_vehicles_registered(regs).collect()}
    assert set(approx) == set(exact)
    for g, n in exact.items():
        assert abs(approx[g].vehicle_count - n) <= 0.05 * n
    assert abs(sum(r.pct for r in approx.values()) - 1) < 1e-9

    pdf = regs.where("record_type = 'VEH'").select("county", "vin").toPandas()
    truth = pdf.groupby("county", dropna=False)["vin"].nunique()
    got = {r.county: r.vehicle_count for r in vehicles.approx_distinct_vins_by_county(regs).collect()}
    assert len(got) == len(truth)
    for county, n in truth.items():
        key = None if pd.isna(county) else county
        assert abs(got[key] - n) <= 0.05 * n
