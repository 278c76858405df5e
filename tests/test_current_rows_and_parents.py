"""Current registrations, campuses and their buildings, and district codes, on rows built by hand."""

from datetime import datetime

from civicstat.plans.buildings import emissions_counted_once
from civicstat.plans.districts import district_code
from civicstat.plans.vehicles import vehicle_register


def metadata(spark, dataset):
    return spark.createDataFrame([(dataset, "2024-06-01T02:00:00Z")], "dataset string, data_updated_at string")


def test_current_registrations(spark):
    day = lambda text: text and datetime.fromisoformat(text)
    # Made-up registrations; the extract is of 31 May 2024, New York time.
    rows = [("a1", "VEH", "KINGS", "GAS", 2010, "2022-01-01", "2024-01-01"),
            ("A1", "VEH", "BRONX", "ELECTRIC", 2010, "2023-01-01", "2024-05-31"),
            ("A1", "VEH", "QUEENS", "GAS", 2010, "2024-06-01", "2026-01-01"),  # after the extract
            ("A1", "BOT", "QUEENS", "GAS", 2010, "2024-01-01", "2026-01-01"),
            (" A1", "VEH", "KINGS", None, None, None, None),
            ("B", "VEH", "KINGS", "GAS", 2001, "2023-01-01", None),
            ("B", "VEH", None, "GAS", 2002, "2023-01-01", "2024-05-30"),
            ("B", "VEH", "BRONX", "GAS", 2000, "2023-01-01", "2024-05-30")]
    table = spark.createDataFrame([(*r[:5], day(r[5]), day(r[6])) for r in rows], (
        "vin string, record_type string, county string, fuel_type string, model_year int, "
        "reg_valid_date timestamp_ntz, reg_expiration_date timestamp_ntz"))
    got = vehicle_register(table.union(table), metadata(spark, "vehicle_registrations"))
    assert {(r.vin, r.county, r.model_year, r.in_force) for r in got.collect()} == {
        ("A1", "BRONX", 2010, True), (" A1", "KINGS", None, None), ("B", "BRONX", 2000, False)}
    assert got.count() == 3


def test_campus_counted_once(spark):
    day = datetime(2023, 5, 1)
    # Made-up campuses. 2022: 1 includes 2, and through 3, which reports none, also 4.
    rows = [(2022, 1, "x", "100", day), (2022, 2, " 1 ", "40", day), (2022, 3, "1", None, day),
            (2022, 4, "3", "7", day), (2022, 5, "99", "5", day), (2022, 6, "6", "1", day),
            # 2023: a circle of 7 and 8 starts at 7; 1 has no emissions, so 2 counts.
            (2023, 7, "8", "10", day), (2023, 8, "7", "20", day), (2023, 1, None, "n/a", day),
            (2023, 2, "1", "40", day), (2023, 2, "1", "3", None), (2023, 2, "1", "9", datetime(2024, 6, 1))]
    table = spark.createDataFrame(rows, (
        "report_year int, property_id long, parent_property_id string, total_ghg_emissions string, "
        "generation_date timestamp_ntz"))
    got = emissions_counted_once(table, metadata(spark, "building_benchmarks"))
    assert sorted(map(tuple, got.collect())) == [(2022, 5, 3, 153.0, 106.0), (2023, 3, 2, 70.0, 50.0)]


def test_district_codes(spark):
    texts = spark.createDataFrame([("101",), (" 07 ",), ("7A",), ("",), (None,), ("-3",)], "t string")
    assert [r.district for r in texts.select(district_code("t")).collect()] == [101, 7, None, None, None, None]
