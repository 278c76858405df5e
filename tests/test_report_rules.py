"""Report rules on small made-up rows: the cases that are easy to get wrong."""

import datetime as dt

from civicstat.operators.reshape import year_columns
from civicstat.plans import air_quality, buildings, chargers, indicators, solar, vehicles


def _meta(spark, dataset, when):
    # Made-up metadata row for one dataset.
    return spark.createDataFrame(
        [(dataset, "t", "city", when, None)],
        "dataset string, table_id string, collection string, data_updated_at string, "
        "metadata_updated_at string",
    )


def test_indicator_rules(spark):
    meta = _meta(spark, "mmr_indicators", "2025-08-01T12:00:00.000Z")
    # Made-up indicator rows: (id, fiscalyear, acceptedvalue, acceptedvalueytd).
    rows = spark.createDataFrame(
        [
            (12393, 2025, None, "1,204"), (12393, 2025, None, " 980 "), (12393, 2025, None, "NaN"),
            (12393, 2024, None, "NA"), (12393, 2026, None, "5000"),
            (2851, 2024, None, None), (12319, 2024, 3.0, None),
            (2851, 2025, 10.0, None), (12319, 2025, 4.0, None), (2851, 2025, 2.0, None),
        ],
        "id long, fiscalyear int, acceptedvalue double, acceptedvalueytd string",
    ).selectExpr("*", "'agency' AS agency", "'label' AS indicator", "1 AS fiscalmonth")
    parking = {r.fiscalyear: r.bike_parking_spaces
               for r in indicators.bike_parking_spaces(rows, meta).collect()}
    assert parking == {2025: 980.0, 2024: None}
    miles = {(r.fiscalyear, r.indicator): r.miles
             for r in indicators.bicycle_lane_miles(rows, meta).collect()}
    assert miles == {(2024, "protected"): None, (2024, "unprotected"): None,
                     (2025, "protected"): 4.0, (2025, "unprotected"): 8.0}


def test_vehicle_rules(spark):
    # Made-up registrations: a lower-cased copy of a vin, a vin that is both gas and diesel,
    # a vin in both groups, a county with a trailing space, and a trailer record.
    rows = spark.createDataFrame(
        [
            ("V1", "VEH", "KINGS", "ELECTRIC"), ("v1", "VEH", "KINGS", "ELECTRIC"),
            ("V2", "VEH", "QUEENS", "GAS"), ("V2", "VEH", "QUEENS", "DIESEL"),
            ("V3", "VEH", "BRONX", "GAS"), ("V3", "VEH", "BRONX", "ELECTRIC"),
            ("V4", "VEH", "KINGS ", "GAS"), ("V5", "TRL", "KINGS", "GAS"), ("V6", "VEH", "KINGS", None),
        ],
        "vin string, record_type string, county string, fuel_type string",
    )
    got = {r.fuel_group: (r.vehicle_count, r.pct)
           for r in vehicles.electric_vehicles_registered(rows).collect()}
    assert got == {"ELECTRIC": (3, 0.6), "GAS_AND_DIESEL": (2, 0.4)}


def test_year_columns_prefer_the_100_year_spelling(spark):
    df = spark.createDataFrame([], "cy_2012_tco2e double, cy_2013_tco2e double, "
                                   "cy_2013_tco2e_100_yr_gwp double, cy_2013_tco2e_20_yr_gwp double, "
                                   "cy_2030_tco2e_100_yr_gwp_target double, cy_2023_source_units double")
    assert year_columns(df.schema) == {2012: "cy_2012_tco2e", 2013: "cy_2013_tco2e_100_yr_gwp"}


def test_solar_goal_counts_a_late_evening_install(spark):
    meta = _meta(spark, "solar_projects", "2025-08-01T03:30:00+0000")
    # Made-up projects: one installed late on the last day of the year, one in an unfinished year.
    rows = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 12, 31, 23, 30), "Kings", 500.0),
            (2, dt.datetime(2013, 12, 31, 23, 0), "Bronx", 100.0),
            (3, dt.datetime(2025, 3, 1), "queens", 300.0),
            (4, None, "Queens", 50.0),
        ],
        "project_id long, interconnection_date timestamp_ntz, county string, "
        "estimated_pv_system_size double",
    )
    goal = solar.goal_progress(rows, meta).first()
    assert (goal.installed, goal.remaining, goal.as_of) == (0.5, 999.5, dt.date(2024, 12, 31))
    assert abs(goal.annual_needed_to_meet_goal - 999.5 / 6) < 1e-12
    by_year = {r.year: r.total_installed_mw for r in solar.mw_by_year(rows, meta).collect()}
    assert by_year == {2013: 0.1, 2024: 0.5}


def test_pollutant_without_a_yearly_period_fails_alone(spark):
    # Made-up measurements: ozone has only a seasonal period for community districts.
    periods = spark.createDataFrame(
        [(1, "2023", "year"), (2, "2024", "year"), (3, "Summer 2024", "season")],
        "TimePeriodID int, TimePeriod string, TimeType string",
    )
    facts = spark.createDataFrame(
        [(2023, 1425, "CD", 101, 1, 8.0), (2023, 1425, "CD", 101, 2, 7.5),
         (2023, 1425, "Borough", 1, 2, 9.0), (2027, 1435, "CD", 101, 3, 30.0)],
        "IndicatorID int, MeasureID int, GeoType string, GeoID long, TimePeriodID int, Value double",
    )
    catalog = spark.createDataFrame(
        [(2023, "PM2.5", [(1425, "Fine particles", "mcg/m3", "Mean")]),
         (2027, "Ozone", [(1435, "Ozone", "ppb", "Mean")])],
        "IndicatorID int, IndicatorName string, "
        "Measures array<struct<MeasureID:int, MeasureName:string, DisplayType:string, MeasurementType:string>>",
    )
    latest = air_quality.air_quality_latest(facts, periods, catalog)
    assert [tuple(r) for r in latest.collect()] == [("PM25", 101, "2024", 7.5, "mcg/m3", "Fine particles")]
    verdicts = {r.check: r.passed for r in air_quality.air_quality_checks(latest).collect()}
    assert verdicts["PM25_values_within_0_100"] is True
    assert verdicts["O3_values_within_0_100"] is False


def test_text_order_differences(spark):
    # Made-up submissions for the newest year: '99' beats '100' as text; '9' beats '85' as text;
    # equal results under both orders are not reported.
    rows = spark.createDataFrame(
        [
            (1, 2024, "100"), (1, 2024, "99"),
            (2, 2024, "85"), (2, 2024, "9"),
            (3, 2024, "70"), (3, 2024, "65"),
            (4, 2024, "Exempt"), (4, 2024, "40"),
            (5, 2023, "100"), (5, 2023, "99"),
        ],
        "property_id long, report_year int, energy_star_score string",
    )
    got = {r.property_id: tuple(r)[1:]
           for r in buildings.building_score_order_differences(rows).collect()}
    assert got == {
        1: ("100", "99", "A", "A"),
        2: ("85", "9", "A", "D"),
        4: ("40", "Exempt", "D", "na"),
    }


def test_charger_counts_rules(spark):
    # Made-up stations: an exact repeat, the same borough in two letter cases, a station listed
    # twice with different plug counts, and a NULL plug count.
    rows = spark.createDataFrame(
        [
            (1, "Brooklyn", "Level 2", 2), (1, "Brooklyn", "Level 2", 2),
            (2, "BROOKLYN", "Level 2", 4), (3, "brooklyn", "Level 2", None),
            (4, "Queens", "Fast", 1), (4, "Queens", "Fast", 3),
            (5, None, None, None),
        ],
        "station_id long, borough string, type_of_charger string, number_of_plugs int",
    ).selectExpr("*", "'DCAS' AS agency", "'Main St' AS street", "'Lot' AS station_name",
                 "'101' AS community_district", "40.7 AS latitude", "-73.9 AS longitude")
    got = {(r.borough, r.type_of_charger): (r.stations, r.plugs)
           for r in chargers.charger_counts_by_borough(rows).collect()}
    assert got == {("BROOKLYN", "Level 2"): (3, 6), ("QUEENS", "Fast"): (1, 4), (None, None): (1, None)}


def test_first_electric_registrations(spark):
    meta = _meta(spark, "vehicle_registrations", "2025-08-01T04:10:00")
    # Made-up registrations: a renewal, a date after the extract, a gas row, a county outside the city.
    rows = spark.createDataFrame(
        [
            ("E1", "VEH", "KINGS", "ELECTRIC", dt.datetime(2024, 3, 5)),
            ("E1", "VEH", "KINGS", "ELECTRIC", dt.datetime(2025, 3, 5)),
            ("E2", "VEH", "QUEENS", "ELECTRIC", dt.datetime(2024, 3, 20)),
            ("E3", "VEH", "BRONX", "ELECTRIC", dt.datetime(2025, 9, 1)),
            ("E4", "VEH", "BRONX", "GAS", dt.datetime(2024, 3, 1)),
            ("E5", "VEH", "ALBANY", "ELECTRIC", dt.datetime(2024, 3, 1)),
        ],
        "vin string, record_type string, county string, fuel_type string, reg_valid_date timestamp_ntz",
    )
    got = {(r.month_start, r.new_electric_vehicles)
           for r in vehicles.ev_first_registrations_by_month(rows, meta).collect()}
    assert got == {(dt.date(2024, 3, 1), 2)}


def test_emissions_intensity_uses_the_latest_submission(spark):
    # Made-up submissions: property 1 resubmitted later with lower emissions; property 2 has no
    # numeric emissions; property 3 has no floor area; property 4 is from an older year.
    rows = spark.createDataFrame(
        [
            (1, 2024, "Office", 100000.0, "900", dt.datetime(2025, 1, 1)),
            (1, 2024, "Office", 100000.0, "500", dt.datetime(2025, 6, 1)),
            (2, 2024, "Office", 50000.0, "Not Available", dt.datetime(2025, 2, 1)),
            (3, 2024, "Office", 0.0, "100", dt.datetime(2025, 2, 1)),
            (4, 2023, "Office", 10.0, "999", dt.datetime(2024, 2, 1)),
        ],
        "property_id long, report_year int, largest_property_use_type string, property_gfa double, "
        "total_ghg_emissions string, generation_date timestamp_ntz",
    )
    r = buildings.building_ghg_intensity_by_use_type(rows).first()
    assert (r.Largest_Property_Use_Type, r.n_properties, r.n_reporting) == ("Office", 3, 1)
    assert (r.total_ghg_tco2e, r.total_gfa_sqft, r.kg_co2e_per_sqft) == (500.0, 100000.0, 5.0)
