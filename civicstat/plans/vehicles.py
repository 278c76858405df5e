"""Vehicle registration reports: distinct vehicles by fuel and place.

Vehicles are counted by distinct VIN text (exact comparison). Exact distinct
counts aggregate on (group, vin) first, so the shuffle is spread over VINs
and a county holding a large share of all rows does not land in one task;
only per-group partial counts move in the final step. The approximate
variants use HyperLogLog sketches merged map-side and never shuffle VINs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.columns import recode
from civicstat.operators.measures import share_of_total
from civicstat.operators.quality import Rule
from civicstat.plans.asof_sql import LOCAL_AS_OF_DATE_SQL
from civicstat.sources.tables import SourceTables, as_of_date

# The five counties of the city, as written in the state table.
CITY_COUNTIES = ("KINGS", "NEW YORK", "BRONX", "RICHMOND", "QUEENS")
# Fuel groups of the city report and the fuel types they merge.
FUEL_GROUPS = {"ELECTRIC": ("ELECTRIC",), "GAS_AND_DIESEL": ("GAS", "DIESEL")}
VEHICLE_RECORD = "VEH"
DATASET = "vehicle_registrations"
# Relative standard deviation asked of the approximate distinct counts.
SKETCH_BITS = 13


def city_vehicles(registrations: DataFrame) -> DataFrame:
    """Vehicle records registered in the five city counties."""
    return registrations.where(
        (F.col("record_type") == VEHICLE_RECORD) & F.col("county").isin(*CITY_COUNTIES)
    )


def fuel_group_rows(registrations: DataFrame) -> DataFrame:
    fuels = [f for members in FUEL_GROUPS.values() for f in members]
    rows = city_vehicles(registrations).where(F.col("fuel_type").isin(*fuels))
    return rows.select(recode("fuel_type", FUEL_GROUPS).alias("fuel_group"), "vin")


def electric_vehicles_registered(registrations: DataFrame) -> DataFrame:
    """Distinct electric and gas-or-diesel vehicles in the city, with each group's share."""
    counts = fuel_group_rows(registrations).groupBy("fuel_group").agg(
        F.count_distinct("vin").alias("vehicle_count")
    )
    return share_of_total(counts, "vehicle_count", "pct")


def approx_electric_vehicles_registered(registrations: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Sketch-based version of :func:`electric_vehicles_registered`."""
    counts = fuel_group_rows(registrations).groupBy("fuel_group").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vin", sketch_bits)).alias("vehicle_count")
    )
    return share_of_total(counts, "vehicle_count", "pct")


def approx_distinct_vins_by_county(registrations: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Approximate distinct vehicles per county statewide (county text as written)."""
    rows = registrations.where(F.col("record_type") == VEHICLE_RECORD)
    return rows.groupBy("county").agg(F.hll_sketch_estimate(F.hll_sketch_agg("vin", sketch_bits)).alias("vehicle_count"))


def registrations_by_county_fuel(registrations: DataFrame) -> DataFrame:
    """Distinct vehicles per county and fuel type, with each fuel's share in its county."""
    rows = registrations.where(
        (F.col("record_type") == VEHICLE_RECORD)
        & F.col("county").isNotNull()
        & F.col("fuel_type").isNotNull()
    )
    counts = rows.groupBy("county", "fuel_type").agg(F.count_distinct("vin").alias("vehicle_count"))
    return share_of_total(counts, "vehicle_count", "share", within=["county"])


def ev_share_by_model_year(registrations: DataFrame) -> DataFrame:
    """Share of distinct city vehicles that are electric, per model year."""
    rows = city_vehicles(registrations).where(F.col("model_year").isNotNull())
    per_vin = rows.groupBy("model_year", "vin").agg(
        F.bool_or(F.coalesce(F.col("fuel_type") == "ELECTRIC", F.lit(False))).alias("is_electric")
    )
    counts = per_vin.groupBy("model_year").agg(
        F.count(F.lit(1)).alias("all_vehicles"),
        F.count_if(F.col("is_electric")).alias("electric_vehicles"),
    )
    return counts.select(
        F.col("model_year").cast("int"),
        "all_vehicles",
        "electric_vehicles",
        F.try_divide(F.col("electric_vehicles"), F.col("all_vehicles")).cast("double").alias("ev_share"),
    )


def ev_first_registrations_by_month(registrations: DataFrame, metadata: DataFrame) -> DataFrame:
    """Electric vehicles first registered in the city, per month of their first registration.

    A VIN's first registration is its earliest ``reg_valid_date`` among its
    electric city records; dates after the extract's as-of date are left out.
    The first aggregation is keyed by VIN, so no county or month gathers in
    one task.
    """
    as_of = as_of_date(metadata, DATASET)
    rows = city_vehicles(registrations).where(
        (F.col("fuel_type") == "ELECTRIC")
        & F.col("reg_valid_date").isNotNull()
        & (F.to_date("reg_valid_date") <= as_of)
    )
    first = rows.groupBy("vin").agg(F.min("reg_valid_date").alias("first_valid"))
    return first.groupBy(F.trunc(F.to_date("first_valid"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_electric_vehicles")
    )


def vehicle_register(registrations: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per vehicle, whatever the letter case of its VIN: its current registration.

    Current is the latest valid date, then the latest expiration date, then
    the greatest county, fuel type and model year; missing values rank last.
    Registrations dated after the extract's as-of date are left out.
    ``in_force`` tells whether the registration had not expired by then.
    """
    as_of = as_of_date(metadata, DATASET)
    late = F.to_date("reg_valid_date") > as_of
    rows = registrations.where((F.col("record_type") == VEHICLE_RECORD) & ~F.coalesce(late, F.lit(False)))
    # The greatest struct is the current row: nulls rank lowest in every field.
    current = rows.groupBy(F.upper("vin").alias("vin")).agg(F.max(F.struct(
        "reg_valid_date", "reg_expiration_date", "county", "fuel_type", "model_year")).alias("row"))
    return current.select(
        "vin", "row.county", "row.fuel_type", F.col("row.model_year").cast("int").alias("model_year"),
        "row.reg_valid_date", "row.reg_expiration_date",
        (F.to_date("row.reg_expiration_date") >= as_of).alias("in_force"))


ELECTRIC_VEHICLES_REGISTERED_RULES = (
    Rule("vehicle_count_within_0_5000000", "vehicle_count", 0, 5_000_000),)


# -- entry points over a folder of landed tables ---------------------------------

def electric_vehicles_registered_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return electric_vehicles_registered(SourceTables(spark, base_dir).vehicle_registrations)


def ev_first_registrations_by_month_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return ev_first_registrations_by_month(t.vehicle_registrations, t.dataset_metadata)


def vehicle_register_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return vehicle_register(t.vehicle_registrations, t.dataset_metadata)


def approx_electric_vehicles_registered_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_electric_vehicles_registered(SourceTables(spark, base_dir).vehicle_registrations)


def approx_distinct_vins_by_county_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_vins_by_county(SourceTables(spark, base_dir).vehicle_registrations)


def registrations_by_county_fuel_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return registrations_by_county_fuel(SourceTables(spark, base_dir).vehicle_registrations)


def ev_share_by_model_year_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev_share_by_model_year(SourceTables(spark, base_dir).vehicle_registrations)


# -- reference SQL (DuckDB) --------------------------------------------------------

_CITY_COUNTIES_SQL = "('KINGS', 'NEW YORK', 'BRONX', 'RICHMOND', 'QUEENS')"

ELECTRIC_VEHICLES_REGISTERED_SQL = f"""WITH counts AS (
    SELECT CASE WHEN fuel_type = 'ELECTRIC' THEN 'ELECTRIC' ELSE 'GAS_AND_DIESEL' END AS fuel_group,
           count(DISTINCT vin) AS vehicle_count
    FROM vehicle_registrations
    WHERE record_type = 'VEH' AND county IN {_CITY_COUNTIES_SQL}
      AND fuel_type IN ('ELECTRIC', 'GAS', 'DIESEL')
    GROUP BY 1
)
SELECT fuel_group, vehicle_count, vehicle_count / sum(vehicle_count) OVER () AS pct FROM counts"""

REGISTRATIONS_BY_COUNTY_FUEL_SQL = """WITH counts AS (
    SELECT county, fuel_type, count(DISTINCT vin) AS vehicle_count
    FROM vehicle_registrations
    WHERE record_type = 'VEH' AND county IS NOT NULL AND fuel_type IS NOT NULL
    GROUP BY county, fuel_type
)
SELECT county, fuel_type, vehicle_count,
       vehicle_count / sum(vehicle_count) OVER (PARTITION BY county) AS share
FROM counts"""

EV_SHARE_BY_MODEL_YEAR_SQL = f"""WITH counts AS (
    SELECT model_year, count(DISTINCT vin) AS all_vehicles,
           count(DISTINCT CASE WHEN fuel_type = 'ELECTRIC' THEN vin END) AS electric_vehicles
    FROM vehicle_registrations
    WHERE record_type = 'VEH' AND county IN {_CITY_COUNTIES_SQL} AND model_year IS NOT NULL
    GROUP BY model_year
)
SELECT model_year, all_vehicles, electric_vehicles,
       electric_vehicles / all_vehicles AS ev_share
FROM counts"""

EV_FIRST_REGISTRATIONS_BY_MONTH_SQL = f"""WITH as_of_day AS (
    SELECT {LOCAL_AS_OF_DATE_SQL} AS d FROM dataset_metadata WHERE dataset = 'vehicle_registrations'
),
firsts AS (
    SELECT vin, min(reg_valid_date) AS first_valid
    FROM vehicle_registrations, as_of_day
    WHERE record_type = 'VEH' AND county IN {_CITY_COUNTIES_SQL} AND fuel_type = 'ELECTRIC'
      AND reg_valid_date IS NOT NULL AND CAST(reg_valid_date AS DATE) <= as_of_day.d
    GROUP BY vin
)
SELECT CAST(date_trunc('month', first_valid) AS DATE) AS month_start, count(*) AS new_electric_vehicles
FROM firsts GROUP BY 1"""

VEHICLE_REGISTER_SQL = f"""WITH as_of_day AS (
    SELECT {LOCAL_AS_OF_DATE_SQL} AS d FROM dataset_metadata WHERE dataset = 'vehicle_registrations'
)
SELECT upper(vin) AS vin, county, fuel_type, model_year, reg_valid_date, reg_expiration_date,
       CAST(reg_expiration_date AS DATE) >= (SELECT d FROM as_of_day) AS in_force
FROM vehicle_registrations
WHERE record_type = 'VEH'
  AND coalesce(CAST(reg_valid_date AS DATE) <= (SELECT d FROM as_of_day), true)
QUALIFY row_number() OVER (
    PARTITION BY upper(vin)
    ORDER BY reg_valid_date DESC NULLS LAST, reg_expiration_date DESC NULLS LAST, county DESC NULLS LAST,
             fuel_type DESC NULLS LAST, model_year DESC NULLS LAST) = 1"""
