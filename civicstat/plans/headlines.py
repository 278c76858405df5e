"""The dashboard's front page: each topic's newest yearly figure beside that of the year before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.plans import (
    air_quality,
    buildings,
    emissions,
    indicators,
    organics,
    solar,
    vehicles,
    waste,
)


def yearly_figures(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Rows ``(year, value)`` of each headline, taken from the report that it summarises."""
    figures = lambda report, year, value: report.select(
        F.expr(year).try_cast("int").alias("year"), F.expr(value).cast("double").alias("value"))
    by_year = lambda report, year, value: figures(
        report.groupBy(F.col(year).alias("y")).agg(F.expr(value).alias("v")), "y", "v")
    lanes = indicators.bicycle_lane_miles_query(spark, base_dir).where("indicator = 'protected'")
    small_buildings = organics.organics_collection_query(spark, base_dir).where(
        F.col("measure") == organics.MEASURES["buildings_1_to_9_units"])
    particles = air_quality.air_quality_cd_history_query(spark, base_dir).where(
        "pollutant = 'PM25' and Value between 0 and 100")
    electric = vehicles.electric_vehicles_registered_query(spark, base_dir)
    return {
        "diversion_rate": figures(
            waste.diversion_rate_citywide_query(spark, base_dir), "fy", "diversion_rate"),
        "protected_bike_lane_miles": figures(lanes, "fiscalyear", "miles"),
        "bike_parking_spaces": figures(indicators.bike_parking_spaces_query(spark, base_dir),
                                       "fiscalyear", "bike_parking_spaces"),
        "ev_fleet_count": figures(
            indicators.ev_fleet_count_query(spark, base_dir), "fiscalyear", "electric_vehicles"),
        "solar_installed_mw": figures(
            solar.solar_cumulative_progress_query(spark, base_dir), "year", "cumulative_mw"),
        "ghg_emissions": by_year(
            emissions.ghg_total_by_sector_query(spark, base_dir), "year", "sum(total)"),
        "building_a_share": by_year(
            buildings.building_grade_shares_by_year_query(spark, base_dir), "report_year",
            "coalesce(max(case when Energy_Rating = 'A' then proportion end), 0)"),
        "organics_buildings": by_year(small_buildings, "fiscal_year", "max(count)"),
        "pm25": by_year(particles, "Year", "avg(Value)"),
        # Registrations are a snapshot without a year; no registered vehicles give no share.
        "electric_vehicle_share": figures(electric.agg(F.expr(
            "case when count(*) > 0 then coalesce(max(case when fuel_group = 'ELECTRIC' then pct end), 0) "
            "end").alias("share")), "null", "share"),
    }


def dashboard_headlines(figures: dict[str, DataFrame]) -> DataFrame:
    """One row per headline: its newest year with a figure, that figure, and the year before's.

    A headline without any figure keeps its row, with nulls.
    """
    spark = next(iter(figures.values())).sparkSession
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, figures))).alias("headline"))
    rows = reduce(DataFrame.union, [
        names.select("headline", F.lit(None).cast("int").alias("year"),
                     F.lit(None).cast("double").alias("value")),
        *[df.where("value is not null").select(F.lit(name).alias("headline"), "year", "value")
          for name, df in figures.items()]])
    newest = Window.partitionBy("headline").orderBy(
        F.col("year").desc_nulls_last(), F.col("value").desc_nulls_last())
    previous = F.when(F.lead("year").over(newest) == F.col("year") - 1, F.lead("value").over(newest))
    return rows.select("*", previous.alias("previous_value"), F.row_number().over(newest).alias("n")
                       ).where("n = 1").drop("n")


def dashboard_headlines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_headlines(yearly_figures(spark, base_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------

DASHBOARD_HEADLINES_SQL = f"""WITH figures(headline, year, value) AS (
    SELECT 'diversion_rate', fy, diversion_rate FROM ({waste.DIVERSION_RATE_CITYWIDE_SQL})
    UNION ALL SELECT 'protected_bike_lane_miles', fiscalyear, miles
    FROM ({indicators.BICYCLE_LANE_MILES_SQL}) WHERE indicator = 'protected'
    UNION ALL SELECT 'bike_parking_spaces', * FROM ({indicators.BIKE_PARKING_SPACES_SQL})
    UNION ALL SELECT 'ev_fleet_count', * FROM ({indicators.EV_FLEET_COUNT_SQL})
    UNION ALL SELECT 'solar_installed_mw', year, cumulative_mw FROM ({solar.SOLAR_CUMULATIVE_PROGRESS_SQL})
    UNION ALL SELECT 'ghg_emissions', year, sum(total) FROM ({emissions.GHG_TOTAL_BY_SECTOR_SQL}) GROUP BY year
    UNION ALL SELECT 'building_a_share', report_year, sum(CASE WHEN Energy_Rating = 'A' THEN proportion ELSE 0 END)
    FROM ({buildings.BUILDING_GRADE_SHARES_BY_YEAR_SQL}) GROUP BY report_year
    UNION ALL SELECT 'organics_buildings', fiscal_year, max(buildings_1_to_9_units)
    FROM organics_participation GROUP BY fiscal_year
    UNION ALL SELECT 'pm25', CAST(Year AS INTEGER), avg(Value) FROM ({air_quality.AIR_QUALITY_CD_HISTORY_SQL})
    WHERE pollutant = 'PM25' AND Value BETWEEN 0 AND 100 GROUP BY Year
    UNION ALL SELECT 'electric_vehicle_share', NULL, sum(CASE WHEN fuel_group = 'ELECTRIC' THEN pct ELSE 0 END)
    FROM ({vehicles.ELECTRIC_VEHICLES_REGISTERED_SQL})
),
newest AS (
    SELECT headline, max(year) FILTER (WHERE value IS NOT NULL) AS year FROM figures GROUP BY headline
)
SELECT n.headline, n.year, f.value, p.value AS previous_value
FROM newest n
LEFT JOIN figures f ON f.headline = n.headline AND f.year IS NOT DISTINCT FROM n.year
LEFT JOIN figures p ON p.headline = n.headline AND p.year = n.year - 1"""
