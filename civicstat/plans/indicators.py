"""Agency performance indicator reports (bike lanes, bike parking, fleet EVs).

The indicator table has one row per indicator and fiscal month. Monthly
values (``acceptedvalue``) are summed over a fiscal year; year-to-date
readings (``acceptedvalueytd``, text that may hold junk) are reduced to the
year's largest reading. Only fiscal years up to the last complete one before
the table's as-of date are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.columns import plain_number
from civicstat.operators.quality import Rule
from civicstat.plans.asof_sql import fiscal_cutoff_cte, plain_number_sql
from civicstat.sources.tables import SourceTables, last_complete_fiscal_year

DATASET = "mmr_indicators"

# Indicator ids.
BIKE_LANE_MILES_ALL = 2851
BIKE_LANE_MILES_PROTECTED = 12319
BIKE_PARKING_SPACES = 12393
FLEET_ELECTRIC_UNITS = 10956


def complete_years(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    return indicators.where(F.col("fiscalyear") <= last_complete_fiscal_year(metadata, DATASET))


def lane_mile_sums(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per fiscal year: summed miles of all new lanes and of protected ones."""
    rows = complete_years(indicators, metadata).where(
        F.col("id").isin(BIKE_LANE_MILES_ALL, BIKE_LANE_MILES_PROTECTED)
    )
    return rows.groupBy("fiscalyear").agg(
        F.sum(F.when(F.col("id") == BIKE_LANE_MILES_ALL, F.col("acceptedvalue"))).alias("total"),
        F.sum(F.when(F.col("id") == BIKE_LANE_MILES_PROTECTED, F.col("acceptedvalue"))).alias(
            "protected"
        ),
    )


def bicycle_lane_miles(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    """Protected and unprotected (total minus protected) lane miles per fiscal year, long form."""
    sums = lane_mile_sums(indicators, metadata).select(
        "fiscalyear",
        F.when(F.col("total").isNotNull(), F.col("protected")).alias("protected"),
        (F.col("total") - F.col("protected")).alias("unprotected"),
    )
    return sums.unpivot(["fiscalyear"], ["protected", "unprotected"], "indicator", "miles").select(
        F.col("fiscalyear").cast("int"), "indicator", F.col("miles").cast("double")
    )


def bike_lane_protected_share(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    """Share of new lane miles that were protected, per fiscal year."""
    sums = lane_mile_sums(indicators, metadata)
    return sums.select(
        F.col("fiscalyear").cast("int"),
        F.col("total").cast("double").alias("total_miles"),
        F.col("protected").cast("double").alias("protected_miles"),
        F.try_divide(F.col("protected"), F.col("total")).cast("double").alias("protected_share"),
    )


def largest_ytd_by_year(indicators: DataFrame, metadata: DataFrame, indicator_id: int,
                        value_name: str) -> DataFrame:
    """Largest parsable year-to-date reading of one indicator per fiscal year."""
    rows = complete_years(indicators, metadata).where(F.col("id") == indicator_id)
    return rows.groupBy("fiscalyear").agg(
        F.max(plain_number("acceptedvalueytd")).alias(value_name)
    ).select(F.col("fiscalyear").cast("int"), F.col(value_name).cast("double"))


def bike_parking_spaces(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    return largest_ytd_by_year(indicators, metadata, BIKE_PARKING_SPACES, "bike_parking_spaces")


def ev_fleet_count(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    return largest_ytd_by_year(indicators, metadata, FLEET_ELECTRIC_UNITS, "electric_vehicles")


def indicator_annual(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per indicator and complete fiscal year: total, largest YTD reading, months reported."""
    rows = complete_years(indicators, metadata)
    return rows.groupBy("id", "fiscalyear").agg(
        F.sum("acceptedvalue").cast("double").alias("total_value"),
        F.max(plain_number("acceptedvalueytd")).alias("max_ytd"),
        F.count_distinct("fiscalmonth").alias("months_reported"),
    ).select(F.col("id").cast("long"), F.col("fiscalyear").cast("int"), "total_value",
             "max_ytd", "months_reported")


def indicator_year_over_year(indicators: DataFrame, metadata: DataFrame) -> DataFrame:
    """Largest YTD reading in the last complete fiscal year against the year before."""
    fy = last_complete_fiscal_year(metadata, DATASET)
    rows = indicators.where((F.col("fiscalyear") == fy) | (F.col("fiscalyear") == fy - 1))
    value = plain_number("acceptedvalueytd")
    agg = rows.groupBy("id").agg(
        F.max(F.when(F.col("fiscalyear") == fy, value)).alias("current"),
        F.max(F.when(F.col("fiscalyear") == fy - 1, value)).alias("previous"),
    )
    change = F.try_divide(F.col("current") - F.col("previous"), F.col("previous"))
    return agg.select(F.col("id").cast("long"), "current", "previous",
                      change.cast("double").alias("change"))


# -- checks -----------------------------------------------------------------------

BICYCLE_LANE_MILES_RULES = (Rule("miles_within_0_300", "miles", 0, 300),)
BIKE_PARKING_SPACES_RULES = (Rule("newest_year_within_0_20000", "bike_parking_spaces", 0, 20_000,
                                  newest_by="fiscalyear"),)
EV_FLEET_COUNT_RULES = (Rule("newest_year_within_0_50000", "electric_vehicles", 0, 50_000,
                             newest_by="fiscalyear"),)


# -- entry points over a folder of landed tables ---------------------------------

def bicycle_lane_miles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return bicycle_lane_miles(t.mmr_indicators, t.dataset_metadata)


def bike_lane_protected_share_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return bike_lane_protected_share(t.mmr_indicators, t.dataset_metadata)


def bike_parking_spaces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return bike_parking_spaces(t.mmr_indicators, t.dataset_metadata)


def ev_fleet_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return ev_fleet_count(t.mmr_indicators, t.dataset_metadata)


def mmr_indicator_annual_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return indicator_annual(t.mmr_indicators, t.dataset_metadata)


def mmr_year_over_year_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return indicator_year_over_year(t.mmr_indicators, t.dataset_metadata)


# -- reference SQL (DuckDB) --------------------------------------------------------

_LANE_SUMS_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)},
sums AS (
    SELECT fiscalyear,
           sum(CASE WHEN id = 2851 THEN acceptedvalue END) AS total,
           sum(CASE WHEN id = 12319 THEN acceptedvalue END) AS protected
    FROM mmr_indicators, cutoff
    WHERE id IN (2851, 12319) AND fiscalyear <= cutoff.fy
    GROUP BY fiscalyear
)"""

BICYCLE_LANE_MILES_SQL = f"""{_LANE_SUMS_SQL}
SELECT CAST(fiscalyear AS INTEGER) AS fiscalyear, 'protected' AS indicator,
       CASE WHEN total IS NOT NULL THEN protected END AS miles
FROM sums
UNION ALL
SELECT CAST(fiscalyear AS INTEGER), 'unprotected', total - protected FROM sums"""

BIKE_LANE_PROTECTED_SHARE_SQL = f"""{_LANE_SUMS_SQL}
SELECT CAST(fiscalyear AS INTEGER) AS fiscalyear, total AS total_miles, protected AS protected_miles,
       CASE WHEN total = 0 THEN NULL ELSE protected / total END AS protected_share
FROM sums"""


def _largest_ytd_sql(indicator_id: int, name: str) -> str:
    return f"""WITH {fiscal_cutoff_cte(DATASET)}
SELECT CAST(fiscalyear AS INTEGER) AS fiscalyear,
       max({plain_number_sql('acceptedvalueytd')}) AS {name}
FROM mmr_indicators, cutoff
WHERE id = {indicator_id} AND fiscalyear <= cutoff.fy
GROUP BY fiscalyear"""


BIKE_PARKING_SPACES_SQL = _largest_ytd_sql(BIKE_PARKING_SPACES, "bike_parking_spaces")
EV_FLEET_COUNT_SQL = _largest_ytd_sql(FLEET_ELECTRIC_UNITS, "electric_vehicles")

MMR_INDICATOR_ANNUAL_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)}
SELECT id, CAST(fiscalyear AS INTEGER) AS fiscalyear,
       sum(acceptedvalue) AS total_value,
       max({plain_number_sql('acceptedvalueytd')}) AS max_ytd,
       count(DISTINCT fiscalmonth) AS months_reported
FROM mmr_indicators, cutoff
WHERE fiscalyear <= cutoff.fy
GROUP BY id, fiscalyear"""

MMR_YEAR_OVER_YEAR_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)},
yy AS (
    SELECT id,
           max(CASE WHEN fiscalyear = cutoff.fy THEN {plain_number_sql('acceptedvalueytd')} END) AS current,
           max(CASE WHEN fiscalyear = cutoff.fy - 1 THEN {plain_number_sql('acceptedvalueytd')} END) AS previous
    FROM mmr_indicators, cutoff
    WHERE fiscalyear = cutoff.fy OR fiscalyear = cutoff.fy - 1
    GROUP BY id
)
SELECT id, current, previous,
       CASE WHEN previous = 0 THEN NULL ELSE (current - previous) / previous END AS change
FROM yy"""
