"""Progress toward targets, and waste per resident to compare districts of unequal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.columns import plain_number
from civicstat.operators.reshape import latest_year_column
from civicstat.plans import emissions, waste
from civicstat.plans.asof_sql import plain_number_sql
from civicstat.sources.tables import SourceTables

TARGET_YEAR = 2030
TARGET_COLUMN = f"cy_{TARGET_YEAR}_tco2e_100_yr_gwp_target"
BASE_COLUMN = f"cy_{emissions.BASE_YEAR}_tco2e_100_yr_gwp"


def waste_per_resident_by_district(tonnage: DataFrame, population: DataFrame,
                                   metadata: DataFrame) -> DataFrame:
    """Tons diverted and refused per resident and household, by fiscal year and district.

    Years in which a district missed months are not scaled up; ``months_reported``
    tells. Districts without residents or without a population row stay, with
    null quotients.
    """
    tons = waste.complete_fiscal_years(tonnage, metadata, waste.FIRST_FISCAL_YEAR)
    sums = tons.groupBy("fy", "district_key").agg(
        F.count_distinct("month_start").alias("months_reported"),
        F.sum(F.col("organics") + F.col("paper") + F.col("mgp")).alias("diverted"),
        F.sum("refuse").alias("refuse"))
    per = lambda tons, people: F.try_divide(F.col(tons), F.col(people).cast("double"))
    return sums.join(population, "district_key", "left").select(
        F.col("fy").cast("int"), "district_key", "months_reported",
        per("diverted", "population").alias("diverted_per_resident"),
        per("refuse", "population").alias("refuse_per_resident"),
        per("diverted", "households").alias("diverted_per_household"))


def mmr_target_attainment(indicators: DataFrame, directions: DataFrame) -> DataFrame:
    """Share of months in which each indicator's year-to-date value met that month's target.

    Indicators without a direction that says whether higher or lower is better
    are left out, and months whose value or target is no number.
    """
    rows = indicators.select("id", "indicator", "fiscalyear", "fiscalmonth",
                             plain_number("targetmmr").alias("target"),
                             plain_number("acceptedvalueytd").alias("value"))
    usable = rows.where("fiscalmonth IS NOT NULL AND target IS NOT NULL AND value IS NOT NULL").join(
        directions.where(F.col("desired_direction").isin("Up", "Down")), "id")
    met = F.when(F.col("desired_direction") == "Up", F.col("value") >= F.col("target")).otherwise(
        F.col("value") <= F.col("target"))
    months = usable.groupBy("id", "fiscalyear", "fiscalmonth").agg(
        F.min("indicator").alias("indicator"), F.max(met).alias("met"))
    return months.groupBy("id").agg(
        F.min("indicator").alias("indicator"), F.count(F.lit(1)).alias("months"),
        F.count_if("met").alias("months_met"),
    ).withColumn("share_met", F.col("months_met") / F.col("months"))


def ghg_progress_to_2030_target(inventory: DataFrame) -> DataFrame:
    """Per sector: emissions left to cut by 2030, the yearly cut so far and the one needed."""
    year, latest = latest_year_column(inventory.schema)
    total = lambda c: F.sum(F.col(c).cast("double"))
    sums = inventory.where(F.col("sectors_sector") != emissions.TOTAL_SECTOR).groupBy(
        F.col("sectors_sector").alias("sector")).agg(
        total(BASE_COLUMN).alias("total_2005"), total(latest).alias("total_latest"),
        total(TARGET_COLUMN).alias("target_2030"))
    remaining = F.col("total_latest") - F.col("target_2030")
    left = TARGET_YEAR - year
    return sums.select(
        "sector", F.lit(year).alias("latest_year"), "total_2005", "total_latest", "target_2030",
        remaining.alias("remaining"),
        F.try_divide(F.col("total_2005") - F.col("total_latest"),
                     F.lit(float(year - emissions.BASE_YEAR))).alias("annual_cut_so_far"),
        (remaining / left if left > 0 else F.lit(None).cast("double")).alias("annual_cut_needed"))


def waste_per_resident_by_district_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return waste_per_resident_by_district(t.tonnage_monthly, t.district_population,
                                          t.dataset_metadata)


def mmr_target_attainment_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return mmr_target_attainment(t.mmr_indicators, t.indicator_directions)


def ghg_progress_to_2030_target_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return ghg_progress_to_2030_target(SourceTables(spark, base_dir).ghg_inventory)


# Reference SQL for tests.

WASTE_PER_RESIDENT_BY_DISTRICT_SQL = f"""WITH {waste._TONNAGE_ROWS_SQL},
sums AS (
    SELECT CAST(tons.fy AS INTEGER) AS fy, district_key,
           count(DISTINCT month_start) AS months_reported,
           sum(organics + paper + mgp) AS diverted, sum(refuse) AS refuse
    FROM tons, cutoff WHERE tons.fy >= 2017 AND tons.fy <= cutoff.fy
    GROUP BY tons.fy, district_key
)
SELECT fy, sums.district_key, months_reported, diverted / nullif(population, 0),
       refuse / nullif(population, 0), diverted / nullif(households, 0)
FROM sums LEFT JOIN district_population p ON p.district_key = sums.district_key"""

MMR_TARGET_ATTAINMENT_SQL = f"""WITH usable AS (
    SELECT id, indicator, fiscalyear, fiscalmonth, {plain_number_sql('targetmmr')} AS target,
           {plain_number_sql('acceptedvalueytd')} AS value
    FROM mmr_indicators WHERE fiscalmonth IS NOT NULL
),
months AS (
    SELECT u.id, min(indicator) AS indicator,
           max(CASE WHEN desired_direction = 'Up' THEN value >= target ELSE value <= target END) AS met
    FROM usable u JOIN indicator_directions d ON d.id = u.id
    WHERE target IS NOT NULL AND value IS NOT NULL AND desired_direction IN ('Up', 'Down')
    GROUP BY u.id, fiscalyear, fiscalmonth
)
SELECT id, min(indicator), count(*), count(*) FILTER (met), count(*) FILTER (met) / count(*)
FROM months GROUP BY id"""

GHG_PROGRESS_TO_2030_TARGET_SQL = """WITH sums AS (
    SELECT sectors_sector AS sector, sum(cy_2005_tco2e_100_yr_gwp) AS first,
           sum(cy_2023_tco2e_100_yr_gwp) AS latest, sum(cy_2030_tco2e_100_yr_gwp_target) AS target
    FROM ghg_inventory WHERE sectors_sector <> 'Total' GROUP BY 1
)
SELECT sector, 2023, first, latest, target, latest - target, (first - latest) / 18, (latest - target) / 7
FROM sums"""
