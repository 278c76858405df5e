"""Installed solar capacity and progress toward the city's solar goal.

Project sizes are in kW and reported in MW. Calendar years count up to the
last complete year before the table's as-of date. The goal is 1000 MW
installed from 2014 through 2030.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.columns import caseless_in
from civicstat.functions.periods import year_span_label
from civicstat.operators.quality import Rule
from civicstat.plans.asof_sql import fiscal_cutoff_cte
from civicstat.sources.tables import (
    SourceTables,
    complete_calendar_years_end,
    last_complete_calendar_year,
)

DATASET = "solar_projects"
# The city's counties as named in the state table (letter case varies there).
CITY_COUNTIES = ("Bronx", "New York", "Kings", "Queens", "Richmond")
GOAL_MW = 1000.0
GOAL_FIRST_YEAR = 2014
GOAL_YEAR = 2030


def _mw(size: Column) -> Column:
    return F.sum(size) / 1000.0


def city_projects(projects: DataFrame) -> DataFrame:
    """Projects in the five city counties, letter case ignored, with a date."""
    return projects.where(
        caseless_in("county", CITY_COUNTIES) & F.col("interconnection_date").isNotNull()
    )


def before_cutoff(projects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Projects connected before the end of the latest complete calendar year."""
    return projects.where(F.col("interconnection_date") < complete_calendar_years_end(metadata, DATASET))


def pace_needed(remaining: Column, year: Column) -> Column:
    """Yearly MW still needed after ``year`` to reach the goal; NULL when no years remain."""
    years_left = F.lit(GOAL_YEAR) - year
    return F.when(years_left > 0, remaining / years_left).cast("double")


def mw_by_year(projects: DataFrame, metadata: DataFrame) -> DataFrame:
    """City MW installed per calendar year of interconnection, up to the last complete year."""
    rows = before_cutoff(city_projects(projects), metadata).withColumn(
        "year", F.year("interconnection_date"))
    return rows.groupBy("year").agg(
        _mw(F.col("estimated_pv_system_size")).cast("double").alias("total_installed_mw")
    )


def mw_by_county_year(projects: DataFrame, metadata: DataFrame) -> DataFrame:
    """MW installed per county (upper-cased) and calendar year, statewide."""
    rows = before_cutoff(projects, metadata).where(F.col("county").isNotNull()).withColumns(
        {"county": F.upper("county"), "year": F.year("interconnection_date")})
    return rows.groupBy("county", "year").agg(
        _mw(F.col("estimated_pv_system_size")).cast("double").alias("total_installed_mw")
    )


def goal_progress(projects: DataFrame, metadata: DataFrame) -> DataFrame:
    """MW installed since 2014 through the last complete year, what remains and the pace needed."""
    # One subquery serves the scan's bound and the figures, so that it stays a plain bound.
    cy = F.year(complete_calendar_years_end(metadata, DATASET)) - 1
    since = F.lit(f"{GOAL_FIRST_YEAR}-01-01").cast("timestamp_ntz")
    rows = before_cutoff(city_projects(projects), metadata).where(F.col("interconnection_date") >= since)
    installed = rows.agg(
        F.coalesce(_mw(F.col("estimated_pv_system_size")), F.lit(0.0)).alias("installed")
    )
    remaining = F.lit(GOAL_MW) - F.col("installed")
    return installed.select(
        F.col("installed").cast("double"),
        remaining.cast("double").alias("remaining"),
        pace_needed(remaining, cy).alias("annual_needed_to_meet_goal"),
        F.make_date(cy, F.lit(12), F.lit(31)).alias("as_of"),
    )


def annual_to_goal(projects: DataFrame, metadata: DataFrame) -> DataFrame:
    """The pace still needed, labelled with the years it covers ("<CY + 1> - 2030")."""
    cy = last_complete_calendar_year(metadata, DATASET)
    progress = goal_progress(projects, metadata)
    return progress.select(
        year_span_label(cy + 1, GOAL_YEAR).alias("period"), "annual_needed_to_meet_goal"
    )


def cumulative_progress(projects: DataFrame, metadata: DataFrame) -> DataFrame:
    """Year by year since 2014: installed, cumulative, remaining and pace then needed."""
    cy = last_complete_calendar_year(metadata, DATASET)
    spine = metadata.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(GOAL_FIRST_YEAR), F.greatest(cy, F.lit(GOAL_FIRST_YEAR))))
        .alias("year")
    ).where(F.col("year") <= cy)  # none before the first year is complete
    yearly = (
        city_projects(projects)
        .withColumn("year", F.year("interconnection_date"))
        .where(F.col("year").between(F.lit(GOAL_FIRST_YEAR), cy))
        .groupBy("year")
        .agg(_mw(F.col("estimated_pv_system_size")).alias("mw"))
    )
    # The spine has one row per year of the goal period, so it is tiny; the
    # running sum over it runs in a single small task.
    per_year = spine.join(yearly, "year", "left").withColumn(
        "installed_mw", F.coalesce(F.col("mw"), F.lit(0.0))
    )
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_year.withColumn("cumulative_mw", F.sum("installed_mw").over(running))
    remaining = F.lit(GOAL_MW) - F.col("cumulative_mw")
    return out.select(
        F.col("year").cast("int"),
        F.col("installed_mw").cast("double"),
        F.col("cumulative_mw").cast("double"),
        remaining.cast("double").alias("remaining"),
        pace_needed(remaining, F.col("year")).alias("annual_needed"),
    )


# Project status of projects not yet interconnected.
PENDING_STATUS = "Pipeline"


def pending_mw_by_county(projects: DataFrame) -> DataFrame:
    """Projects awaiting interconnection in the city counties: count and MW per county.

    Exact repeats of a row are one project.
    """
    rows = projects.where(
        (F.col("project_status") == PENDING_STATUS) & caseless_in("county", CITY_COUNTIES)
    ).distinct()
    return rows.groupBy(F.upper("county").alias("county")).agg(
        F.count(F.lit(1)).alias("n_projects"),
        _mw(F.col("estimated_pv_system_size")).cast("double").alias("pending_mw"),
    )


MW_BY_YEAR_RULES = (Rule("yearly_mw_within_0_500", "total_installed_mw", 0, 500),)
GOAL_PROGRESS_RULES = (
    Rule("installed_within_0_1000", "installed", 0, 1000),
    Rule("remaining_within_0_1000", "remaining", 0, 1000),
)


# -- entry points over a folder of landed tables ---------------------------------

def solar_mw_by_year_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return mw_by_year(t.solar_projects, t.dataset_metadata)


def solar_mw_by_county_year_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return mw_by_county_year(t.solar_projects, t.dataset_metadata)


def solar_goal_progress_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return goal_progress(t.solar_projects, t.dataset_metadata)


def solar_annual_to_goal_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return annual_to_goal(t.solar_projects, t.dataset_metadata)


def solar_pending_mw_by_county_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_mw_by_county(SourceTables(spark, base_dir).solar_projects)


def solar_cumulative_progress_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return cumulative_progress(t.solar_projects, t.dataset_metadata)


# -- reference SQL (DuckDB) --------------------------------------------------------

_CITY_SQL = (
    "lower(county) IN ('bronx', 'new york', 'kings', 'queens', 'richmond') "
    "AND interconnection_date IS NOT NULL"
)

SOLAR_MW_BY_YEAR_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)}
SELECT CAST(year(interconnection_date) AS INTEGER) AS year,
       sum(estimated_pv_system_size) / 1000.0 AS total_installed_mw
FROM solar_projects, cutoff
WHERE {_CITY_SQL} AND year(interconnection_date) <= cutoff.cy
GROUP BY 1"""

SOLAR_MW_BY_COUNTY_YEAR_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)}
SELECT upper(county) AS county, CAST(year(interconnection_date) AS INTEGER) AS year,
       sum(estimated_pv_system_size) / 1000.0 AS total_installed_mw
FROM solar_projects, cutoff
WHERE county IS NOT NULL AND interconnection_date IS NOT NULL
  AND year(interconnection_date) <= cutoff.cy
GROUP BY 1, 2"""

_GOAL_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)},
installed AS (
    SELECT coalesce(sum(estimated_pv_system_size) / 1000.0, 0) AS installed
    FROM solar_projects, cutoff
    WHERE {_CITY_SQL}
      AND CAST(interconnection_date AS DATE) BETWEEN DATE '2014-01-01' AND make_date(cutoff.cy, 12, 31)
),
goal AS (
    SELECT installed, 1000 - installed AS remaining,
           CASE WHEN 2030 - cutoff.cy > 0 THEN (1000 - installed) / (2030 - cutoff.cy) END
             AS annual_needed_to_meet_goal,
           make_date(cutoff.cy, 12, 31) AS as_of, cutoff.cy AS cy
    FROM installed, cutoff
)"""

SOLAR_GOAL_PROGRESS_SQL = f"""{_GOAL_SQL}
SELECT installed, remaining, annual_needed_to_meet_goal, as_of FROM goal"""

SOLAR_ANNUAL_TO_GOAL_SQL = f"""{_GOAL_SQL}
SELECT CAST(cy + 1 AS VARCHAR) || ' - 2030' AS period, annual_needed_to_meet_goal FROM goal"""

SOLAR_CUMULATIVE_PROGRESS_SQL = f"""WITH {fiscal_cutoff_cte(DATASET)},
years AS (SELECT unnest(range(2014, cutoff.cy + 1)) AS year FROM cutoff),
yearly AS (
    SELECT year(interconnection_date) AS year, sum(estimated_pv_system_size) / 1000.0 AS mw
    FROM solar_projects WHERE {_CITY_SQL}
    GROUP BY 1
),
per_year AS (
    SELECT years.year, coalesce(yearly.mw, 0) AS installed_mw
    FROM years LEFT JOIN yearly ON years.year = yearly.year
),
cum AS (
    SELECT year, installed_mw, sum(installed_mw) OVER (ORDER BY year) AS cumulative_mw FROM per_year
)
SELECT CAST(year AS INTEGER) AS year, installed_mw, cumulative_mw, 1000 - cumulative_mw AS remaining,
       CASE WHEN 2030 - year > 0 THEN (1000 - cumulative_mw) / (2030 - year) END AS annual_needed
FROM cum"""

SOLAR_PENDING_MW_BY_COUNTY_SQL = """SELECT upper(county) AS county, count(*) AS n_projects,
       sum(estimated_pv_system_size) / 1000.0 AS pending_mw
FROM (SELECT DISTINCT * FROM solar_projects)
WHERE project_status = 'Pipeline'
  AND lower(county) IN ('bronx', 'new york', 'kings', 'queens', 'richmond')
GROUP BY 1"""
