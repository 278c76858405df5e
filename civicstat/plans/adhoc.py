"""Ad hoc SQL over the landed source tables.

Analysts used to send SQL to the portal; here the same tables are
registered as temporary views under their own names and queried with
``spark.sql``, so filters and column choices reach the Parquet scans.
Portal spellings such as backticks, ``==``, double-quoted strings and
``::double`` casts work unchanged; a query must name its table in ``FROM``.
The portal's helper functions are defined as SQL functions, which Spark
inlines into the plan, so they cost no more than the expressions they stand
for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from civicstat.sources.tables import SourceTables

# Tables open to ad hoc queries.
QUERYABLE_TABLES = (
    "tonnage_monthly",
    "mmr_indicators",
    "vehicle_registrations",
    "building_benchmarks",
    "solar_projects",
)

# A typical analyst question: yearly totals and coverage of every indicator.
EXAMPLE_SQL = """SELECT id, fiscalyear, count(*) AS n_rows, count(DISTINCT fiscalmonth) AS n_months,
       sum(acceptedvalue) AS total_value
FROM mmr_indicators
WHERE fiscalyear >= 2020
GROUP BY id, fiscalyear"""


# Portal helper functions as SQL functions. caseless_one_of takes its list as
# an array, e.g. caseless_one_of(county, array('Bronx', 'Kings')).
PORTAL_FUNCTIONS = (
    "CREATE OR REPLACE TEMPORARY FUNCTION date_extract_y(ts TIMESTAMP_NTZ) RETURNS INT "
    "RETURN year(ts)",
    "CREATE OR REPLACE TEMPORARY FUNCTION caseless_one_of(value STRING, options ARRAY<STRING>) "
    "RETURNS BOOLEAN RETURN array_contains(transform(options, o -> lower(o)), lower(value))",
    "CREATE OR REPLACE TEMPORARY FUNCTION within_box(lat DOUBLE, lon DOUBLE, north DOUBLE, "
    "west DOUBLE, south DOUBLE, east DOUBLE) RETURNS BOOLEAN "
    "RETURN lat BETWEEN south AND north AND lon BETWEEN west AND east",
)


def register_portal_functions(spark: SparkSession) -> None:
    for statement in PORTAL_FUNCTIONS:
        spark.sql(statement)


def register_views(spark: SparkSession, base_dir: str,
                   names: Iterable[str] = QUERYABLE_TABLES) -> list[str]:
    """Register each source table as a temporary view named after it."""
    t = SourceTables(spark, base_dir)
    names = list(names)
    for name in names:
        t.read(name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, base_dir: str, sql: str,
            names: Iterable[str] = QUERYABLE_TABLES) -> DataFrame:
    """Run analyst SQL over the registered source tables, with the portal functions."""
    register_views(spark, base_dir, names)
    register_portal_functions(spark)
    return spark.sql(sql)


def adhoc_sql_over_extracts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_sql(spark, base_dir, EXAMPLE_SQL)
