"""Greenhouse-gas inventory reports.

The inventory is wide: one tCO2e column per year. Year columns are found
from the schema alone (whole names ``cy_YYYY_tco2e_100_yr_gwp`` or
``cy_YYYY_tco2e``, one per year, the 100-year spelling preferred), so a new
inventory year needs no code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.columns import recode
from civicstat.operators.frames import literal_frame
from civicstat.operators.measures import change_ratio, share_of_total
from civicstat.operators.quality import GroupRule, Rule
from civicstat.operators.reshape import latest_year_column, sum_columns_to_rows, year_columns
from civicstat.sources.tables import SourceTables

BASE_YEAR = 2005
TOTAL_SECTOR = "Total"
STATIONARY = "Stationary Energy"
TRANSPORTATION = "Transportation"
# Fuel oils merged into one group in the building fuel report.
FUEL_OIL_GROUPS = {"Fuel oil": ("#2 fuel oil", "#4 fuel oil", "#6 fuel oil")}

# Plausible yearly totals (tCO2e) per sector.
SECTOR_BOUNDS = (
    ("Transportation", 5e6, 2.5e7),
    ("Stationary Energy", 2e7, 8e7),
    ("Waste", 5e5, 4e6),
)


def _base_column(inventory: DataFrame) -> str:
    return year_columns(inventory.schema)[BASE_YEAR]


def year_column_list(inventory: DataFrame) -> DataFrame:
    """One row per year column: year, column name, and whether it is the newest."""
    cols = year_columns(inventory.schema)
    latest = max(cols) if cols else None
    return literal_frame(
        inventory.sparkSession,
        [(year, name, year == latest) for year, name in cols.items()],
        "year int, column_name string, is_latest boolean",
    )


def total_by_sector(inventory: DataFrame) -> DataFrame:
    """Emissions per year and sector, excluding the inventory's own 'Total' rows."""
    rows = inventory.where(F.col("sectors_sector") != TOTAL_SECTOR)
    long = sum_columns_to_rows(rows, ["sectors_sector"], year_columns(inventory.schema))
    return long.select("year", F.col("sectors_sector").alias("sector"), "total")


def long_by_source(inventory: DataFrame) -> DataFrame:
    """The whole inventory as (year, type, sector, category, source, total) rows."""
    keys = ["inventory_type", "sectors_sector", "category_label", "source_label"]
    return sum_columns_to_rows(inventory, keys, year_columns(inventory.schema))


def building_rows(inventory: DataFrame) -> DataFrame:
    """GPC stationary-energy rows without fugitive emissions or biofuel."""
    return inventory.where(
        (F.col("sectors_sector") == STATIONARY)
        & (F.col("inventory_type") == "GPC")
        & (F.col("category_label") != "Fugitive")
        & (F.col("source_label") != "Biofuel")
    )


def buildings_by_fuel(inventory: DataFrame) -> DataFrame:
    """Newest-year building emissions by category and fuel group."""
    _, latest = latest_year_column(inventory.schema)
    rows = building_rows(inventory).withColumn(
        "source_group", recode("source_label", FUEL_OIL_GROUPS)
    )
    return rows.groupBy("category_label", "source_group").agg(
        F.sum(F.col(latest).cast("double")).alias("total")
    )


def buildings_by_fuel_history(inventory: DataFrame) -> DataFrame:
    """Building emissions by category and fuel group for every inventory year."""
    rows = building_rows(inventory).withColumn(
        "source_group", recode("source_label", FUEL_OIL_GROUPS)
    )
    return sum_columns_to_rows(rows, ["category_label", "source_group"],
                               year_columns(inventory.schema))


def change_since_base(rows: DataFrame, inventory: DataFrame, keys: list[str],
                      latest_name: str | None = None, with_year: bool = False) -> DataFrame:
    """Base-year and newest-year totals per key with the relative change."""
    year, latest = latest_year_column(inventory.schema)
    latest_name = latest_name or f"total_{year}"
    sums = rows.groupBy(*keys).agg(
        F.sum(F.col(_base_column(inventory)).cast("double")).alias(f"total_{BASE_YEAR}"),
        F.sum(F.col(latest).cast("double")).alias(latest_name),
    )
    cols = [*keys]
    if with_year:
        cols.append(F.lit(year).cast("int").alias("latest_year"))
    cols += [
        f"total_{BASE_YEAR}",
        latest_name,
        change_ratio(F.col(latest_name), F.col(f"total_{BASE_YEAR}")).alias("pct_change"),
    ]
    return sums.select(*cols)


def buildings_change(inventory: DataFrame) -> DataFrame:
    """Building emissions in the base year and newest year per category and fuel."""
    return change_since_base(building_rows(inventory), inventory, ["category_label", "source_label"])


def transportation_change(inventory: DataFrame) -> DataFrame:
    """Transportation emissions in the base year and newest year per category."""
    rows = inventory.where(F.col("sectors_sector") == TRANSPORTATION)
    return change_since_base(rows, inventory, ["category_label"])


def change_by_sector_category(inventory: DataFrame) -> DataFrame:
    """Base-year and newest-year totals and change for every sector and category."""
    rows = inventory.where(F.col("sectors_sector") != TOTAL_SECTOR)
    return change_since_base(rows, inventory, ["sectors_sector", "category_label"],
                             latest_name="total_latest", with_year=True)


def latest_sector_shares(inventory: DataFrame) -> DataFrame:
    """Each sector's share of newest-year citywide emissions."""
    _, latest = latest_year_column(inventory.schema)
    rows = inventory.where(F.col("sectors_sector") != TOTAL_SECTOR)
    sums = rows.groupBy(F.col("sectors_sector").alias("sector")).agg(
        F.sum(F.col(latest).cast("double")).alias("total")
    )
    # One row per sector, so the share's total is a window over a few rows.
    return share_of_total(sums, "total", "share")


TOTAL_BY_SECTOR_RULES = (
    GroupRule("sector_totals_within_bounds", "year", "sector", "total", SECTOR_BOUNDS),)
BUILDINGS_BY_FUEL_RULES = (Rule("fuel_totals_at_least_10000", "total", low=10_000),)
BUILDINGS_CHANGE_RULES = (Rule("buildings_change_within_3", "pct_change", -3, 3),)
TRANSPORTATION_CHANGE_RULES = (Rule("transportation_change_within_3", "pct_change", -3, 3),)


# -- entry points over a folder of landed tables ---------------------------------

def _inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return SourceTables(spark, base_dir).ghg_inventory


def ghg_latest_year_column_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_column_list(_inventory(spark, base_dir))


def ghg_total_by_sector_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by_sector(_inventory(spark, base_dir))


def ghg_buildings_by_fuel_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return buildings_by_fuel(_inventory(spark, base_dir))


def ghg_buildings_change_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return buildings_change(_inventory(spark, base_dir))


def ghg_transportation_change_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return transportation_change(_inventory(spark, base_dir))


def ghg_long_by_source_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return long_by_source(_inventory(spark, base_dir))


def ghg_change_by_sector_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_by_sector_category(_inventory(spark, base_dir))


def ghg_latest_sector_shares_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_sector_shares(_inventory(spark, base_dir))


def ghg_buildings_by_fuel_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return buildings_by_fuel_history(_inventory(spark, base_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------
# Written against the inventory's published layout: 100-year columns for
# 2005-2023, with 2012 spelled cy_2012_tco2e.

_YEAR_SPELLINGS = {year: f"cy_{year}_tco2e_100_yr_gwp" for year in range(2005, 2024)}
_YEAR_SPELLINGS[2012] = "cy_2012_tco2e"


def _long_sql(where: str) -> str:
    parts = [
        f"SELECT {year} AS year, inventory_type, sectors_sector, category_label, source_label, "
        f"{col} AS value FROM ghg_inventory WHERE {where}"
        for year, col in _YEAR_SPELLINGS.items()
    ]
    return "\nUNION ALL\n".join(parts)


_BUILDINGS_WHERE = (
    "sectors_sector = 'Stationary Energy' AND inventory_type = 'GPC' "
    "AND category_label <> 'Fugitive' AND source_label <> 'Biofuel'"
)
_FUEL_GROUP_SQL = (
    "CASE WHEN source_label IN ('#2 fuel oil', '#4 fuel oil', '#6 fuel oil') "
    "THEN 'Fuel oil' ELSE source_label END"
)

GHG_LATEST_YEAR_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT {year} AS year, '{col}' AS column_name, {str(year == 2023).upper()} AS is_latest"
    for year, col in _YEAR_SPELLINGS.items()
)

GHG_TOTAL_BY_SECTOR_SQL = f"""SELECT CAST(year AS INTEGER) AS year, sectors_sector AS sector, sum(value) AS total
FROM ({_long_sql("sectors_sector <> 'Total'")})
GROUP BY year, sectors_sector"""

GHG_LONG_BY_SOURCE_SQL = f"""SELECT CAST(year AS INTEGER) AS year, inventory_type, sectors_sector, category_label,
       source_label, sum(value) AS total
FROM ({_long_sql("TRUE")})
GROUP BY ALL"""

GHG_BUILDINGS_BY_FUEL_SQL = f"""SELECT category_label, {_FUEL_GROUP_SQL} AS source_group,
       sum(cy_2023_tco2e_100_yr_gwp) AS total
FROM ghg_inventory WHERE {_BUILDINGS_WHERE}
GROUP BY ALL"""

GHG_BUILDINGS_BY_FUEL_HISTORY_SQL = f"""SELECT CAST(year AS INTEGER) AS year, category_label,
       {_FUEL_GROUP_SQL} AS source_group, sum(value) AS total
FROM ({_long_sql(_BUILDINGS_WHERE)})
GROUP BY ALL"""

_CHANGE_SQL = """CASE WHEN total_2005 = 0 THEN NULL ELSE ({latest} - total_2005) / total_2005 END"""

GHG_BUILDINGS_CHANGE_SQL = f"""SELECT category_label, source_label, total_2005, total_2023,
       {_CHANGE_SQL.format(latest='total_2023')} AS pct_change
FROM (SELECT category_label, source_label, sum(cy_2005_tco2e_100_yr_gwp) AS total_2005,
             sum(cy_2023_tco2e_100_yr_gwp) AS total_2023
      FROM ghg_inventory WHERE {_BUILDINGS_WHERE} GROUP BY ALL)"""

GHG_TRANSPORTATION_CHANGE_SQL = f"""SELECT category_label, total_2005, total_2023,
       {_CHANGE_SQL.format(latest='total_2023')} AS pct_change
FROM (SELECT category_label, sum(cy_2005_tco2e_100_yr_gwp) AS total_2005,
             sum(cy_2023_tco2e_100_yr_gwp) AS total_2023
      FROM ghg_inventory WHERE sectors_sector = 'Transportation' GROUP BY ALL)"""

GHG_CHANGE_BY_SECTOR_CATEGORY_SQL = f"""SELECT sectors_sector, category_label, 2023 AS latest_year,
       total_2005, total_latest, {_CHANGE_SQL.format(latest='total_latest')} AS pct_change
FROM (SELECT sectors_sector, category_label, sum(cy_2005_tco2e_100_yr_gwp) AS total_2005,
             sum(cy_2023_tco2e_100_yr_gwp) AS total_latest
      FROM ghg_inventory WHERE sectors_sector <> 'Total' GROUP BY ALL)"""

GHG_LATEST_SECTOR_SHARES_SQL = """SELECT sector, total, total / sum(total) OVER () AS share
FROM (SELECT sectors_sector AS sector, sum(cy_2023_tco2e_100_yr_gwp) AS total
      FROM ghg_inventory WHERE sectors_sector <> 'Total' GROUP BY ALL)"""
