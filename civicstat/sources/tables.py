"""Landed source tables and their metadata.

Every source table is a folder (or file) of Parquet named after the table
under one base location. Reads are lazy: Catalyst prunes columns and pushes
filters into the scan of whatever each report uses.
"""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.periods import last_calendar_year, last_fiscal_year, local_date

# The raw extracts the reports read.
SOURCE_TABLES = (
    "tonnage_monthly",
    "mmr_indicators",
    "vehicle_registrations",
    "building_benchmarks",
    "solar_projects",
    "charging_stations",
    "ghg_inventory",
    "organics_participation",
    "air_measurements",
    "air_time_periods",
    "air_measure_catalog",
    "dataset_metadata",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def land_table(df: DataFrame, base_dir: str, name: str, partition_by: tuple[str, ...] = (),
               max_records_per_file: int = 5_000_000) -> None:
    """Land a table where the reports read it, optionally partitioned by period columns.

    Partitioning by the column a report cuts on (``report_year``,
    ``fiscalyear``) lets the as-of cutoffs, which are scalar subqueries,
    prune whole partitions at run time. Rows are not shuffled by the
    partition column, so a period holding most rows is written by many
    tasks in parallel; ``max_records_per_file`` bounds each file.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(base_dir, name))


class SourceTables:
    """Lazy accessor: ``SourceTables(spark, base).tonnage_monthly`` reads that table.

    Each table is opened (files listed, schema read) once per accessor, so a
    job that uses a table in several reports lists its files once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.base_dir, name)
        return self._opened[name]

    def replaced(self, **tables: DataFrame) -> SourceTables:
        """The same accessor with other contents for the tables named."""
        other = copy.copy(self)
        other._opened = {**self._opened, **tables}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


class CatalogTables(SourceTables):
    """The same accessor over tables registered in the session catalog.

    ``CatalogTables(spark, "climate").tonnage_monthly`` reads
    ``climate.tonnage_monthly``; without a database, names resolve as
    ``spark.table`` resolves them (temporary views first).
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        super().__init__(spark, "")
        self.database = database

    def read(self, name: str) -> DataFrame:
        if name not in self._opened:
            full = f"{self.database}.{name}" if self.database else name
            self._opened[name] = self.spark.table(full)
        return self._opened[name]


def tables_of(spark: SparkSession, source: str | SourceTables) -> SourceTables:
    """An accessor for ``source``: a folder of landed tables, or an accessor already."""
    return source if isinstance(source, SourceTables) else SourceTables(spark, source)


def as_of_date(metadata: DataFrame, dataset: str) -> Column:
    """Local (New York) as-of date of one dataset, as a scalar subquery.

    ``dataset_metadata`` holds one row per dataset, so the subquery returns
    at most one value; a missing dataset gives NULL and therefore no
    complete periods.
    """
    return (
        metadata.where(F.col("dataset") == F.lit(dataset))
        .select(local_date("data_updated_at").alias("as_of_date"))
        .scalar()
    )


def last_complete_fiscal_year(metadata: DataFrame, dataset: str, end_month: int = 6) -> Column:
    """Year of the latest fiscal year end strictly before the dataset's as-of date."""
    return (
        metadata.where(F.col("dataset") == F.lit(dataset))
        .select(last_fiscal_year(local_date("data_updated_at"), end_month).alias("fy"))
        .scalar()
    )


def last_complete_calendar_year(metadata: DataFrame, dataset: str) -> Column:
    """Year of the latest 31 December strictly before the dataset's as-of date."""
    return (
        metadata.where(F.col("dataset") == F.lit(dataset))
        .select(last_calendar_year(local_date("data_updated_at")).alias("cy"))
        .scalar()
    )


def complete_calendar_years_end(metadata: DataFrame, dataset: str) -> Column:
    """First moment after the latest complete calendar year, as a scalar subquery.

    Comparing a stored timestamp with it keeps the cutoff a plain bound, which
    file scans use to skip row groups; a condition on the column's year is not.
    """
    year = last_calendar_year(local_date("data_updated_at"))
    return metadata.where(F.col("dataset") == F.lit(dataset)).select(
        F.make_date(year + 1, F.lit(1), F.lit(1)).cast("timestamp_ntz").alias("end")).scalar()


def data_updated_text(metadata: DataFrame, dataset: str) -> Column:
    """The dataset's ``data_updated_at`` text exactly as published."""
    return (
        metadata.where(F.col("dataset") == F.lit(dataset)).select("data_updated_at").scalar()
    )
