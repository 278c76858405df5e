"""Air-quality indicator reports.

Measurements are facts keyed by indicator, measure, geography and time
period. Time periods and the nested indicator catalog are small fixed
dimensions. "Newest" means the yearly period with the greatest label text,
found separately for each measure (and geography type), never by id: the
period ids run opposite to label order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.operators import quality
from civicstat.operators.frames import literal_frame
from civicstat.operators.joins import written_table
from civicstat.sources.tables import SourceTables

# Published pollutants: name, indicator id, measure id.
POLLUTANTS = (
    ("PM25", 2023, 1425),
    ("BC", 2024, 1428),
    ("NO", 2028, 1436),
    ("NO2", 2025, 1431),
    ("O3", 2027, 1435),
)
COMMUNITY_DISTRICT = "CD"
YEARLY = "year"
OUTPUT_COLUMNS = ("pollutant", "GeoID", "Year", "Value", "Unit", "MeasureName")


def flatten_measure_catalog(catalog: DataFrame) -> DataFrame:
    """One row per measure element of the catalog; empty or NULL arrays give none."""
    return catalog.select(F.inline("Measures")).select(
        "MeasureID", "MeasureName", "DisplayType", "MeasurementType"
    )


def yearly_periods(periods: DataFrame) -> DataFrame:
    """Yearly periods with ``period_rank``: 1 for the smallest label text, rising with it.

    Ranking the small fixed period table once lets "newest period" be an
    integer ``max`` (a hash aggregate) over the facts instead of a max over
    label text, which Spark can only aggregate by sorting.
    """
    yearly = periods.where(F.col("TimeType") == YEARLY).select("TimePeriodID", "TimePeriod")
    return yearly.withColumn("period_rank", F.dense_rank().over(Window.orderBy("TimePeriod")))


def pollutant_name() -> Column:
    expr = None
    for name, indicator, measure in POLLUTANTS:
        cond = (F.col("IndicatorID") == indicator) & (F.col("MeasureID") == measure)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def catalog_measures(catalog: DataFrame) -> DataFrame:
    return flatten_measure_catalog(catalog).select(
        "MeasureID", F.col("DisplayType").alias("Unit"), "MeasureName"
    )


def dimensions(periods: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Yearly periods and catalog measures, small fixed tables that Spark broadcasts by size."""
    return yearly_periods(periods), catalog_measures(catalog)


def pollutant_rows(measurements: DataFrame, yearly: DataFrame) -> DataFrame:
    """Community-district rows of the five pollutants in yearly periods, with the label."""
    rows = measurements.where(
        (F.col("GeoType") == COMMUNITY_DISTRICT)
        & F.col("MeasureID").isin(*[m for _, _, m in POLLUTANTS])
    ).withColumn("pollutant", pollutant_name()).where(F.col("pollutant").isNotNull())
    return rows.join(yearly, "TimePeriodID")


def with_catalog(rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Attach unit and name of every catalog measure with the row's MeasureID."""
    return rows.join(measures, "MeasureID")


def air_quality_latest(measurements: DataFrame, periods: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every community-district row of each pollutant's newest yearly period."""
    yearly, measures = dimensions(periods, catalog)
    rows = pollutant_rows(measurements, yearly)
    # One row per pollutant: bounded by the five published pollutants.
    latest = rows.groupBy("pollutant").agg(F.max("period_rank").alias("period_rank"))
    newest = rows.join(F.broadcast(latest), ["pollutant", "period_rank"])
    out = with_catalog(newest, measures)
    return out.select(
        "pollutant", "GeoID", F.col("TimePeriod").alias("Year"), "Value", "Unit", "MeasureName"
    )


def air_quality_cd_history(measurements: DataFrame, periods: DataFrame,
                           catalog: DataFrame) -> DataFrame:
    """Every yearly community-district value of the five pollutants."""
    yearly, measures = dimensions(periods, catalog)
    out = with_catalog(pollutant_rows(measurements, yearly), measures)
    return out.select(
        "pollutant", "GeoID", F.col("TimePeriod").alias("Year"), "Value", "Unit", "MeasureName"
    )


def air_quality_district_change(measurements: DataFrame, periods: DataFrame) -> DataFrame:
    """Per pollutant and community district: earliest and latest yearly value and the change.

    A period's value is the mean of the district's plausible values in it
    (0 to 100; a sentinel such as 999 is no reading)
    (repeated rows agree); periods without a value are skipped. All work is
    hash aggregation on (pollutant, district) keys.
    """
    yearly = yearly_periods(periods)
    rows = pollutant_rows(measurements, yearly).where(F.col("Value").between(0, 100))
    per_period = rows.groupBy("pollutant", "GeoID", "period_rank", "TimePeriod").agg(
        F.avg("Value").alias("value")
    )
    ends = per_period.groupBy("pollutant", "GeoID").agg(
        F.min_by("TimePeriod", "period_rank").alias("first_year"),
        F.min_by("value", "period_rank").alias("first_value"),
        F.max_by("TimePeriod", "period_rank").alias("latest_year"),
        F.max_by("value", "period_rank").alias("latest_value"),
    )
    return ends.withColumn("change", (F.col("latest_value") - F.col("first_value")).cast("double"))


def periods_with_data(measurements: DataFrame) -> DataFrame:
    """Rows per measure, geography type and time period: small, however many measurements there are."""
    return measurements.groupBy("MeasureID", "GeoType", "TimePeriodID").agg(
        F.count(F.lit(1)).alias("n_rows"))


def air_quality_latest_all_measures(measurements: DataFrame, periods: DataFrame,
                                    catalog: DataFrame, with_data: DataFrame | None = None) -> DataFrame:
    """Every row of the newest yearly period of each measure and geography type.

    Give ``with_data`` (see :func:`periods_with_data`) where that summary is kept
    current as extracts land; the measurements are then scanned once, not twice.

    The newest period per (measure, geography type) is an aggregate with one
    row per combination; it is written to the shared work folder and read
    back, which tells Spark its size, so that the large fact side (grid cells grow with coverage) is never
    shuffled, and no window has to hold a whole geography type in one task.
    """
    yearly, measures = dimensions(periods, catalog)
    rows = measurements.join(yearly, "TimePeriodID")
    known = periods_with_data(measurements) if with_data is None else with_data
    latest = known.join(yearly, "TimePeriodID").groupBy("MeasureID", "GeoType").agg(
        F.max("period_rank").alias("period_rank"))
    newest = rows.join(written_table(latest, "newest-periods"),
                       ["MeasureID", "GeoType", "period_rank"])
    out = with_catalog(newest, measures)
    return out.select(
        F.col("MeasureID").cast("int"), "GeoType", "GeoID", F.col("TimePeriod").alias("Year"),
        "Value", "Unit", "MeasureName",
    )


VALUE_RULE = quality.Rule("values_within_0_100", "Value", 0, 100)


def air_quality_checks(report: DataFrame) -> DataFrame:
    """Per pollutant: every value within [0, 100], NULL failing.

    Every published pollutant gets a row; one with no rows at all (no
    yearly period for community districts) fails by itself.
    """
    ok = ~VALUE_RULE.fails(report)
    agg = report.groupBy("pollutant").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~ok).alias("n_failed")
    )
    names = literal_frame(report.sparkSession, [(p,) for p, _, _ in POLLUTANTS], "pollutant string")
    joined = names.join(F.broadcast(agg), "pollutant", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_failed = F.coalesce(F.col("n_failed"), F.lit(0)).cast("long")
    return joined.select(
        F.concat(F.col("pollutant"), F.lit("_values_within_0_100")).alias("check"),
        n_rows.alias("n_rows"),
        n_failed.alias("n_failed"),
        ((n_rows > 0) & (n_failed == 0)).alias("passed"),
        "pollutant",
    )


def failing_pollutant_rows(report: DataFrame) -> DataFrame:
    """Rows ``(reason, failing_row)``: values out of bounds, and pollutants without any row."""
    bad = report.where(VALUE_RULE.fails(report)).select(
        F.lit(quality.OUT_OF_RANGE).alias("reason"), quality.as_readable_text(report).alias("failing_row"))
    absent = air_quality_checks(report).where("n_rows = 0").select(
        F.lit(quality.NO_ROWS).alias("reason"), F.col("pollutant").alias("failing_row"))
    return bad.unionByName(absent)


# -- entry points over a folder of landed tables ---------------------------------

def _tables(spark: SparkSession, base_dir: str):
    t = SourceTables(spark, base_dir)
    return t.air_measurements, t.air_time_periods, t.air_measure_catalog


def flatten_measure_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_measure_catalog(SourceTables(spark, base_dir).air_measure_catalog)


def air_quality_latest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return air_quality_latest(*_tables(spark, base_dir))


def air_quality_cd_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return air_quality_cd_history(*_tables(spark, base_dir))


def air_quality_district_change_query(spark: SparkSession, base_dir: str) -> DataFrame:
    measurements, periods, _ = _tables(spark, base_dir)
    return air_quality_district_change(measurements, periods)


def air_quality_latest_all_measures_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return air_quality_latest_all_measures(*_tables(spark, base_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------

FLATTEN_MEASURE_CATALOG_SQL = """SELECT m.MeasureID, m.MeasureName, m.DisplayType, m.MeasurementType
FROM (SELECT unnest(Measures) AS m FROM air_measure_catalog)"""

_POLLUTANTS_SQL = """pollutants(pollutant, IndicatorID, MeasureID) AS (
    VALUES ('PM25', 2023, 1425), ('BC', 2024, 1428), ('NO', 2028, 1436),
           ('NO2', 2025, 1431), ('O3', 2027, 1435)
),
measures AS (
    SELECT m.MeasureID, m.MeasureName, m.DisplayType
    FROM (SELECT unnest(Measures) AS m FROM air_measure_catalog)
),
prow AS (
    SELECT p.pollutant, a.GeoID, t.TimePeriod, a.Value, a.MeasureID
    FROM air_measurements a
    JOIN pollutants p ON a.IndicatorID = p.IndicatorID AND a.MeasureID = p.MeasureID
    JOIN air_time_periods t ON a.TimePeriodID = t.TimePeriodID
    WHERE a.GeoType = 'CD' AND t.TimeType = 'year'
)"""

AIR_QUALITY_CD_HISTORY_SQL = f"""WITH {_POLLUTANTS_SQL}
SELECT pollutant, GeoID, TimePeriod AS Year, Value, m.DisplayType AS Unit, m.MeasureName
FROM prow JOIN measures m ON prow.MeasureID = m.MeasureID"""

AIR_QUALITY_LATEST_SQL = f"""WITH {_POLLUTANTS_SQL},
latest AS (SELECT pollutant, max(TimePeriod) AS TimePeriod FROM prow GROUP BY pollutant)
SELECT prow.pollutant, GeoID, prow.TimePeriod AS Year, Value, m.DisplayType AS Unit, m.MeasureName
FROM prow
JOIN latest ON prow.pollutant = latest.pollutant AND prow.TimePeriod = latest.TimePeriod
JOIN measures m ON prow.MeasureID = m.MeasureID"""

AIR_QUALITY_LATEST_ALL_MEASURES_SQL = """WITH measures AS (
    SELECT m.MeasureID, m.MeasureName, m.DisplayType
    FROM (SELECT unnest(Measures) AS m FROM air_measure_catalog)
),
yrow AS (
    SELECT a.MeasureID, a.GeoType, a.GeoID, t.TimePeriod, a.Value
    FROM air_measurements a JOIN air_time_periods t ON a.TimePeriodID = t.TimePeriodID
    WHERE t.TimeType = 'year'
),
latest AS (SELECT MeasureID, GeoType, max(TimePeriod) AS TimePeriod FROM yrow GROUP BY ALL)
SELECT yrow.MeasureID, yrow.GeoType, GeoID, yrow.TimePeriod AS Year, Value,
       m.DisplayType AS Unit, m.MeasureName
FROM yrow
JOIN latest USING (MeasureID, GeoType, TimePeriod)
JOIN measures m ON yrow.MeasureID = m.MeasureID"""

AIR_QUALITY_DISTRICT_CHANGE_SQL = f"""WITH {_POLLUTANTS_SQL},
per_period AS (
    SELECT pollutant, GeoID, TimePeriod, avg(Value) AS value
    FROM prow WHERE Value BETWEEN 0 AND 100
    GROUP BY ALL
),
ends AS (
    SELECT pollutant, GeoID,
           min(TimePeriod) AS first_year, arg_min(value, TimePeriod) AS first_value,
           max(TimePeriod) AS latest_year, arg_max(value, TimePeriod) AS latest_value
    FROM per_period GROUP BY ALL
)
SELECT *, latest_value - first_value AS change FROM ends"""
