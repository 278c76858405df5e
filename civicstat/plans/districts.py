"""Figures of several reports brought together per community district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators.frames import union_all
from civicstat.plans import air_quality, waste
from civicstat.sources.tables import SourceTables, last_complete_fiscal_year


def district_code(text: str) -> Column:
    """A community district code written as digits, spaces around it ignored; NULL for other text."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast("long")).alias("district")


def district_profiles(t: SourceTables) -> DataFrame:
    """Waste diverted, air pollutants and fleet chargers of every district that any table names.

    The diversion rate is that of the last complete fiscal year, a pollutant's
    value the mean of its plausible readings in its newest year. Figures
    without data are NULL, but a district without chargers has 0 stations.
    Each source is reduced to a row per district before they are merged, so
    no join is needed.
    """
    latest = waste.with_streams(t.tonnage_monthly).where(
        F.col("fy") == last_complete_fiscal_year(t.dataset_metadata, waste.DATASET))
    rates = waste.diversion_rate(latest.withColumn("district", district_code("communitydistrict")),
                                 ["district"])
    readings = air_quality.air_quality_latest(
        t.air_measurements, t.air_time_periods, t.air_measure_catalog).where(F.col("Value").between(0, 100))
    names = [name for name, _, _ in air_quality.POLLUTANTS]
    air = readings.groupBy(F.col("GeoID").alias("district")).agg(*[
        F.avg(F.when(F.col("pollutant") == name, F.col("Value"))).alias(name.lower()) for name in names])
    chargers = t.charging_stations.distinct().groupBy(district_code("community_district")).agg(
        F.count_distinct("station_id").alias("stations"),
        F.sum("number_of_plugs").cast("long").alias("plugs"))
    named = [
        t.tonnage_monthly.select(district_code("communitydistrict")).distinct(),
        t.air_measurements.where(F.col("GeoType") == air_quality.COMMUNITY_DISTRICT).select(
            F.col("GeoID").cast("long").alias("district")).distinct(),
    ]
    figures = ["diversion_rate", *[name.lower() for name in names], "stations", "plugs"]
    kinds = dict(rates.dtypes + air.dtypes + chargers.dtypes)
    rows = union_all([
        part.select("district", *[F.col(c) if c in part.columns else F.lit(None).cast(kinds[c]).alias(c)
                                  for c in figures])
        for part in [rates, air, chargers, *named]])
    merged = rows.where("district is not null").groupBy("district").agg(
        *[F.max(c).alias(c) for c in figures])
    return merged.withColumn("stations", F.coalesce("stations", F.lit(0).cast("long")))


def district_profiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return district_profiles(SourceTables(spark, base_dir))


# -- reference SQL (DuckDB) --------------------------------------------------------

def _code_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}), '[0-9]+') THEN CAST(trim({column}) AS BIGINT) END"


DISTRICT_PROFILES_SQL = f"""WITH tonnage AS (
    SELECT *, {_code_sql('communitydistrict')} AS district,
           CAST(trim(split_part(month, '/', 1)) AS INTEGER)
             + CASE WHEN CAST(trim(split_part(month, '/', 2)) AS INTEGER) > 6 THEN 1 ELSE 0 END AS fy
    FROM tonnage_monthly
),
stations AS (
    SELECT *, {_code_sql('community_district')} AS district FROM (SELECT DISTINCT * FROM charging_stations)
),
readings AS ({air_quality.AIR_QUALITY_LATEST_SQL}),
cutoffs AS ({waste.LAST_FISCAL_YEAR_SQL}),
diverted AS (
    SELECT district, sum(coalesce(papertonscollected, 0) + coalesce(mgptonscollected, 0)
             + coalesce(resorganicstons, 0) + coalesce(schoolorganictons, 0) + coalesce(leavesorganictons, 0)
             + coalesce(xmastreetons, 0) + coalesce(otherorganicstons, 0)) AS tons,
           sum(coalesce(refusetonscollected, 0)) AS refuse
    FROM tonnage WHERE fy = (SELECT fy FROM cutoffs) GROUP BY district
),
districts AS (
    SELECT district FROM tonnage UNION SELECT district FROM stations
    UNION SELECT GeoID FROM air_measurements WHERE GeoType = 'CD'
)
SELECT d.district,
       (SELECT tons / nullif(tons + refuse, 0) FROM diverted v WHERE v.district = d.district) AS diversion_rate,
       {', '.join(f'''(SELECT avg(Value) FROM readings r WHERE r.GeoID = d.district AND pollutant = '{name}'
                  AND Value BETWEEN 0 AND 100) AS {name.lower()}''' for name, _, _ in air_quality.POLLUTANTS)},
       (SELECT count(DISTINCT station_id) FROM stations s WHERE s.district = d.district) AS stations,
       (SELECT CAST(sum(number_of_plugs) AS BIGINT) FROM stations s WHERE s.district = d.district) AS plugs
FROM districts d WHERE d.district IS NOT NULL"""
