"""Municipal fleet charging stations: point layer, counts and coordinate audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.geo import CITY_BOX, Box, point, within_box
from civicstat.operators.frames import union_all
from civicstat.operators.measures import share_of_total
from civicstat.sources.tables import SourceTables

CHARGER_ATTRIBUTES = (
    "agency",
    "street",
    "station_name",
    "borough",
    "community_district",
    "type_of_charger",
)


def charger_points(stations: DataFrame) -> DataFrame:
    """Stations that have a latitude, with their attributes and a point geometry.

    Longitude is not checked; the geometry is NULL when it is missing.
    """
    rows = stations.where(F.col("latitude").isNotNull())
    return rows.select(*CHARGER_ATTRIBUTES, point("longitude", "latitude").alias("geometry"))


def filter_within_box(stations: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Stations whose coordinates fall inside the box, bounds included."""
    return stations.where(
        F.col("latitude").between(box.south, box.north)
        & F.col("longitude").between(box.west, box.east)
    )


def charger_counts_by_borough(stations: DataFrame) -> DataFrame:
    """Distinct stations and plugs per borough (letter case ignored) and charger type."""
    distinct_rows = stations.distinct()
    return distinct_rows.groupBy(
        F.upper("borough").alias("borough"), F.col("type_of_charger")
    ).agg(
        F.count_distinct("station_id").alias("stations"),
        F.sum("number_of_plugs").cast("long").alias("plugs"),
    )


def charger_plugs_by_district(stations: DataFrame) -> DataFrame:
    """Distinct stations and plugs per community district, with each district's share of plugs."""
    counts = stations.distinct().groupBy("community_district").agg(
        F.count_distinct("station_id").alias("stations"),
        F.sum("number_of_plugs").cast("long").alias("plugs"),
    )
    # One row per district: the city total is a window over a few hundred rows.
    return share_of_total(counts, "plugs", "plug_share")


def coordinate_audit(layer: str, rows: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Rows missing a coordinate, outside the box, and inside it, for one point layer."""
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    inside = within_box("latitude", "longitude", box)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(~missing & ~inside).alias("n_outside"),
        F.count_if(inside).alias("n_inside"),
    ).select(F.lit(layer).alias("layer"), "n_rows", "n_missing", "n_outside", "n_inside")


def point_coordinate_audit(layers: dict[str, DataFrame], box: Box = CITY_BOX) -> DataFrame:
    audits = [coordinate_audit(name, df, box) for name, df in layers.items()]
    return union_all(audits)


# -- entry points over a folder of landed tables ---------------------------------

def charger_points_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return charger_points(SourceTables(spark, base_dir).charging_stations)


def filter_within_box_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_within_box(SourceTables(spark, base_dir).charging_stations)


def charger_counts_by_borough_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return charger_counts_by_borough(SourceTables(spark, base_dir).charging_stations)


def charger_plugs_by_district_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return charger_plugs_by_district(SourceTables(spark, base_dir).charging_stations)


def point_coordinate_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SourceTables(spark, base_dir)
    return point_coordinate_audit(
        {
            "building_benchmarks": t.building_benchmarks.select("latitude", "longitude"),
            "charging_stations": t.charging_stations.select("latitude", "longitude"),
        }
    )


# -- reference SQL (DuckDB) --------------------------------------------------------

CHARGER_POINTS_SQL = """SELECT agency, street, station_name, borough, community_district, type_of_charger,
       CASE WHEN longitude IS NOT NULL
            THEN {'type': 'Point', 'coordinates': [longitude, latitude]} END AS geometry
FROM charging_stations
WHERE latitude IS NOT NULL"""

FILTER_WITHIN_BOX_SQL = """SELECT * FROM charging_stations
WHERE latitude BETWEEN 40.49 AND 40.92 AND longitude BETWEEN -74.26 AND -73.69"""

CHARGER_COUNTS_BY_BOROUGH_SQL = """SELECT upper(borough) AS borough, type_of_charger,
       count(DISTINCT station_id) AS stations, CAST(sum(number_of_plugs) AS BIGINT) AS plugs
FROM (SELECT DISTINCT * FROM charging_stations)
GROUP BY upper(borough), type_of_charger"""

POINT_COORDINATE_AUDIT_SQL = """WITH layers AS (
    SELECT 'building_benchmarks' AS layer, latitude, longitude FROM building_benchmarks
    UNION ALL
    SELECT 'charging_stations', latitude, longitude FROM charging_stations
)
SELECT layer, count(*) AS n_rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS n_missing,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                        AND NOT (latitude BETWEEN 40.49 AND 40.92 AND longitude BETWEEN -74.26 AND -73.69)) AS n_outside,
       count(*) FILTER (WHERE latitude BETWEEN 40.49 AND 40.92 AND longitude BETWEEN -74.26 AND -73.69) AS n_inside
FROM layers
GROUP BY layer"""

CHARGER_PLUGS_BY_DISTRICT_SQL = """WITH counts AS (
    SELECT community_district, count(DISTINCT station_id) AS stations,
           CAST(sum(number_of_plugs) AS BIGINT) AS plugs
    FROM (SELECT DISTINCT * FROM charging_stations)
    GROUP BY community_district
)
SELECT community_district, stations, plugs, plugs / sum(plugs) OVER () AS plug_share FROM counts"""
