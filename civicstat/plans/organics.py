"""Curbside organics enrolment counts in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators.quality import Rule
from civicstat.operators.reshape import columns_to_rows
from civicstat.sources.tables import SourceTables

# Count columns of the enrolment table and the measure names they publish under.
MEASURES = {
    "buildings_1_to_9_units": "number_of_1_9_unit_buildings",
    "buildings_10_plus_units": "number_of_10_unit_buildings",
    "schools_enrolled": "total_number_of_schools_receiving_curbside_organics_collection",
}


def organics_collection(participation: DataFrame) -> DataFrame:
    """One row per input row and count column; NULL counts and repeated rows kept."""
    long = columns_to_rows(participation, ["fiscal_year"], MEASURES, "measure", "count")
    return long.select(F.col("fiscal_year").cast("int"), "measure", F.col("count").cast("long"))


ORGANICS_COLLECTION_RULES = (
    Rule("counts_at_least_0", "count", low=0),
    Rule("schools_below_10000", "count", high=10_000, largest=True,
         where=f"measure = '{MEASURES['schools_enrolled']}'"),
    Rule("small_buildings_below_5000000", "count", high=5_000_000, largest=True,
         where=f"measure = '{MEASURES['buildings_1_to_9_units']}'"),
)


def organics_collection_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return organics_collection(SourceTables(spark, base_dir).organics_participation)


ORGANICS_COLLECTION_SQL = """SELECT fiscal_year, 'number_of_1_9_unit_buildings' AS measure,
       buildings_1_to_9_units AS count FROM organics_participation
UNION ALL
SELECT fiscal_year, 'number_of_10_unit_buildings', buildings_10_plus_units FROM organics_participation
UNION ALL
SELECT fiscal_year, 'total_number_of_schools_receiving_curbside_organics_collection', schools_enrolled
FROM organics_participation"""
